"""Splitting of texts into pre-tokens exactly as the tokenizers library does.

The library's letter and number classes follow its own Unicode version, which
differs from Python's.  The classes are therefore taken from the library once
and written into a pattern for Python's ``re``, which splits several times
faster than the library itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from tokenizers import Regex, pre_tokenizers

# Pre-tokens of byte-level BPE: contractions, then words, numbers and symbols
# with an optional space before them, then white space.
BYTE_LEVEL = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
)

# Pre-tokens of word-end BPE: contractions, words, single digits and runs of
# symbols; white space is left out.
WORD_END = r"'s|'t|'re|'ve|'m|'ll|'d|[{letter}]+|[{number}]|[^{space}{letter}{number}]+"


def _ranges(pattern: str) -> list[tuple[int, int]]:
    """The ranges of code points that the library matches with ``pattern``.
    Planes above the third hold no letters, numbers or white space."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    runs = pre_tokenizers.Split(Regex(f"(?:{pattern})+"), "removed", invert=True).pre_tokenize_str(every)
    return [(ord(run[0]), ord(run[-1])) for run, _ in runs]


def patterns(form: str) -> tuple[str, str]:
    """``form`` with the library's classes filled in: for texts within the basic
    plane, whose short classes match faster, and for all texts."""
    classes = {"letter": _ranges(r"\p{L}"), "number": _ranges(r"\p{N}"), "space": _ranges(r"\s")}

    def filled(end: int) -> str:
        return form.format(**{
            name: "".join(f"\\U{a:08x}-\\U{min(b, end):08x}" for a, b in ranges if a <= end)
            for name, ranges in classes.items()
        })

    return filled(0xFFFF), filled(0x10FFFF)


def splitter(of: tuple[str, str]) -> Callable[[str], list[str]]:
    """The function that lists a text's pre-tokens, given :func:`patterns`."""
    basic, full = (re.compile(p).findall for p in of)

    def split(text: str) -> list[str]:
        in_basic_plane = text.isascii() or len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
        return basic(text) if in_basic_plane else full(text)

    return split


def added_tokens(tokenizer: str) -> dict[str, int]:
    """The strings that a tokenizer (its JSON text) takes out of a text before
    it splits it, with their ids."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer)["added_tokens"]}


def added_pattern(added: dict[str, int]) -> re.Pattern:
    """Finds the added tokens; ``split`` returns them at the odd positions."""
    longest_first = sorted(added, key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, longest_first)) + ")" if added else r"((?!))")
