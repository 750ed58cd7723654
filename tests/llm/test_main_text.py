"""Main text of pages written for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from adspark.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "</p><p>no";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><div class="cookie-banner">We use cookies</div>
<{main}><h1>Title &amp; more {n}</h1><p><b>First
 line<br>second<p>Tom &lt;3 <i>Ann</i>, who {filler}</p><div class="ad">Buy this</div><p>End.</p></{main}>
<section id="comments"><p>First! What a great article this is, thanks</p></section><footer>&copy; us</footer>"""
EXPECTED = "Title & more {n}\n\nFirst line second\n\nTom <3 Ann, who {filler}\n\nEnd."
FILLER = "walked home along the river and said nothing at all about it to anyone."


def extracted(spark, htmls, model):
    pages = spark.createDataFrame([(i, h) for i, h in enumerate(htmls)], "page_id int, html string")
    return [r[1] for r in sorted(pages.select("page_id", main_text.extracted_text(F.col("html"), model)).collect())]


def test_learned_from_marked_pages_and_used_on_others(spark):
    marked = [PAGE.format(main="article", n=i, filler=FILLER * (1 + i % 7)) for i in range(40)]
    model = main_text.train(spark.createDataFrame([(h,) for h in marked], "html string"))
    assert extracted(spark, marked[:8], model) == [EXPECTED.format(n=i, filler=FILLER * (1 + i % 7)) for i in range(8)]
    unmarked = PAGE.format(main="div", n=1, filler=FILLER * 3)
    assert extracted(spark, [unmarked], model) == [EXPECTED.format(n=1, filler=FILLER * 3)]


def test_odd_pages(spark):
    htmls = [None, "", "plain  text", "<p>a<p>b", "<article", "<!-- never closed", "</div></p>x", "<p>" * 3000 + "deep"]
    assert main_text.train(spark.createDataFrame([], "html string")) is None
    assert extracted(spark, htmls, None) == ["", "", "plain text", "a\n\nb", "<article", "", "x", "deep"]


def test_no_element_is_kept_without_its_parent():
    elements = main_text.parse("<footer><p>inside</p></footer><p>outside</p>")
    kept = main_text.kept_elements(elements, main_text.np.array([1.0, -5.0, 2.0, 1.0]))
    assert kept.tolist() == [True, False, False, True]


def test_blocks_beside_a_marked_article_go_whatever_their_names(spark):
    marked = [PAGE.format(main="article", n=i, filler=FILLER * (1 + i % 7)) for i in range(40)]
    model = main_text.train(spark.createDataFrame([(h,) for h in marked], "html string"))
    page = "<body><article><header><h1>Heading</h1></header><p>{0}</p></article>{1}</body>"
    beside = "".join(f'<div class="{name}"><p>{FILLER * 2}</p></div>' for name in ("replies", "discussion", "toolbar", "widget"))
    assert extracted(spark, [page.format(FILLER, beside)], model) == [f"Heading\n\n{FILLER}"]


def test_words_in_attributes_are_learned(spark):
    """``zzz`` is in no list; in these pages it always names a part beside the article."""
    beside = f'<div class="zzz"><p>{FILLER * 2}</p></div>'
    marked = [f"<body>{beside}<article><p>{FILLER * (1 + i % 5)}</p></article>{beside}</body>" for i in range(40)]
    model = main_text.train(spark.createDataFrame([(h,) for h in marked], "html string"))
    assert model.word_odds["zzz"] < -2
    unmarked = f"<body>{beside}<div><p>{FILLER * 2}</p></div>{beside}</body>"
    assert extracted(spark, [unmarked], model) == [(FILLER * 2)]


@pytest.mark.parametrize("part", ["<a ", "<a", "<!", '<a "', "<b><div></i></q></p>", "<p><div><x></y>", "a<", "</", "<td><x>"])
def test_long_broken_pages_take_linear_time(part):
    begun = time.process_time()
    main_text.parse(part * (1_000_000 // len(part)))
    assert time.process_time() - begun < 20
