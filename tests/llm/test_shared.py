"""Helpers that the corpus operators share."""

from __future__ import annotations

import pyarrow as pa

from adspark.llm.shared import each_batch


def test_a_task_gives_its_memory_back_when_all_batches_are_done(monkeypatch):
    steps = []

    class Pool:
        def release_unused(self):
            steps.append("released")

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    out = each_batch(lambda batch: batch.slice(1))(iter([pa.array([1, 2]), pa.array([3])]))
    for part in out:
        steps.append(part.to_pylist())
    assert steps == [[2], [], "released"]
