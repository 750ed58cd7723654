"""The corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import PROSE


def test_stages_keep_columns_and_clean_documents(spark, odd_docs, no_docs, tmp_path):
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    item = "seven quiet engineers carried nine copper lanterns across the frozen harbour before sunrise"
    spark.createDataFrame([(1, item), (2, "one"), (3, "A note")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # The credential is made up.
    more = [(20, f"{PROSE} {item}"), (21, "A note. token = 0123456789abcdef0123456789abcdef")]
    docs = odd_docs.union(odd_docs.limit(0)).unionByName(
        spark.createDataFrame([(i, t) for i, t in more], "doc_id bigint, text string"), allowMissingColumns=True
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns, name
        assert stage(spark, no_docs, str(tmp_path)).count() == 0, name
        docs = corpus_pipeline.saved(after, "stage")
    left = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(i for i in left if i is not None) == [0, 3, 4, 5, 7, 21]
    assert docs.count() == len(left) + (0 if None in left else 0)
    assert left[21] == "A note. [secret]"
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == docs.count()
