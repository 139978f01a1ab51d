"""The corpus pipeline over the small landed tables."""

import corpus_pipeline
from tradelens.llm.corpus import corpus_table, stored


def test_each_stage_keeps_the_columns_and_takes_effect(spark, small_dir):
    docs = corpus_table(spark, small_dir, "documents")
    docs = docs.union(docs.limit(20))
    columns, rows = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_dir), "test")
        rows.append(docs.count())
        assert docs.columns == columns + ["copy"] * (name == "source mix")
        if name == "near duplicates":
            assert docs.select("doc_id").distinct().count() == rows[-1]
    assert rows[0] > rows[1] > rows[2] >= rows[3] == rows[4] < rows[5]
