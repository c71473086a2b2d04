"""Stages of the corpus pipeline on small tables with odd rows."""

import corpus_pipeline


def test_one_of_each_group_stays_and_no_document_without_an_id_is_lost(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(3, text, "a"), (1, text + " end", "b"), (2, "something else", "c"), (2, "something else", "c"),
            (None, text, "d"), (None, None, "e"), (4, None, "f"), (5, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == ["b", "c", "c", "d", "e", "f", "g"]
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0
