"""The corpus pipeline, stage by stage on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_their_promises(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append(docs.count())
    assert kept[0] > kept[1] == kept[2] > 0
    assert docs.groupBy("doc_id").count().where("count > 2").isEmpty()
    coded = corpus_pipeline.encode_texts(spark, docs, odd)
    assert coded.count() == kept[3] and coded.where("not decodes").isEmpty()
