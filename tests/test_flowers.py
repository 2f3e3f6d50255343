"""Flower classifier: feed decoding, training quality, and batch/stream agreement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lakemart.functions import label_name
from lakemart.plans import flowers
from lakemart.session import load_table, work_dir
from lakemart.streaming import scoring
from tests.oracle import assert_same_rows


def test_feed_decode_matches_expected_sql(spark, sf):
    assert_same_rows(flowers.flower_feed_decode(spark, sf), flowers.FLOWER_FEED_DECODE_SQL, sf)


def test_feature_lines_match_expected_sql(spark, sf):
    assert_same_rows(flowers.flower_feature_lines(spark, sf), flowers.FLOWER_FEATURE_LINES_SQL, sf)


def test_feed_decode_edge_cases(spark):
    # Made-up feed lines, some deliberately malformed.
    values = ["5,3,1,2", "5.1,3.5,1.4", "n/a,3,1,2", "", "5,,1,2", "6.1,2.8,4.7,1.2,versicolor", " 5,3,1,2"]
    rows = [(v.encode(), "input", 0, i, dt.datetime(2021, 3, 1)) for i, v in enumerate(values)]
    log = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, timestamp timestamp")
    out = {r.offset: r for r in flowers.decode_feature_lines(log).collect()}
    assert tuple(out[0])[2:] == (5.0, 3.0, 1.0, 2.0, True)
    assert out[1].petal_width is None and not out[1].valid
    assert out[2].sepal_length is None and not out[2].valid
    assert tuple(out[3])[2:] == (None, None, None, None, False)
    assert out[4].sepal_width is None and not out[4].valid
    assert out[5].valid and out[5].petal_width == 1.2
    assert not out[6].valid


def test_feature_text_has_a_fraction(spark):
    df = spark.createDataFrame([(5.0, 3.0, 0.2, 2.5)], ", ".join(f"{c} double" for c in flowers.FEATURES))
    assert df.select(flowers.feature_line()).first()[0] == "5.0,3.0,0.2,2.5"


def test_unknown_class_index_fails(spark):
    ok = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "p double")
    assert sorted(r[0] for r in ok.select(label_name("p")).collect()) == ["setosa", "versicolor", "virginica"]
    with pytest.raises(Exception):
        spark.createDataFrame([(3.0,)], "p double").select(label_name("p")).collect()


def test_training_split_and_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    path = work_dir(spark, "model-test")
    report = flowers.train_and_save(spark, load_table(spark, tables, "flower_train"), path)
    total = load_table(spark, tables, "flower_train").count()
    assert report.train_rows + report.test_rows == total
    if total >= 1000:
        assert abs(report.test_rows / total - 0.3) <= 0.03
    if report.test_rows >= 300:
        assert report.accuracy >= 0.90
    # a reloaded model predicts what the fitted one does
    reloaded = PipelineModel.load(path)
    again = flowers.accuracy(reloaded, load_table(spark, tables, "flower_train"))
    assert 0.9 <= again <= 1.0


def test_stream_scores_equal_batch_scores(spark, sf):
    batch = flowers.flower_batch_scoring(spark, sf)
    stream = scoring.flower_stream_scoring(spark, sf)
    decoded = flowers.flower_feed_decode(spark, sf).where("valid")
    assert stream.count() == decoded.count() == batch.count()
    expected = sorted(
        (r.species,) for r in batch.collect()
    )
    assert sorted((r.key,) for r in stream.collect()) == expected
    parts = stream.select(F.split("value", ",").alias("f"), "key").collect()
    assert all(p.f[4] == p.key and len(p.f) == 5 for p in parts)


def test_reloaded_model_predicts_the_same(spark, sf):
    train = load_table(spark, sf, "flower_train")
    fitted = flowers.classifier_pipeline().fit(train)
    path = work_dir(spark, "model-reload")
    fitted.write().overwrite().save(path)
    fitted.write().overwrite().save(path)  # saving again replaces the earlier model
    reloaded = PipelineModel.load(path)
    a = sorted((r.sample_id, r.prediction) for r in fitted.transform(train).select("sample_id", "prediction").collect())
    b = sorted((r.sample_id, r.prediction) for r in reloaded.transform(train).select("sample_id", "prediction").collect())
    assert a == b


def test_scoring_restart_does_not_repeat(spark, sf):
    from lakemart.sources.topics import read_topic_stream

    root = work_dir(spark, "scoring-restart")
    flowers.train_and_save(spark, load_table(spark, sf, "flower_train"), f"{root}/model")
    for _ in range(2):
        scores, rejects = scoring.start_scoring(
            read_topic_stream(spark, sf, scoring.FEED_FILE), f"{root}/model", f"{root}/out", f"{root}/bad",
            f"{root}/ckpt", trigger={"availableNow": True},
        )
        scores.awaitTermination()
        rejects.awaitTermination()
    valid = flowers.flower_feed_decode(spark, sf).where("valid").count()
    invalid = flowers.flower_feed_decode(spark, sf).where("not valid").count()
    assert scoring.read_messages(spark, f"{root}/out").count() == valid
    assert spark.read.parquet(f"{root}/bad").count() == invalid


def test_feed_quarantine_matches_expected_sql(spark, sf):
    assert_same_rows(flowers.flower_feed_quarantine(spark, sf), flowers.FLOWER_FEED_QUARANTINE_SQL, sf)


def test_scoring_with_an_earlier_model(spark, sf):
    from lakemart.plans.events import partition_tail
    from lakemart.sources.topics import read_topic, read_topic_stream

    with pytest.raises(ValueError):
        scoring.train_and_score(spark, sf, train=False)
    root = work_dir(spark, "scoring-earlier-model")
    flowers.train_and_save(spark, load_table(spark, sf, "flower_train"), f"{root}/model")
    got = scoring.train_and_score(spark, sf, train=False, model_path=f"{root}/model")
    batch = flowers.predict(PipelineModel.load(f"{root}/model"), flowers.flower_feed_decode(spark, sf))
    expected = sorted((r.key, r.value) for r in flowers.scored_messages(batch).collect())
    assert sorted(tuple(r) for r in got.collect()) == expected and expected
    jobs = scoring.start_scoring(
        read_topic_stream(spark, sf, scoring.FEED_FILE), f"{root}/model", f"{root}/out", f"{root}/bad", f"{root}/ckpt"
    )
    for job in jobs:
        job.awaitTermination()
    positions = {(r.partition, r.offset): r.value for r in flowers.scored_messages(batch).collect()}
    stored = {(r.partition, r.offset): bytes(r.value).decode() for r in read_topic(spark, f"{root}/out").collect()}
    assert stored == positions
    tail = partition_tail(read_topic(spark, f"{root}/out"), 2).collect()
    assert tail and all(r.value == positions[r.partition, r.offset] for r in tail)


def test_depth_selection_saves_the_best_model(spark, data_root):
    train = load_table(spark, f"{data_root}/sf0.1", "flower_train")
    path = work_dir(spark, "selected")
    rows = [tuple(r) for r in flowers.select_depth(spark, train, path).collect()]
    assert [r[0] for r in rows] == [1, 3, 5]
    assert rows[0][1] < 0.75 and min(rows[1][1], rows[2][1]) >= 0.9
    best = max(rows, key=lambda r: (r[1], -r[0]))
    assert [r[2] for r in rows] == [r is best for r in rows]
    model = PipelineModel.load(path)
    assert model.stages[-1].getMaxDepth() == best[0]
    assert best[3] == flowers.accuracy(model, flowers.split_by_key(train, "sample_id")[1]) >= 0.9
    assert [r[3] for r in rows if r is not best] == [None, None]
    assert [tuple(r) for r in flowers.select_depth(spark, train, path).collect()] == rows
