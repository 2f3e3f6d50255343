"""Scratch folders live below the session's checkpoint folder and are new for every run."""

from __future__ import annotations

import os

from lakemart.session import checkpoint_root, load_table, work_dir


def test_work_dirs_are_fresh_and_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root + "/") and not os.path.exists(a)


def test_load_table_reads_named_parquet(spark, sf):
    assert load_table(spark, sf, "taxi_zones").columns == ["location_id", "borough", "zone", "service_zone"]
