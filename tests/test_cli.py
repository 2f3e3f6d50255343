"""The command-line job table names real jobs."""

from __future__ import annotations

import importlib


def test_cli_writes_a_job_result(spark, sf):
    import os
    import tempfile

    from lakemart.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "shares")
    main(["trip_mile_shares", sf, "--out", out])
    row = spark.read.parquet(out).first()
    assert row is not None and set(row.asDict()) == {"trip_miles4", "trip_miles5_15", "trip_miles16_25", "trip_miles26_100"}
