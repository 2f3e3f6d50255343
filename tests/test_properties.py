"""Property checks of the generic operators against brute-force Python on generated rows."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakemart.functions import decimal_text
from lakemart.operators.aggregates import range_shares
from lakemart.operators.windows import period_change, sequence_numbers, top_n_per_group

FEW = settings(max_examples=12, deadline=None)


@FEW
@given(st.dictionaries(st.one_of(st.none(), st.sampled_from([f"2020-{m:02d}" for m in range(1, 13)])),
                       st.integers(0, 50), min_size=1, max_size=8))
def test_period_change_brute_force(spark, totals):
    df = spark.createDataFrame(list(totals.items()), "p string, total bigint")
    got = {r.p: r.dynamic for r in period_change(df, "p", "total").collect()}
    order = sorted(totals, key=lambda p: (p is None, p or ""))
    prev = None
    for p in order:
        assert got[p] == (0 if prev is None else totals[p] - totals[prev])
        prev = p


@FEW
@given(st.lists(st.one_of(st.none(), st.floats(-10, 200, allow_nan=False)), max_size=40))
def test_range_shares_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = range_shares(df, [("low", F.col("x") < 5), ("mid", (F.col("x") >= 5) & (F.col("x") <= 15))]).first()
    if not values:
        assert row.low is None and row.mid is None
        return
    n = len(values)
    assert abs(row.low - sum(1 for v in values if v is not None and v < 5) / n * 100) < 1e-9
    assert abs(row.mid - sum(1 for v in values if v is not None and 5 <= v <= 15) / n * 100) < 1e-9


@FEW
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 1000)), min_size=1, max_size=60), st.integers(1, 5))
def test_top_n_per_group_brute_force(spark, rows, n):
    df = spark.createDataFrame(rows, "g int, v int").withColumn("id", F.monotonically_increasing_id())
    got = defaultdict(list)
    for r in top_n_per_group(df, ["g"], [F.col("v").desc()], n, rank="rank").collect():
        got[r.g].append((r.rank, r.v))
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    for g, vs in groups.items():
        ranked = sorted(got[g])
        assert [rk for rk, _ in ranked] == list(range(1, min(n, len(vs)) + 1))
        assert [v for _, v in ranked] == sorted(vs, reverse=True)[:n]


@FEW
@given(st.lists(st.integers(0, 4), min_size=1, max_size=200), st.integers(1, 6))
def test_sequence_numbers_dense(spark, groups, parts):
    df = spark.createDataFrame([(g,) for g in groups], "g int").repartition(parts)
    seen = defaultdict(list)
    for r in sequence_numbers(df, ["g"], "n").collect():
        seen[r.g].append(r.n)
    for g in set(groups):
        assert sorted(seen[g]) == list(range(groups.count(g)))


@FEW
@given(st.lists(st.floats(-1e12, 1e12, allow_nan=False, allow_infinity=False), min_size=1, max_size=20))
def test_decimal_text_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", decimal_text("x").alias("t")).collect():
        assert float(r.t) == r.x and "." in r.t
        if r.x == 0 or 1e-3 <= abs(r.x) < 1e12:
            assert "E" not in r.t


def test_decimal_text_writes_out_scientific_values(spark):
    values = [1e7, 12345678.9, 1.5e-4, -1.5e-5, 2.5e-10, 100.0, 0.1, 1e22]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = [r.t for r in df.select(decimal_text("x").alias("t")).collect()]
    assert out == ["10000000.0", "12345678.9", "0.00015", "-0.000015", "0.00000000025", "100.0", "0.1", "1.0E22"]
