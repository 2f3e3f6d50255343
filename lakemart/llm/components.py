"""Connected components of a large graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a bigint, b bigint)``.

    The component is its smallest node. Loops, repeated edges and an empty table are fine.
    Two steps alternate until nothing changes: every node hands its larger neighbours to the
    smallest node it knows, then its smaller ones. Each step is a minimum by key, combined
    before the shuffle, and a merge join, which leaves nothing to the driver. The edges of each round are stored, so a lost executor
    costs no more than that round.
    """
    spark = edges.sparkSession
    path = work_dir(spark, "components")

    def stored(frame: DataFrame, turn: int) -> tuple[DataFrame, tuple]:
        frame.write.parquet(f"{path}/{turn}")
        kept = spark.read.schema("a bigint, b bigint").parquet(f"{path}/{turn}")
        sums = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
        return kept, tuple(kept.agg(*sums).first())

    def rehung(pairs: DataFrame, larger: bool) -> DataFrame:
        """Pairs (a, b) of a node and its neighbours, hung on the smallest node near a."""
        least = pairs.groupBy(F.col("a").alias("hub")).agg(F.least(F.min("b"), F.col("hub")).alias("least"))
        joined = pairs.join(least.hint("merge"), pairs.a == least.hub)
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = F.explode(F.array("a", "b")).alias("a")
        return joined.select(moved, F.col("least").alias("b")).where("a <> b")

    # Edges run from the larger node to the smaller one.
    found, before = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0)
    turn = 0
    while before[0]:
        turn += 1
        both = found.union(found.select("b", "a"))
        found, now = stored(rehung(rehung(both, True).distinct(), False).distinct(), turn)
        if now == before:
            break
        before = now
    roots = found.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return found.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
