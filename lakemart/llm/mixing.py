"""Mixing sources to target weights, by weighted sampling without replacement.

Every document draws an exponential key, scaled by its quality weight; the smallest keys of
a source come first. A source whose target exceeds its size is taken as a whole first, as
often as it fits, and the rest of the target is filled in key order. Keys are hashes, so
reruns agree. The running sizes that decide this are summed block by block of the keys, so
that a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.session import work_dir

#: Relative weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix, and the most that it takes of a source, as multiples of what there is.
TOTAL, MOST = 1.5, 2.0
#: Ranges of a source's keys for every factor of e between them.
BLOCKS = 1500


def word_count(text: Column) -> Column:
    """Runs of other characters than space and the controls 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def prose_weight(text: Column, size: Column) -> Column:
    """Quality weight from 0.2 to 1: full for a mean word length as in prose, less the further off."""
    return F.greatest(F.lit(0.2), 1 / (1 + F.abs(F.length(text) / F.greatest(size, F.lit(1)) - 6.5) / 4))


def block_of(draw: Column) -> Column:
    """The range that a key lies in, in the order of the keys.

    Ranges are even in the logarithm of the key. A quality weight only shifts that, so whatever
    the weights are, no range is expected to hold more than 1 / (e * BLOCKS) of a source's rows.
    """
    return F.floor(BLOCKS * F.log(F.greatest(draw, F.lit(1e-300))))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    The targets share ``total`` times all sizes by weight, but none exceeds ``most`` times its
    source; what is cut off goes to the others by weight. Sorted by the level at which each
    source is full, the right level is the highest one that any prefix of full sources leaves.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("full", most * F.col("source_size") / F.col("weight"))
    order, everything = Window.orderBy("full", F.col("source").asc_nulls_last()), Window.partitionBy()
    held = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    leveled = weighed.withColumn("level", (total * F.sum("source_size").over(everything) - most * held) / open_weight)
    target = F.least(most * F.col("source_size"), F.max("level").over(everything) * F.col("weight"))
    return leveled.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL, most: float = MOST,
    key: str = "doc_id", source: str = "source", text: str = "text", quality: Column | None = None, seed: int = 1,
) -> DataFrame:
    """``(key, size, source_size, target, copies, taken)`` of every document.

    ``copies`` says how often the mix holds the document, ``taken`` how many words that makes.
    A source's taken words miss its target by half of one document at most. A null source is a
    source; a document without words has size 0. Repeated rows are decided alike.
    ``quality`` is a positive weight (default: :func:`prose_weight`).
    """
    spark = docs.sparkSession
    path = work_dir(spark, "mixing")
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(text).alias("text"), (F.lit(None) if quality is None else quality).cast("double").alias("given"))
    sized = sized.withColumn("size", word_count(F.col("text")))
    chance = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    draw = -F.log(chance) / F.coalesce("given", prose_weight(F.col("text"), F.col("size")), F.lit(1.0))
    sized.select("key", "source", "size", draw.alias("draw")).write.parquet(path)
    drawn = spark.read.parquet(path).withColumn("block", block_of(F.col("draw")))

    blocks = drawn.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    before = F.coalesce(F.sum("block_size").over(Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, total, most)
    starts = blocks.withColumn("before", before).join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    starts = starts.select(F.col("source").alias("of"), F.col("block").alias("at"), "before", "source_size", "target")

    # Peers of the window (repeated rows) get the same sum.
    within = F.sum("size").over(Window.partitionBy("source", "block").orderBy("draw", "key"))
    summed = drawn.withColumn("within", within)
    placed = summed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - whole * F.col("source_size")
    more = (2 * (F.col("before") + F.col("within")) - F.col("size") <= 2 * rest) & (rest > 0)
    copies = (whole + more.cast("bigint")).alias("copies")
    placed = placed.select(F.col("key").alias(key), "size", "source_size", "target", copies)
    return placed.withColumn("taken", F.col("size") * F.col("copies"))
