"""A live sales board: purchases and revenue per hour and country, corrected by late purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions import hour_start
from lakemart.plans.events import DECODED_EVENTS_SQL, PURCHASE, decode_events
from lakemart.session import load_table, work_dir
from lakemart.sinks.versions import current_version, merge_rows, read_version, same_values
from lakemart.sources.topics import read_topic_stream
from lakemart.streaming.progress import stream_id

BOARD_DDL = "window_start timestamp_ntz, country string, purchases bigint, revenue double, day date"
CELL = ["window_start", "country"]


def sales(events: DataFrame, users: DataFrame) -> DataFrame:
    """``(window_start, country, purchases, revenue)``; the country is null for unknown users.

    Purchases are combined per user and hour before they meet the users table, so one
    busy user is a few rows there.
    """
    bought = events.where(F.col("event_type") == PURCHASE)
    revenue = F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue")
    each = bought.groupBy(hour_start("event_time").alias("window_start"), "user_id").agg(F.count(F.lit(1)).alias("purchases"), revenue)
    homes = users.select(F.col("user_id").alias("home_of"), "country")
    joined = each.join(homes, F.col("user_id") == F.col("home_of"), "left")
    return joined.groupBy(*CELL).agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))


def read_board(spark: SparkSession, path: str) -> DataFrame:
    """The board as last served: one row for each hour and country."""
    return read_version(spark, path, BOARD_DDL).drop("day")


def start_board(log_stream: DataFrame, users: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the board at ``path`` up to date with a topic stream.

    Each micro-batch adds its purchases to the rows of their hours, however late they are, and
    rewrites the days that these lie in. The table's new version also notes the batch, so one
    that is replayed after a stop counts once, and readers never see half of it.
    """

    def write_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        stream, version = stream_id(spark, checkpoint), current_version(spark, path)
        if version.notes.get(stream, -1) >= number:
            return
        more, board = sales(decode_events(batch)[0], users), read_version(spark, path, BOARD_DDL, version)
        joined = more.join(board, same_values(more, board, CELL), "left")
        total = [(more[c] + F.coalesce(board[c], F.lit(0))).alias(c) for c in ("purchases", "revenue")]
        rows = joined.select(*[more[c] for c in CELL], *total, F.to_date(more.window_start).alias("day"))
        merge_rows(rows, path, BOARD_DDL, CELL, ["day"], {stream: number}, version)

    writer = log_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def live_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the board over the whole event topic and return it as served."""
    root = work_dir(spark, "sales-board")
    stream = read_topic_stream(spark, tables_dir, "shop_event_log.parquet")
    start_board(stream, load_table(spark, tables_dir, "shop_users"), f"{root}/board", f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    return read_board(spark, f"{root}/board")


LIVE_SALES_SQL = f"""
SELECT date_trunc('hour', e.event_time) AS window_start, u.country, count(*) AS purchases, coalesce(sum(e.price), 0) AS revenue
FROM ({DECODED_EVENTS_SQL}) e LEFT JOIN shop_users u ON e.user_id = u.user_id
WHERE e.event_type = 'PURCHASE' GROUP BY 1, 2
"""
