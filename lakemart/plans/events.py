"""Shop events: decoding the topic, archive records, keyed publishing, topic tails and offsets,
per-country purchase prices, and batch views over the day archive.

Most jobs here are one scan of the topic plus map-side-combined aggregations.
The one user who sends about a tenth of all events never becomes a hot
shuffle key while the users table is small enough to broadcast; beyond that,
adaptive execution splits the partition of that user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions import (
    day_parts,
    decimal_text,
    epoch_seconds_in_zone,
    exact_timestamp,
    hour_start,
    long_to_bytes,
    short_iso,
    wall_text,
    wallclock_as_utc_instant,
)
from lakemart.operators.aggregates import count_by, merged_stats, partial_stats, peak_by
from lakemart.operators.joins import enrich
from lakemart.operators.topk import top_k
from lakemart.operators.windows import top_n_per_group
from lakemart.session import checkpoint_root, load_table, work_dir
from lakemart.sinks.topics import write_envelope
from lakemart.sources.topics import read_topic

# Members of an event message; unknown members are ignored, missing ones are NULL.
EVENT_JSON_SCHEMA = (
    "event_time string, user_id bigint, event_type string, category_code string, "
    "brand string, price double, _corrupt string"
)
ARCHIVE_ZONE = "Europe/Moscow"
PURCHASE = "PURCHASE"


def parse_events(log: DataFrame) -> DataFrame:
    """Every record of a topic with its parsed JSON and whether it decodes: the input of :func:`split_events`."""
    text = F.col("value").cast("string")
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowNonNumericNumbers": "false"}
    doc = F.from_json(text, EVENT_JSON_SCHEMA, options)
    # Parse each record once: the one-row generator keeps the optimizer from
    # copying the JSON parse into every predicate that reads its fields.
    parsed = log.select(
        "topic", "partition", "offset", "timestamp",
        F.inline(F.array(F.struct(text.alias("_text"), doc.alias("_doc")))),
    )
    staged = parsed.withColumn("_ts", exact_timestamp(F.col("_doc.event_time")))
    # The whole text must be exactly one JSON object: the parser alone stops
    # after the first object and would accept trailing content.
    single = F.json_array_length(F.concat(F.lit("["), F.col("_text"), F.lit("]"))) == 1
    single = F.coalesce(single & F.ltrim(F.col("_text")).startswith("{"), F.lit(False))
    staged = staged.withColumn("_single", single)
    return staged.withColumn("_ok", F.col("_single") & F.col("_doc").isNotNull() & F.col("_ts").isNotNull())


def decode_events(log: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split a topic into typed events and the records that do not decode.

    See :func:`split_events` for the two frames.
    """
    return split_events(parse_events(log), on_error)


def split_events(staged: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Typed events, and the records that do not decode, of a parsed topic.

    A record decodes when its UTF-8 value is one complete JSON object whose
    ``event_time`` has the exact form 'yyyy-MM-dd HH:mm:ss'. Decoded rows are
    ``partition, offset, event_time (timestamp_ntz), user_id, event_type,
    category_code, brand, price`` plus ``event_text``, the time as sent, and
    ``arrived``, the record's own timestamp. A
    member of another type (such as a user id sent as text) gives NULL.
    The second frame keeps ``topic, partition, offset, value`` of the rest and
    the ``reason`` (``empty``, ``malformed_json`` or ``bad_event_time``). ``on_error`` is ``'quarantine'`` (the default),
    ``'drop'`` (the second frame is empty) or ``'fail'`` (the job stops at the
    first record that does not decode).
    """
    if on_error not in ("quarantine", "drop", "fail"):
        raise ValueError(f"on_error must be 'quarantine', 'drop' or 'fail', got {on_error!r}")
    if on_error == "fail":
        staged = staged.withColumn(
            "_ok",
            F.when(F.col("_ok"), F.lit(True)).otherwise(
                F.raise_error(F.format_string("record does not decode: partition %s offset %s", "partition", "offset"))
            ),
        )
    events = staged.where("_ok").select(
        "partition",
        "offset",
        F.col("_ts").alias("event_time"),
        "_doc.user_id",
        "_doc.event_type",
        "_doc.category_code",
        "_doc.brand",
        "_doc.price",
        F.col("_doc.event_time").alias("event_text"),
        F.col("timestamp").alias("arrived"),
    )
    rejects = staged.where(~F.col("_ok")).select(
        "topic", "partition", "offset", F.col("_text").alias("value"), _reject_reason().alias("reason")
    )
    if on_error == "drop":
        rejects = rejects.limit(0)
    return events, rejects


def _reject_reason() -> Column:
    """Why a record does not decode: the first failing check, in the order the checks apply."""
    text = F.col("_text")
    return (
        F.when(text.isNull() | (text == ""), F.lit("empty"))
        .when(~F.col("_single"), F.lit("malformed_json"))
        .otherwise(F.lit("bad_event_time"))
    )


def archive_records(events: DataFrame, zone: str = ARCHIVE_ZONE) -> DataFrame:
    """Archive form of each event.

    ``key``: epoch seconds of the event time read as wall time in ``zone``;
    ``value``: JSON of the six fields (time as sent) plus ``dt``, the ISO local
    time without zero seconds; ``year``/``month``/``day``: the event's
    wall-clock date, zero-padded, which names its archive folder.
    """
    dt = short_iso(F.replace(wall_text("event_time"), F.lit(" "), F.lit("T")))
    value = F.to_json(
        F.struct(
            F.col("event_text").alias("event_time"),
            "user_id",
            "event_type",
            "category_code",
            "brand",
            "price",
            dt.alias("dt"),
        ),
        {"ignoreNullFields": "false"},
    )
    return events.select(
        "partition",
        "offset",
        epoch_seconds_in_zone("event_time", zone).alias("key"),
        value.alias("value"),
        *day_parts("event_time"),
    )


def _quoted_or_null(c: str) -> Column:
    return F.concat(F.lit('"'), F.coalesce(F.col(c), F.lit("null")), F.lit('"'))


def message_columns() -> list[Column]:
    """Key (8-byte big-endian user id), fixed-form JSON value and record time (the event time) of an event's message."""
    value = F.concat(
        F.lit('{"event_time": "'),
        wall_text("event_time"),
        F.lit('", "user_id": '),
        F.coalesce(F.col("user_id").cast("string"), F.lit("null")),
        F.lit(', "event_type": '),
        _quoted_or_null("event_type"),
        F.lit(', "category_code": '),
        _quoted_or_null("category_code"),
        F.lit(', "brand": '),
        _quoted_or_null("brand"),
        F.lit(', "price": '),
        F.coalesce(decimal_text("price"), F.lit("null")),
        F.lit("}"),
    )
    time = wallclock_as_utc_instant("event_time")
    return [long_to_bytes("user_id").alias("key"), value.alias("value"), time.alias("timestamp")]


def event_messages(events: DataFrame) -> DataFrame:
    """Keyed messages of the events (see :func:`message_columns`) with the place of their record."""
    source = [F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset")]
    return events.select(*source, *message_columns())


def last_offsets(log: DataFrame) -> DataFrame:
    """Highest offset present in each topic partition (whatever the record holds)."""
    return log.groupBy("topic", "partition").agg(F.max("offset").alias("last_offset"))


def partition_tail(log: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` records with the highest offsets of every topic partition, newest first (rank 1)."""
    ranked = top_n_per_group(log, ["topic", "partition"], [F.col("offset").desc()], n, rank="rank")
    return ranked.select(
        "topic", "partition", "offset", F.col("rank").cast("int"), "key", F.col("value").cast("string").alias("value")
    ).orderBy("topic", "partition", "rank")


def price_by_country(events: DataFrame, users: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max of positive purchase prices per user country."""
    buys = events.where((F.col("event_type") == PURCHASE) & (F.col("price") > 0)).select("user_id", "price")
    joined = enrich(partial_stats(buys, "user_id", "price"), users.select("user_id", "country"), "user_id", "user_id")
    stats = merged_stats(joined, "country", "price")
    return stats.select("country", "total", "mean_price", "std_price", "min_price", "max_price").orderBy(
        F.desc("total"), "country"
    )


def write_archive(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write archive records into ``year=YYYY/month=MM/day=DD`` folders."""
    records.select("key", "value", "year", "month", "day").write.mode(mode).partitionBy(
        "year", "month", "day"
    ).parquet(path)


ARCHIVE_SCHEMA = "key bigint, value string, year string, month string, day string"


def read_archive(spark: SparkSession, path: str, days: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """The day archive with folder names as zero-padded text; ``days`` limits the folders read."""
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    if days:
        wanted = F.lit(False)
        for y, m, d in days:
            wanted = wanted | ((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))
        archive = archive.where(wanted)
    return archive


def daily_counts(archive: DataFrame) -> DataFrame:
    """Archived events per day folder and event type."""
    typed = archive.select("year", "month", "day", F.get_json_object("value", "$.event_type").alias("event_type"))
    return count_by(typed, ["year", "month", "day", "event_type"], name="events")


def hourly_purchases(events: DataFrame, time_col: str = "event_time", type_col: str = "event_type") -> DataFrame:
    """Purchases per event-time hour, every hour with a purchase (no watermark)."""
    hour = hour_start(time_col)
    buys = events.where(F.col(type_col) == PURCHASE).select(hour.alias("window_start"))
    counted = count_by(buys, "window_start", name="buy_cnt")
    return counted.select(
        "window_start", F.hour("window_start").cast("bigint").alias("hour_of_day"), "buy_cnt"
    ).orderBy("window_start")


def archived_events(archive: DataFrame) -> DataFrame:
    """Event time and type read back from archive values."""
    doc = F.from_json("value", "event_time string, event_type string")
    parsed = archive.select(F.inline(F.array(doc)))
    return parsed.select(exact_timestamp("event_time").alias("event_time"), "event_type")


def purchase_hours(events: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """``(window_start, buy_cnt, closed)`` of every hour with a purchase.

    An hour is closed when the watermark, the last event time of any type minus the delay, has
    reached its end. One aggregation per hour over all events gives both the purchase count
    and the hour's last event time; that result (one row per hour) is saved,
    and the watermark is read from it rather than from a second scan.
    """
    checkpoint_root(events.sparkSession)
    hour = hour_start("event_time").alias("window_start")
    per_hour = (
        events.groupBy(hour)
        .agg(F.count_if(F.col("event_type") == PURCHASE).alias("buy_cnt"), F.max("event_time").alias("_last"))
        .checkpoint(eager=True)
    )
    watermark = per_hour.select(F.max("_last") - F.make_dt_interval(secs=F.lit(delay_seconds))).scalar()
    closed = F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= watermark
    return per_hour.where(F.col("buy_cnt") > 0).select("window_start", "buy_cnt", closed.alias("closed"))


def closed_hourly_purchases(events: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """Hourly purchase counts of the closed hours: what the streaming count emits when all events arrive at once."""
    return purchase_hours(events, delay_seconds).where("closed").select(
        "window_start", F.hour("window_start").cast("bigint").alias("hour_of_day"), "buy_cnt"
    ).orderBy("window_start")


def reconciled_purchases(events: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """Every hour's purchases: all of them, those that the running count serves, and those it drops as late.

    The running count takes records one by one, as in :func:`late_purchases`. It serves nothing
    (NULL) for an hour that is still open.
    """
    late = count_by(late_purchases(events, delay_seconds).select(F.col("window_start").alias("late_start")), "late_start", name="late")
    hours = purchase_hours(events, delay_seconds)
    joined = hours.join(late, hours.window_start == late.late_start, "left").withColumn("late_cnt", F.coalesce("late", F.lit(0)))
    served = F.when(F.col("closed"), F.col("buy_cnt") - F.col("late_cnt"))
    return joined.select("window_start", F.col("buy_cnt").alias("batch_cnt"), served.alias("speed_cnt"), "late_cnt", "closed").orderBy("window_start")


def lowest_peaks(hourly: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hours of day whose highest hourly purchase count is lowest, ranked from 1."""
    peaks = peak_by(hourly, "hour_of_day", "buy_cnt", "peak_buy_cnt")
    ranked = top_k(peaks, [F.col("peak_buy_cnt").asc(), F.col("hour_of_day").asc()], k, rank="rank")
    return ranked.select(F.col("rank").cast("int"), "hour_of_day", "peak_buy_cnt").orderBy("rank")


def late_purchases(events: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """Purchases an hourly count with a ``delay_seconds`` watermark drops as late.

    Records arrive one by one, in the order of their timestamps, then partition and offset.
    The watermark a record meets is the largest event time of all earlier records (of any
    partition and event type) minus the delay; a purchase is dropped when that watermark has
    already reached the end of its hour, so its window was emitted before it arrived.

    The events are stored once as blocks of consecutive records. The latest time of each block
    is carried forward over the blocks, and only blocks that can hold a late purchase are
    sorted and replayed.
    """
    order = ["arrived", "partition", "offset"]
    path = work_dir(events.sparkSession, "arrivals")
    narrow = events.select(*order, "event_time", "event_type", "user_id", "price")
    narrow.repartitionByRange(*order).withColumn("_block", F.spark_partition_id()).write.parquet(path)
    stored = events.sparkSession.read.parquet(path)

    delay = F.make_dt_interval(secs=F.lit(delay_seconds))
    window_start = hour_start("event_time")
    window_end = window_start + F.expr("INTERVAL 1 HOUR")
    bought = F.col("event_type") == PURCHASE
    blocks = stored.groupBy("_block").agg(
        F.max("event_time").alias("_last"), F.min(F.when(bought, window_end)).alias("_first_end")
    )
    # One row per block, so a single task can carry the maximum forward.
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    suspects = (
        blocks.withColumn("_before", F.max("_last").over(earlier_blocks))
        .where(F.greatest("_before", "_last") - delay >= F.col("_first_end"))
        .select("_block", "_before")
    )
    earlier = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = stored.join(suspects, "_block").withColumn("_seen", F.greatest("_before", F.max("event_time").over(earlier)))
    watermark = F.col("_seen") - delay
    return seen.where(bought & (window_end <= watermark)).select(
        "partition",
        "offset",
        "event_time",
        window_start.alias("window_start"),
        watermark.alias("watermark"),
        "user_id",
        "price",
    ).orderBy("partition", "offset")


# ---- jobs over a folder of tables ---------------------------------------------------------


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, f"{tables_dir.rstrip('/')}/shop_event_log.parquet")


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_events(_log(spark, tables_dir))[0]


def event_log_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _events(spark, tables_dir).drop("event_text", "arrived")


def event_quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the event topic that do not decode, with their raw value and the reason."""
    return decode_events(_log(spark, tables_dir))[1].select("partition", "offset", "value", "reason")


def event_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_records(_events(spark, tables_dir))


def event_messages_publish(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish events as keyed messages into an envelope folder that keeps each record's source
    position, and return the published messages read back."""
    path = out_path or work_dir(spark, "event-messages")
    messages = event_messages(_events(spark, tables_dir))
    write_envelope(
        messages.select(
            "key", "value", F.lit("user_behavior").alias("topic"),
            F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"), "timestamp",
        ),
        path,
    )
    back = read_topic(spark, path)
    return back.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "key",
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def topic_last_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_offsets(_log(spark, tables_dir))


def topic_partition_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_tail(_log(spark, tables_dir), 5)


def purchase_price_distribution_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_by_country(_events(spark, tables_dir), load_table(spark, tables_dir, "shop_users"))


def _archive(spark: SparkSession, tables_dir: str) -> str:
    path = work_dir(spark, "event-archive")
    write_archive(archive_records(_events(spark, tables_dir)), path)
    return path


def daily_event_counts_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_counts(read_archive(spark, _archive(spark, tables_dir)))


def hourly_purchase_counts_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_purchases(archived_events(read_archive(spark, _archive(spark, tables_dir))))


def hourly_peak_lowest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lowest_peaks(closed_hourly_purchases(_events(spark, tables_dir)))


def hourly_purchase_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest hourly purchase count of every hour of day over the closed hours (the dashboard's base)."""
    peaks = peak_by(closed_hourly_purchases(_events(spark, tables_dir)), "hour_of_day", "buy_cnt", "peak_buy_cnt")
    return peaks.orderBy("hour_of_day")


def late_event_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_purchases(_events(spark, tables_dir))


def hourly_purchase_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciled_purchases(_events(spark, tables_dir))


# ---- expected results as SQL (DuckDB dialect) ----------------------------------------------

DECODED_EVENTS_SQL = """
WITH raw AS (
  SELECT partition, "offset", decode(value) AS txt FROM shop_event_log),
parsed AS (
  SELECT partition, "offset", txt,
         CASE WHEN json_type(TRY_CAST(txt AS JSON)) = 'OBJECT' THEN txt END AS doc
  FROM raw),
typed AS (
  SELECT partition, "offset",
         doc ->> '$.event_time' AS event_text,
         TRY_CAST(doc ->> '$.user_id' AS BIGINT) AS user_id,
         doc ->> '$.event_type' AS event_type,
         doc ->> '$.category_code' AS category_code,
         doc ->> '$.brand' AS brand,
         TRY_CAST(doc ->> '$.price' AS DOUBLE) AS price
  FROM parsed WHERE doc IS NOT NULL)
SELECT partition, "offset",
       CAST(try_strptime(event_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time,
       user_id, event_type, category_code, brand, price, event_text
FROM typed
WHERE regexp_full_match(event_text, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
  AND try_strptime(event_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

EVENT_LOG_DECODE_SQL = f"""
SELECT partition, "offset", event_time, user_id, event_type, category_code, brand, price
FROM ({DECODED_EVENTS_SQL})
"""

TOPIC_LAST_OFFSETS_SQL = """
SELECT topic, partition, max("offset") AS last_offset FROM shop_event_log GROUP BY topic, partition
"""

TOPIC_PARTITION_TAIL_SQL = """
WITH r AS (SELECT topic, partition, "offset",
                  CAST(row_number() OVER (PARTITION BY topic, partition ORDER BY "offset" DESC) AS INTEGER) AS rank,
                  key, decode(value) AS value FROM shop_event_log)
SELECT * FROM r WHERE rank <= 5
"""

PURCHASE_PRICE_DISTRIBUTION_BY_COUNTRY_SQL = f"""
SELECT u.country, count(*) AS total, avg(e.price) AS mean_price, stddev_samp(e.price) AS std_price,
       min(e.price) AS min_price, max(e.price) AS max_price
FROM ({DECODED_EVENTS_SQL}) e JOIN shop_users u ON e.user_id = u.user_id
WHERE e.event_type = 'PURCHASE' AND e.price > 0
GROUP BY u.country
"""

DAILY_EVENT_COUNTS_FROM_ARCHIVE_SQL = f"""
SELECT strftime(event_time, '%Y') AS year, strftime(event_time, '%m') AS month, strftime(event_time, '%d') AS day,
       event_type, count(*) AS events
FROM ({DECODED_EVENTS_SQL}) GROUP BY 1, 2, 3, 4
"""

_HOURLY_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, CAST(hour(date_trunc('hour', event_time)) AS BIGINT) AS hour_of_day,
       count(*) AS buy_cnt
FROM ({DECODED_EVENTS_SQL}) WHERE event_type = 'PURCHASE' GROUP BY 1, 2
"""

HOURLY_PURCHASE_COUNTS_FROM_ARCHIVE_SQL = _HOURLY_SQL + " ORDER BY window_start"

HOURLY_PURCHASE_COUNTS_SQL = f"""
SELECT h.* FROM ({_HOURLY_SQL}) h
WHERE h.window_start + INTERVAL 1 HOUR <= (SELECT max(event_time) FROM ({DECODED_EVENTS_SQL})) - INTERVAL 10 SECOND
ORDER BY window_start
"""

HOURLY_PURCHASE_RECONCILIATION_SQL = f"""
WITH e AS (SELECT d.*, max(event_time) OVER (ORDER BY l.timestamp, partition, "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
           FROM ({DECODED_EVENTS_SQL}) d JOIN shop_event_log l USING (partition, "offset")),
     h AS (SELECT date_trunc('hour', event_time) AS window_start, count(*) AS batch_cnt,
                  count(*) FILTER (date_trunc('hour', event_time) + INTERVAL 1 HOUR <= watermark) AS late_cnt
           FROM e WHERE event_type = 'PURCHASE' GROUP BY 1),
     c AS (SELECT *, window_start + INTERVAL 1 HOUR <= (SELECT max(event_time) FROM e) - INTERVAL 10 SECOND AS closed FROM h)
SELECT window_start, batch_cnt, CASE WHEN closed THEN batch_cnt - late_cnt END AS speed_cnt, late_cnt, closed
FROM c ORDER BY window_start
"""

HOURLY_PEAK_LOWEST_SQL = f"""
WITH p AS (SELECT hour_of_day, max(buy_cnt) AS peak_buy_cnt FROM ({HOURLY_PURCHASE_COUNTS_SQL}) GROUP BY 1),
     r AS (SELECT CAST(row_number() OVER (ORDER BY peak_buy_cnt, hour_of_day) AS INTEGER) AS rank, hour_of_day, peak_buy_cnt FROM p)
SELECT * FROM r WHERE rank <= 5 ORDER BY rank
"""

EVENT_ARCHIVE_RECORDS_SQL = f"""
SELECT partition, "offset",
       CAST(epoch(timezone('{ARCHIVE_ZONE}', event_time)) AS BIGINT) AS key,
       CAST(json_object('event_time', event_text, 'user_id', user_id, 'event_type', event_type,
                        'category_code', category_code, 'brand', brand, 'price', price,
                        'dt', regexp_replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S'), ':00$', '')) AS VARCHAR) AS value,
       strftime(event_time, '%Y') AS year, strftime(event_time, '%m') AS month, strftime(event_time, '%d') AS day
FROM ({DECODED_EVENTS_SQL})
"""

EVENT_MESSAGES_PUBLISH_SQL = f"""
SELECT partition AS source_partition, "offset" AS source_offset,
       CASE WHEN user_id IS NOT NULL THEN unhex(lpad(hex(user_id), 16, '0')) END AS key,
       '{{"event_time": "' || strftime(event_time, '%Y-%m-%d %H:%M:%S') || '", "user_id": ' || coalesce(CAST(user_id AS VARCHAR), 'null')
       || ', "event_type": "' || coalesce(event_type, 'null') || '", "category_code": "' || coalesce(category_code, 'null')
       || '", "brand": "' || coalesce(brand, 'null') || '", "price": ' || coalesce(CAST(price AS VARCHAR), 'null') || '}}' AS value,
       timezone('UTC', event_time) AS timestamp
FROM ({DECODED_EVENTS_SQL})
"""


# The day archive read back: the archive records without their source position.
ARCHIVE_READ_BACK_SQL = f"SELECT key, value, year, month, day FROM ({EVENT_ARCHIVE_RECORDS_SQL})"

# Sequence-file pairs: archive records with epoch-millisecond keys.
SEQUENCE_FILE_EXPORT_SQL = f"SELECT key * 1000 AS key, value, year, month, day FROM ({EVENT_ARCHIVE_RECORDS_SQL})"

EVENT_QUARANTINE_RECORDS_SQL = """
WITH raw AS (SELECT partition, "offset", decode(value) AS txt FROM shop_event_log),
c AS (
  SELECT partition, "offset", txt,
         CASE WHEN json_type(TRY_CAST(txt AS JSON)) = 'OBJECT' THEN TRY_CAST(txt AS JSON) END AS doc FROM raw)
SELECT partition, "offset", txt AS value,
       CASE WHEN txt IS NULL OR txt = '' THEN 'empty'
            WHEN doc IS NULL THEN 'malformed_json'
            ELSE 'bad_event_time' END AS reason
FROM c
WHERE doc IS NULL
   OR json_type(doc, '$.event_time') IS DISTINCT FROM 'VARCHAR'
   OR NOT regexp_full_match(doc ->> '$.event_time', '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
   OR try_strptime(doc ->> '$.event_time', '%Y-%m-%d %H:%M:%S') IS NULL
"""

HOURLY_PURCHASE_PEAKS_SQL = f"""
SELECT hour_of_day, max(buy_cnt) AS peak_buy_cnt FROM ({HOURLY_PURCHASE_COUNTS_SQL}) GROUP BY 1 ORDER BY 1
"""
