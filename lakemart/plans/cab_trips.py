"""City cab trip reports: monthly volume and its change, revenue leaders, distance shares,
and the typed text and Parquet tables the reports run on.

Company names are compared as exact text (case and trailing spaces
distinguish companies) and a NULL company is a group of its own. Every report
is one grouped aggregation with map-side combining, so the company holding a
tenth of the trips adds one partial row per task, not a hot shuffle key; the
windows that follow run over the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions import exact_timestamp, month_label
from lakemart.operators.aggregates import count_by, range_shares, totals_by
from lakemart.operators.topk import top_k
from lakemart.operators.windows import period_change, top_n_per_group
from lakemart.session import load_table
from lakemart.sinks.versions import merge_rows, read_version
from lakemart.sources.catalog import convert_table, register_table

# The 23 columns of the trip tables, census tracts widened to bigint (11-digit codes).
TRIP_COLUMNS_DDL = (
    "unique_key string, taxi_id string, trip_start_timestamp string, trip_end_timestamp string, "
    "trip_seconds int, trip_miles float, pickup_census_tract bigint, dropoff_census_tract bigint, "
    "pickup_community_area int, dropoff_community_area int, fare float, tips float, tolls float, "
    "extras float, trip_total float, payment_type string, company string, pickup_latitude float, "
    "pickup_longitude float, pickup_location string, dropoff_latitude float, dropoff_longitude float, "
    "dropoff_location string"
)

# The same table, stored in a folder for each month in which trips start.
MONTHLY_TRIPS_DDL = f"{TRIP_COLUMNS_DDL}, start_month string"

# Text layout of the comma-separated trip files: no header, '"' quotes and doubles quotes, empty is NULL.
TRIP_CSV_OPTIONS = {"header": "false", "sep": ",", "quote": '"', "escape": '"', "nullValue": ""}


def trip_month(column: str = "trip_start_timestamp") -> Column:
    """'yyyy-MM' of a 'yyyy-MM-dd HH:mm:ss' text timestamp; NULL when missing or unreadable."""
    return month_label(exact_timestamp(column))


def _revenue_order() -> list[Column]:
    return [F.col("total").desc_nulls_last(), F.col("company").asc_nulls_first()]


def monthly_change(trips: DataFrame) -> DataFrame:
    """Trips per month and the change from the previous month present (0 for the first)."""
    monthly = count_by(trips.select(trip_month().alias("date_month")), "date_month")
    return period_change(monthly, "date_month", "total").orderBy(F.col("date_month").asc_nulls_last())


def monthly_change_by_company(trips: DataFrame) -> DataFrame:
    """As :func:`monthly_change`, separately for each company."""
    monthly = count_by(trips.select("company", trip_month().alias("date_month")), ["company", "date_month"])
    return period_change(monthly, "date_month", "total", by=["company"]).orderBy(
        F.col("company").asc_nulls_first(), F.col("date_month").asc_nulls_last()
    )


def company_totals(trips: DataFrame) -> DataFrame:
    """Summed trip_total (double) and trip count per company."""
    return totals_by(trips, "company", "trip_total", rows="trips")


def _leaders(trips: DataFrame, n: int) -> DataFrame:
    return top_k(totals_by(trips, "company", "trip_total"), _revenue_order(), n, rank="rn")


def top_companies(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` companies with the largest summed trip_total, as (rn, company)."""
    return _leaders(trips, n).select(F.col("rn").cast("int"), "company").orderBy("rn")


def top_companies_per_month(trips: DataFrame, n: int = 10) -> DataFrame:
    """For each month, the ``n`` companies with the largest summed trip_total, ranked."""
    dated = trips.select(trip_month().alias("date_month"), "company", "trip_total").where(
        F.col("date_month").isNotNull()
    )
    totals = totals_by(dated, ["date_month", "company"], "trip_total")
    ranked = top_n_per_group(totals, ["date_month"], _revenue_order(), n, rank="rn")
    return ranked.select("date_month", F.col("rn").cast("int"), "company", "total").orderBy("date_month", "rn")


def mile_shares(trips: DataFrame) -> DataFrame:
    """Percent of all trips below 5 miles, 5-15, 16-25 and 26-100 (inclusive), as one row."""
    m = F.col("trip_miles")
    return range_shares(
        trips,
        [
            ("trip_miles4", m < 5),
            ("trip_miles5_15", (m >= 5) & (m <= 15)),
            ("trip_miles16_25", (m >= 16) & (m <= 25)),
            ("trip_miles26_100", (m >= 26) & (m <= 100)),
        ],
    )


def declare_csv_trips(spark: SparkSession, location: str, name: str = "cab_trips_csv") -> DataFrame:
    """Declare the typed 23-column table over headerless comma-separated trip files."""
    return register_table(spark, name, TRIP_COLUMNS_DDL, "csv", location, TRIP_CSV_OPTIONS)


def load_parquet_trips(
    spark: SparkSession, source_table: str, location: str, name: str = "cab_trips_parquet"
) -> DataFrame:
    """Declare the Parquet trip table at ``location`` and fill it from ``source_table``, replacing its rows."""
    register_table(spark, name, TRIP_COLUMNS_DDL, "parquet", location)
    return convert_table(spark, source_table, name)


def merge_trips(spark: SparkSession, export: DataFrame, path: str) -> DataFrame:
    """Merge a trip export into the trip table at ``path`` and return the table.

    A trip is known by its ``unique_key``: one in both takes the export's values, rows of the export
    that share a key count once. Only months in which a trip changes are written anew; readers see
    the table as it was until all of them are ready.
    """
    month = F.substr("trip_start_timestamp", F.lit(1), F.lit(7)).alias("start_month")
    merge_rows(export.dropDuplicates(["unique_key"]).select("*", month), path, MONTHLY_TRIPS_DDL, ["unique_key"], ["start_month"])
    return read_merged_trips(spark, path)


def read_merged_trips(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table that :func:`merge_trips` fills."""
    return read_version(spark, path, MONTHLY_TRIPS_DDL).drop("start_month")


def report_lines(trips: DataFrame) -> DataFrame:
    """The monthly, company and mile reports as lines ``(report, position, label, value, change)``."""
    place = F.row_number().over(Window.orderBy(F.col("date_month").asc_nulls_last()))
    monthly = monthly_change(trips).select(
        F.lit("monthly_trips").alias("report"), place.alias("position"), F.col("date_month").alias("label"),
        F.col("total").cast("double").alias("value"), F.col("dynamic").cast("bigint").alias("change"),
    )
    none = F.lit(None).cast("bigint")
    leaders = _leaders(trips, 10).select(F.lit("top_companies"), F.col("rn").cast("int"), "company", "total", none)
    shares = mile_shares(trips)
    lines = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(name).alias("label"), F.col(name).alias("value")) for i, name in enumerate(shares.columns, 1)])
    miles = shares.select(F.inline(lines)).select(F.lit("mile_shares"), "*", none)
    return monthly.union(leaders).union(miles)


def run_trip_reports(spark: SparkSession, text_path: str, parquet_path: str) -> DataFrame:
    """Load headerless trip files into the Parquet trip table, replacing its rows, and make all reports from it."""
    declare_csv_trips(spark, text_path, name="cab_trips_text")
    return report_lines(load_parquet_trips(spark, "cab_trips_text", parquet_path))


# ---- jobs over a folder of tables ---------------------------------------------------------


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "cab_trips")


def monthly_trip_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_change(_trips(spark, tables_dir))


def monthly_trip_change_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_change_by_company(_trips(spark, tables_dir))


def company_revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_totals(_trips(spark, tables_dir))


def top_revenue_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_companies(_trips(spark, tables_dir))


def top_revenue_companies_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_companies_per_month(_trips(spark, tables_dir))


def trip_mile_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mile_shares(_trips(spark, tables_dir))


# ---- expected results as SQL (DuckDB dialect) ----------------------------------------------

_MONTH_SQL = "strftime(try_strptime(trip_start_timestamp, '%Y-%m-%d %H:%M:%S'), '%Y-%m')"

MONTHLY_TRIP_CHANGE_SQL = f"""
WITH m AS (SELECT {_MONTH_SQL} AS date_month, count(*) AS total FROM cab_trips GROUP BY 1)
SELECT date_month, total,
       total - coalesce(lag(total) OVER (ORDER BY date_month ASC NULLS LAST), total) AS dynamic
FROM m ORDER BY date_month ASC NULLS LAST
"""

MONTHLY_TRIP_CHANGE_BY_COMPANY_SQL = f"""
WITH m AS (SELECT company, {_MONTH_SQL} AS date_month, count(*) AS total FROM cab_trips GROUP BY 1, 2)
SELECT company, date_month, total,
       total - coalesce(lag(total) OVER (PARTITION BY company ORDER BY date_month ASC NULLS LAST), total) AS dynamic
FROM m
"""

COMPANY_REVENUE_TOTALS_SQL = """
SELECT company, sum(CAST(trip_total AS DOUBLE)) AS total, count(*) AS trips FROM cab_trips GROUP BY company
"""

TOP_REVENUE_COMPANIES_SQL = """
WITH t AS (SELECT company, sum(CAST(trip_total AS DOUBLE)) AS total FROM cab_trips GROUP BY company),
     r AS (SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, company ASC NULLS FIRST) AS INTEGER) AS rn,
                  company FROM t)
SELECT rn, company FROM r WHERE rn <= 10 ORDER BY rn
"""

TOP_REVENUE_COMPANIES_PER_MONTH_SQL = f"""
WITH t AS (SELECT {_MONTH_SQL} AS date_month, company, sum(CAST(trip_total AS DOUBLE)) AS total
           FROM cab_trips WHERE {_MONTH_SQL} IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT date_month, CAST(row_number() OVER (PARTITION BY date_month
                  ORDER BY total DESC NULLS LAST, company ASC NULLS FIRST) AS INTEGER) AS rn, company, total FROM t)
SELECT date_month, rn, company, total FROM r WHERE rn <= 10 ORDER BY date_month, rn
"""

TRIP_MILE_SHARES_SQL = """
SELECT (CAST(sum(CASE WHEN trip_miles < 5 THEN 1 ELSE 0 END) AS DOUBLE) / count(*)) * 100 AS trip_miles4,
       (CAST(sum(CASE WHEN trip_miles >= 5 AND trip_miles <= 15 THEN 1 ELSE 0 END) AS DOUBLE) / count(*)) * 100 AS trip_miles5_15,
       (CAST(sum(CASE WHEN trip_miles >= 16 AND trip_miles <= 25 THEN 1 ELSE 0 END) AS DOUBLE) / count(*)) * 100 AS trip_miles16_25,
       (CAST(sum(CASE WHEN trip_miles >= 26 AND trip_miles <= 100 THEN 1 ELSE 0 END) AS DOUBLE) / count(*)) * 100 AS trip_miles26_100
FROM cab_trips
"""

TRIP_REPORTS_SQL = f"""
WITH m AS ({MONTHLY_TRIP_CHANGE_SQL}),
     t AS (SELECT company, sum(CAST(trip_total AS DOUBLE)) AS total FROM cab_trips GROUP BY company),
     s AS ({TRIP_MILE_SHARES_SQL})
SELECT 'monthly_trips' AS report, CAST(row_number() OVER (ORDER BY date_month ASC NULLS LAST) AS INTEGER) AS position,
       date_month AS label, CAST(total AS DOUBLE) AS value, dynamic AS change FROM m
UNION ALL
SELECT 'top_companies', CAST(r.rn AS INTEGER), r.company, t.total, NULL
FROM ({TOP_REVENUE_COMPANIES_SQL}) r JOIN t ON r.company IS NOT DISTINCT FROM t.company
UNION ALL SELECT 'mile_shares', 1, 'trip_miles4', trip_miles4, NULL FROM s
UNION ALL SELECT 'mile_shares', 2, 'trip_miles5_15', trip_miles5_15, NULL FROM s
UNION ALL SELECT 'mile_shares', 3, 'trip_miles16_25', trip_miles16_25, NULL FROM s
UNION ALL SELECT 'mile_shares', 4, 'trip_miles26_100', trip_miles26_100, NULL FROM s
"""

# The typed tables hold exactly the source rows.
CAB_TRIPS_TABLE_SQL = "SELECT * FROM cab_trips"
