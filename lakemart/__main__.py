"""Run one job from the command line.

    python -m lakemart JOB TABLES_DIR [--out PATH] [--master local[8]] [--rows 20] [--explain]

JOB is a job name such as ``borough_distance_distribution``; TABLES_DIR holds
``<table>.parquet`` inputs. The result is shown, or written as Parquet to --out.
"""

from __future__ import annotations

import argparse
import importlib

# Job name -> module holding a function of the same name taking (spark, tables_dir).
JOBS = {
    **{n: "lakemart.plans.taxi" for n in (
        "borough_popularity", "pickup_time_popularity", "borough_distance_distribution",
        "zone_distance_distribution", "unmatched_dropoff_trips", "zone_table_validation",
        "pickup_time_text_export", "distribution_mart_db_roundtrip", "borough_trip_flows")},
    **{n: "lakemart.plans.cab_trips" for n in (
        "monthly_trip_change", "monthly_trip_change_by_company", "company_revenue_totals",
        "top_revenue_companies", "top_revenue_companies_per_month", "trip_mile_shares")},
    "top_countries_per_region": "lakemart.plans.countries",
    **{n: "lakemart.plans.events" for n in (
        "event_log_decode", "event_quarantine_records", "event_archive_records", "event_messages_publish",
        "topic_last_offsets", "topic_partition_tail", "purchase_price_distribution_by_country",
        "daily_event_counts_from_archive", "hourly_purchase_counts_from_archive", "hourly_peak_lowest",
        "hourly_purchase_peaks", "hourly_purchase_reconciliation",
        "late_event_drops")},
    **{n: "lakemart.plans.shoppers" for n in ("user_sessions", "category_purchase_funnel")},
    **{n: "lakemart.streaming.archives" for n in ("archive_day_deduplication", "event_archive_replay")},
    **{n: "lakemart.streaming.jobs" for n in (
        "event_day_archive_stream", "hourly_purchase_counts", "event_dual_layer_job",
        "archive_day_compaction", "event_sequence_file_export")},
    "live_sales_job": "lakemart.streaming.sales",
    "abandoned_carts": "lakemart.streaming.carts",
    **{n: "lakemart.plans.trip_upkeep" for n in ("taxi_trip_cleaning_job", "taxi_demand_forecast")},
    "cab_fare_model_training": "lakemart.plans.fares",
    **{n: "lakemart.plans.flowers" for n in (
        "flower_model_training", "flower_feed_decode", "flower_feed_quarantine", "flower_batch_scoring",
        "flower_feature_lines", "flower_feature_drift", "flower_model_selection_job")},
    **{n: "lakemart.streaming.scoring" for n in ("flower_stream_scoring", "flower_train_and_score_job", "prediction_topic_job")},
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakemart", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan first")
    args = parser.parse_args(argv)

    from lakemart.session import build_session

    spark = build_session(args.master)
    job = getattr(importlib.import_module(JOBS[args.job]), args.job)
    result = job(spark, args.tables_dir)
    if args.explain:
        result.explain("formatted")
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
