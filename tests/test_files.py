"""File sources and sinks built from small made-up inputs: staging, header-mapped CSV, JSON arrays,
external tables, JDBC ranges and sequence files."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

import pytest

from lakemart.plans import books, countries, staging
from lakemart.sinks.sequence_files import read_sequence_files, write_sequence_files
from lakemart.sources.catalog import register_table


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8"))


@pytest.fixture()
def stage():
    # Made-up staged files, some unfinished.
    root = tempfile.mkdtemp(prefix="run-")
    _write(f"{root}/stage/date=2020-12-01/part-0001.csv.inprogress", "a1\na2")
    _write(f"{root}/stage/date=2020-12-02/part-0000.csv.inprogress", "b1")
    _write(f"{root}/stage/date=2020-12-03/part-0000.csv", "c1,\"x, y\"\nc2 ü\nc2 ü")
    _write(f"{root}/stage/date=2020-12-03/part-0001.csv", "c3\rtail")
    _write(f"{root}/stage/date=2020-12-04/part-0000.csv", "d1")
    return root


def test_ready_files_only(spark, stage):
    rows = sorted(tuple(r) for r in staging.read_ready_lines(spark, f"{stage}/stage").collect())
    assert rows == [
        ("2020-12-03", "part-0000.csv", "c1,\"x, y\""),
        ("2020-12-03", "part-0000.csv", "c2 ü"),
        ("2020-12-03", "part-0000.csv", "c2 ü"),
        ("2020-12-03", "part-0001.csv", "c3\rtail"),
        ("2020-12-04", "part-0000.csv", "d1"),
    ]


def _data_files(folder):
    return [f for f in os.listdir(folder) if not f.startswith((".", "_"))]


def test_compaction_one_file_per_date_and_rerun(spark, stage):
    target = f"{stage}/ods"
    _write(f"{target}/date=2020-11-30/keep.txt", "old")
    staging.compact_partitions(spark, f"{stage}/stage", target)
    assert sorted(d for d in os.listdir(target) if d.startswith("date=")) == ["date=2020-11-30", "date=2020-12-03", "date=2020-12-04"]
    assert len(_data_files(f"{target}/date=2020-12-03")) == 1
    first = sorted(tuple(r) for r in staging.read_partitioned_lines(spark, target).collect())
    staging.compact_partitions(spark, f"{stage}/stage", target)
    second = sorted(tuple(r) for r in staging.read_partitioned_lines(spark, target).collect())
    assert first == second
    assert ("2020-11-30", "old") in first and len([r for r in first if r[0] == "2020-12-03"]) == 4
    assert os.path.exists(f"{stage}/stage/date=2020-12-03/part-0000.csv")


def test_header_mapped_csv(spark):
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up book lists: two files with the columns in different orders.
    _write(f"{root}/books/a.csv", 'Name,Author,User Rating,Reviews,Price,Year,Genre\n"Tale, Two",Ann ,4.5,10,8,2019,Fiction\n'
                                  '"A ""Q"" B",Bo,4.0,,9,2020,Fiction\nShort,Row,4.1,12')
    _write(f"{root}/books/b.csv", 'Genre,Year,Price,Reviews,User Rating,Author,Name\nNon Fiction,2011,5,7,3.9,Cy,Plain\n')
    rows = sorted(tuple(r) for r in books.ingest_books(spark, f"{root}/books").collect())
    assert rows == sorted([
        ("Tale, Two", "Ann ", "4.5", "10", "8", "2019", "Fiction"),
        ('A "Q" B', "Bo", "4.0", None, "9", "2020", "Fiction"),
        ("Short", "Row", "4.1", "12", None, None, None),
        ("Plain", "Cy", "3.9", "7", "5", "2011", "Non Fiction"),
    ])
    msg = books.book_messages(books.ingest_books(spark, f"{root}/books")).where("value like '%Plain%'").first()
    assert msg.key == msg.value == '{"name":"Plain","author":"Cy","userRating":"3.9","reviews":"7","price":"5","year":"2011","genre":"Non Fiction"}'


def test_json_array_export(spark):
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up country documents covering capital and area edge cases.
    docs = [
        {"name": {"official": "A"}, "region": "AFRICA", "capital": ["x", "y"], "area": 2.7, "extra": 1},
        {"name": {"official": "B"}, "region": "Africa", "capital": [], "area": 10.0},
        {"name": {"official": "C"}, "region": "Africa ", "capital": ["z"], "area": 99.0},
        {"name": {"official": "D"}, "region": "africa", "capital": None, "area": None},
        {"name": {"official": "E"}, "region": "africa", "capital": ["e"], "area": 10.9},
    ]
    _write(f"{root}/docs/countries.json", json.dumps(docs))
    out = countries.region_top_export(spark, f"{root}/docs", f"{root}/top")
    assert [tuple(r) for r in out.collect()] == [(1, "B", "", 10), (2, "E", "e", 10), (3, "A", "x", 2), (4, "D", "", None)]
    text = "".join(open(os.path.join(f"{root}/top", f)).read() for f in _data_files(f"{root}/top"))
    assert text.lstrip().startswith("[") and "\n" in text.strip()


def test_external_table_drop_keeps_files(spark):
    root = tempfile.mkdtemp(prefix="run-")
    _write(f"{root}/t/part.csv", '1,"a,b",17031400708\n2,,\n')
    df = register_table(spark, "tiny_ext", "id int, s string, tract bigint", "csv", f"{root}/t", {"escape": '"'})
    assert sorted(tuple(r) for r in df.collect()) == [(1, "a,b", 17031400708), (2, None, None)]
    spark.sql("DROP TABLE tiny_ext")
    assert os.path.exists(f"{root}/t/part.csv")


def test_sequence_files_round_trip(spark):
    root = tempfile.mkdtemp(prefix="run-")
    pairs = spark.createDataFrame(
        [(1609452000000, "a", "2021", "01", "01"), (1609538400000, "b", "2021", "01", "02"), (5, "small", "2021", "01", "02")],
        "key bigint, value string, year string, month string, day string",
    )
    parts = write_sequence_files(spark, pairs, f"{root}/seq", f"{root}/staging")
    back = sorted(tuple(r) for r in read_sequence_files(spark, f"{root}/seq", parts).collect())
    assert back == [(1609452000000, "a", "2021", "01", "01"), (1609538400000, "b", "2021", "01", "02")]
    with open(os.path.join(f"{root}/seq/year=2021/month=01/day=01", _data_files(f"{root}/seq/year=2021/month=01/day=01")[0]), "rb") as fh:
        head = fh.read(200)
    assert head.startswith(b"SEQ") and b"org.apache.hadoop.io.LongWritable" in head


def test_topic_folder_offsets_are_dense_per_partition(spark):
    from lakemart.sinks.topics import json_messages, write_topic
    from lakemart.sources.topics import read_topic

    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "topic")
    rows = spark.range(0, 500, numPartitions=5).selectExpr("cast(id % 37 AS string) AS k", "id")
    write_topic(json_messages(rows, [("k", "k"), ("id", "id")]), path, "t", partitions=3)
    back = read_topic(spark, path).collect()
    assert len(back) == 500
    by_part = {}
    for r in back:
        by_part.setdefault(r.partition, []).append(r.offset)
    assert set(by_part) <= {0, 1, 2}
    for offsets in by_part.values():
        assert sorted(offsets) == list(range(len(offsets)))
    # the same key always lands in the same partition
    seen = {}
    for r in back:
        assert seen.setdefault(bytes(r.key), r.partition) == r.partition


def test_parquet_load_twice_gives_the_same_rows(spark):
    from lakemart.sources.catalog import convert_table

    root = tempfile.mkdtemp(prefix="run-")
    _write(f"{root}/src/part.csv", "1,a\n2,b\n")
    register_table(spark, "load_src", "id int, s string", "csv", f"{root}/src")
    register_table(spark, "load_dst", "id int, s string", "parquet", f"{root}/dst")
    convert_table(spark, "load_src", "load_dst")
    rows = sorted(tuple(r) for r in convert_table(spark, "load_src", "load_dst").collect())
    assert rows == [(1, "a"), (2, "b")]
    spark.sql("DROP TABLE load_dst")
    assert spark.read.parquet(f"{root}/dst").count() == 2


def test_compaction_append_mode_adds_lines(spark, stage):
    target = f"{stage}/ods-append"
    staging.compact_partitions(spark, f"{stage}/stage", target, mode="append")
    staging.compact_partitions(spark, f"{stage}/stage", target, mode="append")
    rows = [r for r in staging.read_partitioned_lines(spark, target).collect() if r.date == "2020-12-04"]
    assert len(rows) == 2
    with pytest.raises(ValueError):
        staging.compact_partitions(spark, f"{stage}/stage", target, mode="ignore")


def test_compaction_can_spread_a_large_date(spark):
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up staged file with many lines for one date.
    _write(f"{root}/stage/date=2020-12-05/part-0000.csv", "\n".join(f"line {i}" for i in range(300)))
    staging.compact_partitions(spark, f"{root}/stage", f"{root}/ods", files_per_partition=3)
    files = _data_files(f"{root}/ods/date=2020-12-05")
    assert 1 <= len(files) <= 3
    lines = sorted(r.line for r in staging.read_partitioned_lines(spark, f"{root}/ods").collect())
    assert lines == sorted(f"line {i}" for i in range(300))
