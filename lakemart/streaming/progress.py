"""Writing a micro-batch exactly once, and replacing files without losing a record."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakemart.session import file_system, path_exists


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps for life in its checkpoint; each stream's batches count from 0."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first().value)["id"]


def stage_once(batch: DataFrame, name: str, target: str, by: Sequence[str] = ()) -> str:
    """Write a batch completely to a folder below ``target/_staging``, which readers skip; returns that folder.

    ``name`` tells the batch from all others that are ever written to ``target``. If it has been
    staged completely before, that folder is returned and nothing is written.
    """
    spark = batch.sparkSession
    staging = f"{target}/_staging/{name}"
    fs, folder = file_system(spark, staging)
    tries = [str(x.getPath()) for x in fs.listStatus(folder)] if fs.exists(folder) else []
    complete = next((x for x in tries if path_exists(spark, f"{x}/_SUCCESS")), None)
    if complete is None:
        complete = f"{staging}/{uuid.uuid4().hex[:12]}"
        batch.write.partitionBy(*by).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(complete)
    return complete


def move_in(spark: SparkSession, staged: str, name: str, target: str) -> None:
    """Move the data files of a staged batch that are still there to their places in ``target``."""
    fs, folder = file_system(spark, staged)
    root = fs.getFileStatus(folder).getPath().toString()
    files = fs.listFiles(folder, True)
    while files.hasNext():
        source = files.next().getPath()
        if source.getName().startswith(("_", ".")):
            continue
        place, _, file = source.toString()[len(root) + 1 :].rpartition("/")
        _, home = file_system(spark, f"{target}/{place}" if place else target)
        fs.mkdirs(home)
        if not fs.rename(source, file_system(spark, f"{home}/batch-{name}-{file}")[1]):
            raise OSError(f"{source} could not be moved to {home}")


def write_once(batch: DataFrame, name: str, target: str, by: Sequence[str] = ()) -> None:
    """Add a batch to the Parquet folder ``target`` exactly once, however often it is replayed.

    A replay of an incomplete write starts afresh in another folder; one of a complete write
    only moves the files that are still there.
    """
    move_in(batch.sparkSession, stage_once(batch, name, target.rstrip("/"), by), name, target.rstrip("/"))


def replace_files(rows: DataFrame, target: str, by: Sequence[str], old: Iterable[str]) -> None:
    """Put ``rows`` in place of the files ``old`` of the folder ``target`` (names below it).

    The new files are staged, then a note in ``target/_swaps`` names both sides. From there on,
    :func:`finish_swaps` can complete the change after a stop at any point. New files move in before
    the old ones move out to ``target/_replaced``, so no record is ever missing.
    """
    spark, name = rows.sparkSession, f"swap-{uuid.uuid4().hex}"
    staged = stage_once(rows, name, target, by)
    fs, draft = file_system(spark, f"{target}/_swaps/.{name}")
    out = fs.create(draft, False)
    out.write(json.dumps({"staged": staged, "old": sorted(old)}).encode())
    out.close()
    fs.rename(draft, file_system(spark, f"{target}/_swaps/{name}.open")[1])
    finish_swaps(spark, target)


def finish_swaps(spark: SparkSession, target: str) -> None:
    """Complete the replacements that an earlier run began and didn't finish."""
    fs, notes = file_system(spark, f"{target}/_swaps")
    for note in fs.listStatus(notes) if fs.exists(notes) else []:
        place = note.getPath()
        if not place.getName().endswith(".open"):
            continue
        name = place.getName().removesuffix(".open")
        swap = json.loads(spark.read.text(place.toString(), wholetext=True).first().value)
        move_in(spark, swap["staged"], name, target)
        for file in swap["old"]:
            _, source = file_system(spark, f"{target}/{file}")
            _, away = file_system(spark, f"{target}/_replaced/{name}/{file.rpartition('/')[0]}")
            if fs.exists(source):
                fs.mkdirs(away)
                if not fs.rename(source, away):
                    raise OSError(f"{source} could not be moved to {away}")
        fs.rename(place, file_system(spark, f"{target}/_swaps/{name}.done")[1])
