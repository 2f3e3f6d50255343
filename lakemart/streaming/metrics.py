"""Counts that a stream observes about itself, summed over its whole life beside its checkpoint."""

from __future__ import annotations

import json
import time

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from lakemart.session import file_system, path_exists
from lakemart.streaming.progress import stream_id


def _stored(spark: SparkSession, checkpoint: str, batch: int) -> dict[str, int] | None:
    """Sums up to and with a batch; None if they were never stored."""
    place = f"{checkpoint}/observed/{batch}"
    return json.loads(spark.read.text(place, wholetext=True).first().value) if path_exists(spark, place) else None


def _store(spark: SparkSession, checkpoint: str, batch: int, sums: dict[str, int]) -> None:
    """Keep the sums of a batch. Readers may wait for a new file, so it gets its name when it is complete."""
    fs, place = file_system(spark, f"{checkpoint}/observed/{batch}")
    _, draft = file_system(spark, f"{checkpoint}/observed/.{batch}")
    known = fs.exists(place)
    out = fs.create(place if known else draft, True)
    out.write(json.dumps(sums).encode())
    out.close()
    if not known and not fs.rename(draft, place):
        raise OSError(f"{draft} could not be moved to {place}")


class TotalsKeeper(StreamingQueryListener):
    """Adds the observed counts of each micro-batch of one stream to the sums before it.

    A batch that runs again after a restart replaces its sums, so every batch counts once.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark, self.checkpoint, self.own = spark, checkpoint, None

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if not progress.observedMetrics:
            return
        self.own = self.own or stream_id(self.spark, self.checkpoint)
        before = _stored(self.spark, self.checkpoint, progress.batchId - 1) if progress.batchId else {}
        if str(progress.id) != self.own or before is None:
            return
        found = {name: n or 0 for row in progress.observedMetrics.values() for name, n in row.asDict().items()}
        _store(self.spark, self.checkpoint, progress.batchId, {name: n + before.get(name, 0) for name, n in found.items()})

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.id) == self.own:
            self.spark.streams.removeListener(self)


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """Number of the last micro-batch that a stream has completed; -1 if there is none."""
    fs, folder = file_system(spark, f"{checkpoint}/commits")
    done = [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(x) for x in done if x.isdigit()), default=-1)


def observed_totals(spark: SparkSession, checkpoint: str, batch: int, patience: float = 30.0) -> dict[str, int] | None:
    """Sums of all observed counts up to and with a batch.

    They arrive shortly after the batch. None: they haven't after ``patience`` seconds, because
    the process once ended between a batch and its sums.
    """
    until = time.monotonic() + patience
    while (found := _stored(spark, checkpoint, batch)) is None and time.monotonic() < until:
        time.sleep(0.1)
    return found
