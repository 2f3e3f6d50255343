"""Class index to name lookup, as a literal array (no Python UDF)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Species names of the flower classifier, by class index 0, 1, 2.
FLOWER_SPECIES = ("setosa", "versicolor", "virginica")


def label_name(index: str | Column, labels: Sequence[str] = FLOWER_SPECIES) -> Column:
    """Name of a class index; an index outside the table fails the job."""
    idx = F.col(index) if isinstance(index, str) else index
    names = F.array(*[F.lit(n) for n in labels])
    ok = (idx == F.floor(idx)) & (idx >= 0) & (idx < len(labels))
    return F.when(ok, F.element_at(names, idx.cast("int") + 1)).otherwise(
        F.raise_error(F.concat(F.lit("unknown class index: "), idx.cast("string")))
    )
