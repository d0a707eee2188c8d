"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_STEPS = 1_000_000


def labelled_sample(rows: DataFrame, label: str, id_col: str, per_label: int, max_labels: int = 200) -> DataFrame:
    """About ``per_label`` rows of each label, picked by a hash of the id.

    The same rows are picked on every run.  Of more than ``max_labels``
    labels, the most frequent are used; rows without a label never are.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count()
    found = counts.orderBy(F.desc("count"), label).limit(max_labels).collect()
    if not found:
        return rows.limit(0)
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(HASH_STEPS))
    shares = F.create_map(*[F.lit(x) for r in found for x in (r[0], int(HASH_STEPS * min(1.0, per_label / r[1])))])
    return rows.where(F.col(label).isNotNull() & (place < shares[F.col(label)]))
