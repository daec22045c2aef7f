"""Bounded samples of labelled documents, and the split into training and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BINS = 1_000_000


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of documents kept for testing: crc32 of the id as text, modulo 4, is 2."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def bounded_sample(rows: DataFrame, key: str, label: str, per_label: int, max_labels: int | None = None) -> DataFrame:
    """About ``per_label`` rows of each label at most, chosen by a hash of ``key``, with a ``weight``.

    The weight is the number of rows that a sampled row stands for.  The choice does not depend on how the
    rows are partitioned.  With ``max_labels``, only so many of the most frequent labels take part.
    Rows with a null key or label are left out.
    """
    rows = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    counts = rows.groupBy(label).count()
    counts = counts.orderBy(F.desc("count"), label).limit(max_labels) if max_labels else counts
    kept = counts.select(label, F.greatest(F.lit(1.0), F.col("count") / per_label).alias("weight"))
    return rows.join(F.broadcast(kept), label).where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_BINS)) * F.col("weight") < _BINS)
