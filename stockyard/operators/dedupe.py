"""First-row-wins de-duplication and insert-if-absent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row that is smallest by ``order`` (ascending, lexicographic).

    Written as ``min(struct(order…, rest…))`` per key, an aggregation with a map-side partial
    step: a key repeated across a third of the table is reduced in every task
    before anything is shuffled, unlike a ``row_number`` window that sorts the whole
    group in one task. ``dropDuplicates`` would keep an arbitrary row.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("__first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"__first.{c}").alias(c) for c in order + rest])


def insert_if_absent(new: DataFrame, existing_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose business key is not stored yet (the stored row wins)."""
    return new.join(existing_keys.select(*keys), on=keys, how="left_anti")
