"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   non_null: tuple | list = ()) -> DataFrame:
    """Equi-join on ``keys`` where null equals null, keeping one copy of each key column.

    Plain ``on=keys`` joins drop null keys; grouping columns such as a null sector are a
    real group in the reports, so their rows must still find their aggregate. Keys listed
    in ``non_null`` are known never to be null and join by plain equality, which keeps
    the hash partitioning on the bare columns (a null-safe key hashes an expression).
    """
    if all(k in non_null for k in keys):
        return left.join(right, on=list(keys), how=how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b, [(left[k] == renamed[f"__r_{k}"]) if k in non_null
                                       else left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
