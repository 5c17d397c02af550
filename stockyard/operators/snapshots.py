"""Latest rows: the table-wide latest day, and each group's own latest day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_key(df: DataFrame, key: str = "date_key"):
    """The largest ``key`` of the whole table, as a lazy scalar subquery column."""
    return df.agg(F.max(key)).scalar()


def latest_snapshot(df: DataFrame, key: str = "date_key", value: int | None = None) -> DataFrame:
    """Rows on the table-wide largest ``key``, taken before any other filter.

    Tickers that stopped trading earlier drop out. On a table partitioned by ``key`` the
    subquery becomes a runtime partition filter. When the largest key is already known
    (``value``, e.g. from a warehouse's day list), it is a literal filter instead: no scan
    for the maximum, static partition pruning, and a filter pushed into the Parquet scan.
    """
    if value is not None:
        return df.filter(F.col(key) == F.lit(value))
    return df.filter(F.col(key) == latest_key(df, key))


def latest_per_group(df: DataFrame, group: str = "company_key", key: str = "date_key") -> DataFrame:
    """Rows on each group's own largest ``key``.

    The maximum is a partial (map-side) aggregation, so a group with a huge history costs
    one row per task before the shuffle; the rows are then picked by a semi-join on
    (group, key), which spreads a hot group over its keys.
    """
    latest = df.groupBy(group).agg(F.max(key).alias(key))
    return df.join(latest, on=[group, key], how="left_semi")
