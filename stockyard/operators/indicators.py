"""Price indicators over each company's series: moving averages and RSI.

A series is one company key's rows ordered by date. ``(company_key, date_key)`` is unique,
so a series holds at most one row per trading day: however large the fact grows, one
window partition is bounded by the calendar (about 250 rows a year), which is why a
plain ``Window.partitionBy(company_key)`` is the right plan here. All indicators share one
exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _series(frame_start: int | None = None) -> Window:
    w = Window.partitionBy("company_key").orderBy("date_key")
    return w if frame_start is None else w.rowsBetween(frame_start, Window.currentRow)


def moving_average(rows: int, value: str = "close_price") -> Column:
    """Mean of the row and the ``rows - 1`` before it, half up to 2 decimals; null until full.

    Decimal averages of cents over 50 or 200 rows are exact at 6 places, so the final
    rounding sees the exact mean.
    """
    w = _series(-(rows - 1))
    mean = F.avg(F.col(value)).over(w)
    full = F.count(F.col(value)).over(w) == rows
    return F.when(full, F.round(mean, 2)).cast("decimal(12,2)")


def rsi(period: int = 14, value: str = "close_price") -> Column:
    """Simple-average RSI over the last ``period`` close-to-close changes, half up to 2 decimals.

    ``100 * gains / (gains + losses)``, 50 when both are 0, null for the first ``period``
    rows of a series (fewer than ``period`` changes).
    """
    change = F.col(value) - F.lag(F.col(value)).over(_series())
    return _rsi_from_change(change, period)


def _rsi_from_change(change: Column, period: int) -> Column:
    w = _series(-(period - 1))
    gains = F.sum(F.when(change > 0, change).otherwise(F.lit(0))).over(w)
    losses = F.sum(F.when(change < 0, -change).otherwise(F.lit(0))).over(w)
    changes = F.count(change).over(w)
    value = F.when(gains + losses == 0, F.lit(50)).otherwise(F.try_divide(gains * 100, gains + losses))
    return F.when(changes == period, F.round(value, 2)).cast("decimal(6,2)")


def with_moving_averages(daily_stock: DataFrame) -> DataFrame:
    return daily_stock.withColumn("MovingAvg50", moving_average(50)).withColumn("MovingAvg200", moving_average(200))


def with_rsi(daily_stock: DataFrame, period: int = 14) -> DataFrame:
    # The change column is materialised first so the RSI frame sums a plain column.
    changed = daily_stock.withColumn("__change", F.col("close_price") - F.lag("close_price").over(_series()))
    return changed.withColumn("RSI", _rsi_from_change(F.col("__change"), period)).drop("__change")


def backfill_indicators(daily_stock: DataFrame, period: int = 14) -> DataFrame:
    """The daily fact with ``moving_avg_50``, ``moving_avg_200`` and ``rsi`` filled over full history.

    Every other column is unchanged; rows whose series is too short keep null.
    """
    cols = daily_stock.columns
    filled = with_rsi(with_moving_averages(daily_stock), period)
    replaced = {"moving_avg_50": F.col("MovingAvg50"), "moving_avg_200": F.col("MovingAvg200"),
                "rsi": F.col("RSI")}
    return filled.select(*[replaced.get(c, F.col(c)).alias(c) for c in cols])
