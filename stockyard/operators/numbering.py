"""Positions, running totals and ranks within groups, without sending a whole group to one task.

A plain ``row_number().over(Window.partitionBy(g).orderBy(o))`` puts every row of a group
in one task, and a window with no partition puts the whole table in one task. Here the
rows are range-partitioned on ``(group, order)`` instead, so a hot group is cut into
several contiguous chunks. Each chunk is numbered locally; a small table of per-chunk
totals, cumulated over the chunks of each group, gives every chunk its offset. The
offsets table has one row per (group, chunk), so it stays small even for a global
numbering of the whole table.

Range partitioning keeps rows with equal sort keys in one partition, which is what
makes tied ranks come out right.

Partition boundaries are sampled anew, and small partitions merged differently, each time
such a plan runs. The partitioned rows are therefore written once to the checkpoint folder,
with partition number and local position as plain values, and both the totals and the final
rows are read from that copy. Building one of these frames runs that write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.joins import null_safe_join
from stockyard.session import write_once

_CHUNK = "__chunk"
_LOCAL = "__local"
_SIZE = "__size"
_OFFSET = "__offset"


def running_total(df: DataFrame, order: list[Column], group: list[str] | tuple = (),
                  weight: str | None = None, out: str = "pos", nullable_groups: bool = True) -> DataFrame:
    """Inclusive running sum of ``weight`` (1 per row when None) within each group, in ``order``.

    With no weight this is the 1-based position of the row; ``order`` should then be a
    total order within the group (add a unique tie-breaker) so the numbering is
    deterministic when tasks are retried. ``nullable_groups=False`` tells that the group
    columns are never null, so the offsets join on the bare columns.
    """
    group = list(group)
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight)
    sort_exprs = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranged = df.repartitionByRange(*sort_exprs).withColumn(_CHUNK, F.spark_partition_id())
    local_window = (Window.partitionBy(*group, _CHUNK).orderBy(*order)
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = write_once(ranged.withColumn(_LOCAL, F.sum(w).over(local_window)))
    sizes = local.groupBy(*group, _CHUNK).agg(F.sum(w).alias(_SIZE))
    before = (Window.partitionBy(*group).orderBy(_CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*group, _CHUNK,
                           F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET))
    non_null = [_CHUNK] + ([] if nullable_groups else group)
    joined = null_safe_join(local, offsets, group + [_CHUNK], non_null=non_null)
    return joined.withColumn(out, (F.col(_OFFSET) + F.col(_LOCAL)).cast("bigint")) \
        .drop(_CHUNK, _LOCAL, _OFFSET)


def positions(df: DataFrame, order: list[Column], group: list[str] | tuple = (),
              out: str = "pos", bounded: bool = False, nullable_groups: bool = True) -> DataFrame:
    """1-based position of each row within its group (the whole table when no group).

    ``bounded`` is for inputs whose size is fixed by construction (a handful of seed
    rows, a top-n cut): they are numbered by one plain window instead.
    """
    if bounded:
        w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
        return df.withColumn(out, F.row_number().over(w).cast("bigint"))
    if not group:
        return global_positions(df, order, out)
    return running_total(df, order, group, None, out, nullable_groups)


def global_positions(df: DataFrame, order: list[Column], out: str = "pos") -> DataFrame:
    """1-based position of every row of the table in ``order``, with one shuffle of the rows.

    The rows are range-partitioned and sorted within each partition; a row's index in its
    partition comes from ``monotonically_increasing_id`` (partition index in the upper
    bits, row index in the lower 33). The per-partition counts, one row per partition,
    are cumulated and broadcast back as offsets.
    """
    sorted_chunks = df.repartitionByRange(*order).sortWithinPartitions(*order)
    chunk = F.spark_partition_id().cast("bigint")
    local = write_once(sorted_chunks.withColumn(_CHUNK, chunk)
                       .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(chunk, 33) + 1))
    sizes = local.groupBy(_CHUNK).agg(F.count(F.lit(1)).alias(_SIZE))
    before = Window.orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_CHUNK, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET))
    joined = local.join(F.broadcast(offsets), _CHUNK)
    return joined.withColumn(out, (F.col(_OFFSET) + F.col(_LOCAL)).cast("bigint")).drop(_CHUNK, _LOCAL, _OFFSET)


def competition_rank(df: DataFrame, value: str, group: list[str] | tuple = (),
                     descending: bool = True, out: str = "rank", nullable: bool = True) -> DataFrame:
    """``1 + number of rows of the group with a strictly better value``: ties share, gaps follow.

    Rows are first counted per distinct (group, value) with a partial aggregation, so a
    value held by a third of the table is one row from then on; the distinct values are
    then cumulated by :func:`running_total`, and the ranks join back on (group, value),
    where adaptive skew-join splitting handles a hot value.
    """
    group = list(group)
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__cnt"))
    order = [F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()]
    cum = running_total(counts, order, group, weight="__cnt", out="__cum", nullable_groups=nullable)
    ranks = cum.select(*group, value, (F.col("__cum") - F.col("__cnt") + 1).cast("int").alias(out))
    return null_safe_join(df, ranks, group + [value], non_null=[] if nullable else group + [value])


def keys_above_max(df: DataFrame, order: list[Column], existing: DataFrame, key: str,
                   out: str | None = None, bounded: bool = False) -> DataFrame:
    """New surrogate keys ``m + 1, m + 2, …`` in ``order``, with ``m`` the largest ``key`` in ``existing``.

    ``m`` is a scalar subquery, so nothing is collected; the numbering is the global
    :func:`positions`, so no single task sees all new rows.
    """
    out = out or key
    current_max = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    numbered = positions(df, order, out="__pos", bounded=bounded)
    return numbered.withColumn(out, (current_max + F.col("__pos")).cast("bigint")).drop("__pos")
