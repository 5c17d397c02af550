"""Relational databases over JDBC: parallel range reads and ordered publishing of the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard import schemas


def jdbc_source(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
                partition_column: str | None = None, lower_bound=None, upper_bound=None,
                num_partitions: int | None = None, properties: dict | None = None,
                fetch_size: int = 10_000) -> DataFrame:
    """Read a table or a query result, split into ``num_partitions`` ranges of ``partition_column``.

    Each range is one task and one query against the database. When the bounds are not
    given they are read first with one aggregate query (min and max run in the
    database), so no rows pass through the driver. Filters and column selections on the
    result are pushed into the generated SQL.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) stockyard_src"
    opts = {"url": url, "dbtable": source, "fetchsize": str(fetch_size), **(properties or {})}
    if partition_column and (lower_bound is None or upper_bound is None):
        bounds_sql = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}) b"
        row = spark.read.format("jdbc").options(**{**opts, "dbtable": bounds_sql}).load().first()
        lower_bound, upper_bound = row["lo"], row["hi"]
    reader = spark.read.format("jdbc").options(**opts)
    if partition_column and lower_bound is not None and upper_bound is not None:
        reader = reader.options(partitionColumn=partition_column, lowerBound=str(lower_bound),
                                upperBound=str(upper_bound), numPartitions=str(num_partitions or 8))
    return reader.load()


def jdbc_sink(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000,
              num_partitions: int | None = None, properties: dict | None = None) -> None:
    """Write a DataFrame to a database table in batched inserts, one connection per task.

    ``num_partitions`` caps concurrent connections (the frame is coalesced, not shuffled).
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.format("jdbc").mode(mode)
     .options(url=url, dbtable=table, batchsize=str(batch_size), **(properties or {})).save())


def publish_star(tables: dict[str, DataFrame], url: str, prefix: str = "", mode: str = "append",
                 properties: dict | None = None) -> list[str]:
    """Publish star tables, dimensions before facts, so foreign keys always find their rows."""
    published = []
    for name in schemas.PUBLISH_ORDER:
        if name in tables:
            jdbc_sink(tables[name], url, f"{prefix}{name}", mode=mode, properties=properties)
            published.append(name)
    return published
