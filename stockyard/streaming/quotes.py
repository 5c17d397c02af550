"""Load staged price lines continuously, with exactly the result of the batch load.

Each micro-batch is classified and resolved like the batch load. The batch load keeps,
per ticker and day, the first line in ``(source_file, line_no)`` order; in a stream an
earlier line can arrive in a later batch, so the streamed rows keep their origin line
and every batch merges its winners with what earlier batches stored for the same keys:

* keys not stored yet are appended;
* keys whose stored row came from a later line get the better line appended, under the
  key they have; readers take the earliest line of each ticker and day;
* keys stored from an earlier line are skipped.

Files are only ever added, each batch in one write, so a stop at any moment loses nothing.
The final table therefore equals the batch load whatever the batch split. Replaying a
batch after a failure finds its rows stored and changes nothing, so a restart from the
checkpoint adds no duplicates. Rejects are written per batch into a folder named by the
batch id, overwritten on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockyard.operators.dedupe import first_per_key
from stockyard.operators.keys import stored_ticker_keys
from stockyard.operators.numbering import keys_above_max
from stockyard.plans.loads import LINE_ORDER, QUOTES, classify_lines
from stockyard.session import ensure_checkpoint_dir, write_once

STAGED_QUOTES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()),
                                     T.StructField("line_no", T.LongType())]
                                    + [T.StructField(c, T.StringType()) for c in
                                       ("ticker", "trade_date", "open_price", "high_price", "low_price", "close_price",
                                        "volume", "market_cap", "daily_return")])
MEASURES = [dst for _, dst, _, _ in QUOTES.measures]
LOADED_COLUMNS = ["stock_fact_key", "ticker", "source_file", "line_no", "company_key", *MEASURES, "date_key"]


def _loaded_schema() -> T.StructType:
    types = {"stock_fact_key": "bigint", "ticker": "string", "source_file": "string", "line_no": "bigint",
             "company_key": "bigint", "date_key": "int", "volume": "bigint"}
    for _, dst, p, s in QUOTES.measures:
        if p is not None:
            types[dst] = f"decimal({p},{s})"
    return T.StructType.fromDDL(", ".join(f"{c} {types[c]}" for c in LOADED_COLUMNS))


class StreamingQuoteLoad:
    """The state of one continuous load: a base fact, a dimension, and the streamed rows' folder."""

    def __init__(self, spark: SparkSession, company_dim: DataFrame, base_fact: DataFrame, output: str):
        self.spark = spark
        self.dim = company_dim
        self.base = base_fact
        self.output = output.rstrip("/")
        self.loaded_path = f"{self.output}/loaded"
        self.rejects_path = f"{self.output}/rejects"
        self._top: int | None = None
        ensure_checkpoint_dir(spark)

    def loaded(self) -> DataFrame:
        """The streamed rows: the earliest line of each ticker and day; none before the first write."""
        if not self._has_loaded():
            return self.spark.createDataFrame([], _loaded_schema())
        rows = self.spark.read.schema(_loaded_schema()).parquet(self.loaded_path)
        return first_per_key(rows, ["ticker", "date_key"], LINE_ORDER).select(*LOADED_COLUMNS)

    def _has_loaded(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.loaded_path)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Classified once and checkpointed: the rejects and the valid lines share one parse.
        classified = classify_lines(batch, self.dim, QUOTES).checkpoint()
        (classified.filter(F.col("reason").isNotNull())
         .select(*LINE_ORDER, "ticker", "trade_date", "reason", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(self.rejects_path))
        valid = classified.filter(F.col("reason").isNull()).drop("reason", "trade_date")
        # A batch spans a few trading days (bounded by the calendar), so its day list is small;
        # as a literal filter it prunes what is read of the base fact and of the streamed rows.
        days = [r.date_key for r in valid.select("date_key").distinct().collect()]
        if not days:
            return
        base_days = self.base.filter(F.col("date_key").isin(days))
        fresh = valid.join(stored_ticker_keys(base_days, self.dim), ["ticker", "date_key"], "left_anti")
        winners = first_per_key(fresh, ["ticker", "date_key"], LINE_ORDER).checkpoint()
        if winners.isEmpty():
            return
        stored = self.loaded().filter(F.col("date_key").isin(days)).select(
            "ticker", "date_key", F.struct(*LINE_ORDER).alias("stored_line"), "stock_fact_key")
        matched = write_once(winners.join(stored, ["ticker", "date_key"], "left"))
        new = matched.filter(F.col("stored_line").isNull()).drop("stored_line", "stock_fact_key")
        better = matched.filter(F.struct(*LINE_ORDER) < F.col("stored_line"))
        top = self.spark.createDataFrame([(self._largest_key(),)], "stock_fact_key bigint")
        keyed = write_once(keys_above_max(new, [F.col("source_file").asc(), F.col("line_no").asc()], top, "stock_fact_key"))
        rows = keyed.select(*LOADED_COLUMNS).unionByName(better.select(*LOADED_COLUMNS))
        rows.write.mode("append").partitionBy("date_key").parquet(self.loaded_path)
        self._top += keyed.count()

    def _largest_key(self) -> int:
        """The largest key handed out; the stored keys are read once per start."""
        if self._top is None:
            stored = [df.agg(F.max("stock_fact_key")).first()[0] or 0 for df in (self.base, self.loaded())]
            self._top = int(max(stored))
        return self._top

    def appended_rows(self) -> DataFrame:
        """The streamed fact rows, in the fact's columns."""
        return self.loaded().select("stock_fact_key", *QUOTES.column_order[1:])

    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(self.rejects_path)


def start_quote_load(spark: SparkSession, source: str, company_dim: DataFrame, base_fact: DataFrame, output: str,
                     checkpoint: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuoteLoad]:
    """Start the continuous load of staged price files under ``source``."""
    load = StreamingQuoteLoad(spark, company_dim, base_fact, output)
    reader = spark.readStream.schema(STAGED_QUOTES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.foreachBatch(load.process_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(), load
