"""Parse landed daily price responses continuously as they land.

Parsing is row-local (no state, no shuffle), so the stream is a file source feeding
the same expressions as the batch parse into a Parquet file sink. The sink's commit log
and the checkpointed source offsets give exactly-once output: a restart resumes after
the last committed batch and neither loses nor repeats a payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockyard.sources.payloads import ingest_daily_quotes

PAYLOAD_SCHEMA = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("endpoint", T.StringType()),
                               T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("body", T.StringType())])


def payload_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_payload_ingest(spark: SparkSession, source: str, output: str, checkpoint: str, days: int = 1,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from ``source`` (a folder of Parquet payload files) into ``output``.

    ``available_now`` processes what has landed and stops; otherwise it runs continuously.
    """
    quotes = ingest_daily_quotes(payload_stream(spark, source, max_files_per_trigger), days)
    writer = quotes.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
