"""Load whole staging files as delivered, and account for every record in them."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.plans import loads
from stockyard.plans.warehouse import Warehouse, append_companies, append_facts
from stockyard.session import write_once
from stockyard.sources.records import assemble_records
from stockyard.sources.staging import LAYOUTS, named_fields


def staged_records(lines: DataFrame) -> DataFrame:
    """``source_file, line_no, text`` of the records in the text lines of staging files, without headers and blank ones.

    ``line_no`` is the record's first line.
    """
    records = assemble_records(lines.dropDuplicates(loads.LINE_ORDER), ["line_no"]).filter("text != ''")
    header = records.groupBy("source_file").agg(F.min("line_no").alias("line_no"))
    return records.join(header, ["source_file", "line_no"], "left_anti")


def _statuses(lines: DataFrame, loaded: DataFrame, reason: str = "reason") -> DataFrame:
    """Each line's outcome: its reason for a reject, ``loaded``, or else ``duplicate``."""
    done = loaded.select(*loads.LINE_ORDER, F.lit("loaded").alias("done"))
    return lines.join(done, loads.LINE_ORDER, "left").select(
        *loads.LINE_ORDER, F.coalesce(reason, "done", F.lit("duplicate")).alias("Status"))


def run_staging_load(wh: Warehouse, lines: DataFrame, as_of=None) -> DataFrame:
    """Load the companies, then prices, then statements of staging files; one row per file and outcome.

    ``lines`` has ``source_file, line_no, text``; a file's name tells its layout. Records short of fields
    and rejected ones are written to ``record_rejects`` with their text. A second run adds no rows anywhere.
    """
    as_of = as_of or datetime.date.today().isoformat()
    records = write_once(staged_records(lines))
    outcomes = []
    for layout in LAYOUTS:
        named = write_once(named_fields(records.filter(F.col("source_file").startswith(layout)), layout))
        short = F.col(LAYOUTS[layout][0]).isNull()
        outcomes.append(named.filter(short).select(*loads.LINE_ORDER, F.lit("short").alias("Status")))
        staged = named.filter(~short).drop("text")
        if layout == "companies":
            considered = append_companies(wh, staged, as_of)
            rejected = considered.filter("reason is not null").select(*loads.LINE_ORDER, "reason")
            outcomes.append(_statuses(staged.join(rejected, loads.LINE_ORDER, "left"), considered.filter("reason is null")))
        else:
            outcomes.append(_statuses(*append_facts(wh, staged, loads.QUOTES if layout == "stock_data" else loads.STATEMENTS)))
    told = write_once(reduce(DataFrame.unionByName, outcomes))
    rejects = records.join(told.filter("Status not in ('loaded', 'duplicate')"), loads.LINE_ORDER).select(
        *loads.LINE_ORDER, "text", F.col("Status").alias("reason"))
    known = wh.read("record_rejects").select(*loads.LINE_ORDER)
    wh.append("record_rejects", write_once(rejects.join(known, loads.LINE_ORDER, "left_anti")))
    return told.groupBy("source_file", "Status").agg(F.count(F.lit(1)).alias("Records"), F.min("line_no").alias("FirstLine"))
