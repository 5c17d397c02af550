"""Whole staging files against a reader that goes through the text character by character."""

import os

import pytest
from pyspark.sql import functions as F

from stockyard.plans import staging_load
from stockyard.plans import warehouse as W
from stockyard.sources.records import assemble_records, split_fields
from stockyard.tables import read_table


def plain_records(lines):
    """``(first line, fields)`` of each record in ``(line_no, text)`` lines."""
    records, fields, field, quoted, first = [], [], "", False, None
    for line_no, text in sorted(lines):
        text = text.removesuffix("\r")
        first, i = line_no if first is None else first, 0
        while i < len(text):
            c = text[i]
            if quoted and text[i:i + 2] == '""':
                field, i = field + '"', i + 1
            elif c == '"':
                quoted = not quoted
            elif c == "," and not quoted:
                fields, field = [*fields, field], ""
            else:
                field += c
            i += 1
        if quoted:
            field += "\n"
        else:
            records.append((first, [*fields, field]))
            fields, field, first = [], "", None
    return records


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_records_equal_a_plain_reader(spark, request, folder):
    lines = read_table(spark, request.getfixturevalue(folder), "staging_files").distinct()
    files = {}
    for r in lines.collect():
        files.setdefault(r.source_file, []).append((r.line_no, r.text))
    want = {(name, first): fields for name, text in files.items() for first, fields in plain_records(text)}
    got = assemble_records(lines, ["line_no"]).select("source_file", "line_no", split_fields(F.col("text")).alias("f")).collect()
    assert {(r.source_file, r.line_no): r.f for r in got} == want


def test_quotes_anywhere_in_a_field(spark):
    # Made-up lines for the test.
    texts = ['a,"b ""c"" d",', ',x"y,z"w', '""""', '""', '"x""",""', "plain,,", '"one', "", 'two"",""three",4', '"open,', "end"]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "source_file string, line_no bigint, text string")
    got = assemble_records(lines, ["line_no"]).select("line_no", split_fields(F.col("text")).alias("f")).orderBy("line_no").collect()
    want = plain_records(enumerate(texts))
    assert [(r.line_no, r.f) for r in got[:-1]] == want and got[-1].f == ["open,\nend"]


def test_every_record_is_accounted_for_once(spark, scratch, sf001):
    wh = W.Warehouse(spark, os.path.join(scratch, "wh"))
    W.create_star_schema(wh)
    tables = ("company_dim", "daily_stock", "financial_facts")
    for table in tables:
        wh.append(table, read_table(spark, sf001, table))
    before = {t: wh.read(t).count() for t in tables}
    lines = read_table(spark, sf001, "staging_files")
    found = staging_load.run_staging_load(wh, lines, "2026-01-06").collect()
    assert sum(r.Records for r in found) == staging_load.staged_records(lines).count()
    loaded = {kind: sum(r.Records for r in found if r.Status == "loaded" and r.source_file.startswith(kind))
              for kind in ("companies", "stock_data", "financials")}
    after = {t: wh.read(t).count() for t in tables}
    assert [after[t] - before[t] for t in tables] == list(loaded.values()) and min(loaded.values()) > 0
    rejects = wh.read("record_rejects")
    assert rejects.count() == sum(r.Records for r in found if r.Status not in ("loaded", "duplicate"))
    assert rejects.filter("text is null or reason is null").isEmpty()
    again = staging_load.run_staging_load(wh, lines, "2026-01-06")
    assert again.filter("Status = 'loaded'").isEmpty() and wh.read("record_rejects").count() == rejects.count()
    assert {t: wh.read(t).count() for t in tables} == after
