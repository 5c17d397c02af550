"""Landed market-data feed responses (``ticker, endpoint, fetched_at, body``) into records.

Each body is parsed inside its own row with built-in JSON and array functions
(``from_json``, ``json_object_keys``, ``filter``, ``slice``, ``posexplode``), so parsing
needs no shuffle and no Python; a body is at most a few kilobytes. The number of records
a body yields is also known per row, which is what :func:`rejected_payloads` reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.finance import daily_return, zero_fallback
from stockyard.functions.numeric import lenient_double, lenient_int, lenient_long
from stockyard.operators.dedupe import first_per_key
from stockyard.operators.numbering import positions

DAILY = "TIME_SERIES_DAILY"
OVERVIEW = "OVERVIEW"
INCOME = "INCOME_STATEMENT"
BALANCE = "BALANCE_SHEET"

# Overview keys that make a body a company record.
OVERVIEW_KEYS = ("Name", "Sector", "Industry", "Exchange", "Country", "MarketCapitalization", "FullTimeEmployees")
# Income statement report keys and the record column each fills.
INCOME_FIELDS = (("totalRevenue", "Revenue"), ("grossProfit", "GrossProfit"),
                 ("operatingIncome", "OperatingIncome"), ("netIncome", "NetIncome"), ("ebitda", "EBITDA"))
# Balance sheet report keys read from each quarterly entry.
BALANCE_KEYS = ("totalAssets", "totalLiabilities", "cashAndCashEquivalentsAtCarryingValue",
                "cashAndShortTermInvestments", "shortLongTermDebtTotal", "shortTermDebt", "longTermDebt")
# Fields of one daily price line, after the date.
DAILY_MIN_FIELDS = 5

QUOTE_COLUMNS = ["Ticker", "Date", "OpenPrice", "HighPrice", "LowPrice", "ClosePrice", "AdjustedClose", "Volume",
                 "DailyReturn"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(body) -> Column:
    """True when the text is a valid JSON object (``{}`` included); never null."""
    return F.coalesce(F.json_object_keys(_col(body)).isNotNull(), F.lit(False))


def is_json(body) -> Column:
    """True when the text is a valid JSON object or array."""
    return is_json_object(body) | F.coalesce(F.json_array_length(_col(body)).isNotNull(), F.lit(False))


def json_string_fields(body, keys) -> Column:
    """A struct of the named top-level values as text (any JSON value type reads as its text)."""
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    return F.from_json(_col(body), schema)


def _has_any_key(body, keys) -> Column:
    return F.coalesce(F.arrays_overlap(F.json_object_keys(_col(body)), F.array(*[F.lit(k) for k in keys])),
                      F.lit(False))


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# Daily prices ---------------------------------------------------------------------------

def daily_data_lines(body) -> Column:
    """The data lines of a daily CSV body, in body order.

    Split at line feeds, a trailing carriage return removed, blank lines skipped, the
    first non-blank line (the header) skipped, lines with fewer than five fields
    skipped. JSON bodies (error objects) have no data lines.
    """
    lines = F.transform(F.split(_col(body), "\n"), lambda x: F.regexp_replace(x, "\r$", ""))
    nonblank = F.filter(lines, lambda x: F.length(_trim_ws(x)) > 0)
    data = F.slice(nonblank, 2, F.greatest(F.size(nonblank) - 1, F.lit(0)))
    usable = F.filter(data, lambda x: F.size(F.split(x, ",")) >= DAILY_MIN_FIELDS)
    empty = F.array().cast("array<string>")
    return F.when(is_json(body) | _col(body).isNull(), empty).otherwise(usable)


def _quote_from_line(ticker: Column, line: Column) -> list[Column]:
    fields = F.transform(F.split(line, ","), lambda f: _trim_ws(f))
    o, h, lo, c = [lenient_double(F.get(fields, i)) for i in (1, 2, 3, 4)]
    volume = lenient_long(F.coalesce(F.get(fields, 5), F.lit("")))
    return [ticker.alias("Ticker"), F.get(fields, 0).alias("Date"), o.alias("OpenPrice"), h.alias("HighPrice"),
            lo.alias("LowPrice"), c.alias("ClosePrice"), c.alias("AdjustedClose"), volume.alias("Volume"),
            daily_return(o, c).alias("DailyReturn")]


def daily_quote_lines(feed_payloads: DataFrame, days: int | None = 1, keep: tuple = ()) -> DataFrame:
    """One row per kept data line: ``keep`` columns, the line's position among data lines, the quote."""
    rows = feed_payloads.filter(F.col("endpoint") == DAILY)
    lines = daily_data_lines("body")
    if days is not None:
        lines = F.slice(lines, 1, max(days, 0)) if days > 0 else F.array().cast("array<string>")
    exploded = rows.select("ticker", *keep, F.posexplode(lines).alias("line_pos", "line"))
    return exploded.select(*keep, "line_pos", *_quote_from_line(F.col("ticker"), F.col("line")))


def ingest_daily_quotes(feed_payloads: DataFrame, days: int | None = 1) -> DataFrame:
    """Quotes from daily responses: the first ``days`` data lines of every payload row (all when None)."""
    return daily_quote_lines(feed_payloads, days).select(*QUOTE_COLUMNS)


def first_n_per_ticker(feed_payloads: DataFrame, n: int | None = 1) -> DataFrame:
    """Each ticker's first ``n`` quotes across its responses, by fetch time then body position.

    Exact repeated payload rows are one payload. For a bounded ``n`` the filter on
    ``row_number`` is planned with a map-side group limit, so a ticker with a huge
    history sends at most ``n`` rows per task to the shuffle; ``n=None`` numbers whole
    histories with the skew-safe :func:`positions`.
    """
    payloads = feed_payloads.filter(F.col("endpoint") == DAILY).dropDuplicates(
        ["ticker", "endpoint", "fetched_at", "body"])
    # A response gives n lines at most; equal fetch times are told apart by a hash of the body.
    hashed = payloads.withColumn("body_hash", F.sha2("body", 256))
    quotes = daily_quote_lines(hashed, n, keep=("fetched_at", "body_hash"))
    order = [F.col("fetched_at").asc(), F.col("body_hash").asc(), F.col("line_pos").asc()]
    if n is None:
        numbered = positions(quotes, order, group=["Ticker"], out="Position", nullable_groups=False)
    else:
        w = Window.partitionBy("Ticker").orderBy(*order)
        numbered = quotes.withColumn("Position", F.row_number().over(w)).filter(F.col("Position") <= n)
    return numbered.select("Ticker", F.col("Position").cast("int"), "Date", "OpenPrice", "HighPrice", "LowPrice",
                           "ClosePrice", "Volume", "DailyReturn")


# Company overviews ----------------------------------------------------------------------

def _overview_record(body: Column) -> Column:
    return _has_any_key(body, OVERVIEW_KEYS)


def ingest_company_overviews(feed_payloads: DataFrame, keep: tuple = ()) -> DataFrame:
    """Company records from overview responses; empty, ``{}``, error and non-JSON bodies give none."""
    rows = feed_payloads.filter((F.col("endpoint") == OVERVIEW) & _overview_record(F.col("body")))
    v = json_string_fields("body", OVERVIEW_KEYS)
    parsed = rows.select("ticker", *keep, v.alias("v"))
    name = F.col("v.Name")
    return parsed.select(
        *keep, F.col("ticker").alias("Ticker"),
        F.when(name.isNull() | (name == ""), F.col("ticker")).otherwise(name).alias("Name"),
        *[F.coalesce(F.col(f"v.{k}"), F.lit("")).alias(k) for k in ("Sector", "Industry", "Exchange", "Country")],
        lenient_long(F.coalesce(F.col("v.MarketCapitalization"), F.lit(""))).alias("MarketCap"),
        lenient_int(F.coalesce(F.col("v.FullTimeEmployees"), F.lit(""))).alias("Employees"))


# Statements -----------------------------------------------------------------------------

def _dated_reports(body: Column, keys) -> Column:
    entry = T.StructType([T.StructField("fiscalDateEnding", T.StringType())]
                         + [T.StructField(k, T.StringType()) for k in keys])
    schema = T.StructType([T.StructField("quarterlyReports", T.ArrayType(entry))])
    reports = F.from_json(body, schema).getField("quarterlyReports")
    dated = F.filter(reports, lambda e: e.getField("fiscalDateEnding").isNotNull()
                     & (e.getField("fiscalDateEnding") != ""))
    return F.when(is_json_object(body), F.coalesce(dated, F.array().cast(T.ArrayType(entry))))


def _exploded_reports(feed_payloads: DataFrame, endpoint: str, keys, quarters: int, keep: tuple) -> DataFrame:
    rows = feed_payloads.filter((F.col("endpoint") == endpoint) & is_json_object("body"))
    reports = F.slice(_dated_reports(F.col("body"), keys), 1, quarters)
    return rows.select("ticker", *keep, F.posexplode(reports).alias("report_pos", "r"))


def _num(field: str) -> Column:
    return lenient_double(F.coalesce(F.col(f"r.{field}"), F.lit("")))


def ingest_income_statements(feed_payloads: DataFrame, quarters: int = 4, keep: tuple = ()) -> DataFrame:
    """The first ``quarters`` dated quarterly reports of every income statement response."""
    rows = _exploded_reports(feed_payloads, INCOME, [k for k, _ in INCOME_FIELDS], quarters, keep)
    return rows.select(*keep, F.col("ticker").alias("Ticker"), F.col("r.fiscalDateEnding").alias("FiscalDate"),
                       *[_num(k).alias(c) for k, c in INCOME_FIELDS])


def ingest_balance_sheets(feed_payloads: DataFrame, quarters: int = 4, keep: tuple = ()) -> DataFrame:
    """The first ``quarters`` dated balance sheet reports, with the cash and debt fallbacks.

    Cash of 0 falls back to cash and short-term investments; total debt of 0 falls back
    to short-term plus long-term debt.
    """
    rows = _exploded_reports(feed_payloads, BALANCE, BALANCE_KEYS, quarters, keep)
    cash = zero_fallback(_num("cashAndCashEquivalentsAtCarryingValue"), _num("cashAndShortTermInvestments"))
    debt = zero_fallback(_num("shortLongTermDebtTotal"), _num("shortTermDebt") + _num("longTermDebt"))
    return rows.select(*keep, F.col("ticker").alias("Ticker"), F.col("r.fiscalDateEnding").alias("FiscalDate"),
                       _num("totalAssets").alias("TotalAssets"), _num("totalLiabilities").alias("TotalLiabilities"),
                       cash.alias("Cash"), debt.alias("TotalDebt"))


MERGED_COLUMNS = ["Ticker", "FiscalDate", "Revenue", "GrossProfit", "OperatingIncome", "NetIncome", "EBITDA",
                  "TotalAssets", "TotalLiabilities", "Cash", "TotalDebt"]


def merge_statements(feed_payloads: DataFrame, quarters: int = 4, keep: tuple = ()) -> DataFrame:
    """Income quarters left-joined to the balance quarter of the same ticker and fiscal date.

    Of several matching balance rows the first counts (earliest fetch, then array
    position); unmatched income keeps zeros; balance rows without income are dropped.
    ``Matched`` tells which income rows found a balance sheet.
    """
    income = ingest_income_statements(feed_payloads, quarters, keep)
    balance = ingest_balance_sheets(feed_payloads, quarters, keep=("fetched_at", "report_pos"))
    first = first_per_key(balance, ["Ticker", "FiscalDate"], ["fetched_at", "report_pos"]).drop(
        "fetched_at", "report_pos").withColumn("Matched", F.lit(True))
    merged = income.join(first, ["Ticker", "FiscalDate"], "left")
    zeros = {c: F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("TotalAssets", "TotalLiabilities", "Cash",
                                                                     "TotalDebt")}
    return merged.select(*keep, *[zeros.get(c, F.col(c)) for c in MERGED_COLUMNS],
                         F.coalesce("Matched", F.lit(False)).alias("Matched"))


# Rejected responses ---------------------------------------------------------------------

def checked_payloads(feed_payloads: DataFrame) -> DataFrame:
    """Every response of the four feeds; ``reason`` tells why it yields no record and is null where it does.

    Reasons are ``empty``, ``empty_object``, ``error`` and ``no_rows``.
    """
    body = F.col("body")
    endpoint = F.col("endpoint")
    keys = F.json_object_keys(body)
    is_obj = is_json_object(body)
    statements = endpoint.isin(INCOME, BALANCE)
    yields = (F.when(endpoint == DAILY, F.size(daily_data_lines(body)) > 0)
              .when(endpoint == OVERVIEW, _overview_record(body))
              .when(endpoint == INCOME, F.coalesce(F.size(_dated_reports(body, [])) > 0, F.lit(False)))
              .when(endpoint == BALANCE, F.coalesce(F.size(_dated_reports(body, [])) > 0, F.lit(False))))
    lacks_keys = (F.when(endpoint == DAILY, F.lit(True))
                  .when(endpoint == OVERVIEW, ~_overview_record(body))
                  .when(statements, ~F.coalesce(F.array_contains(keys, "quarterlyReports"), F.lit(False))))
    reason = (F.when(body.isNull() | (F.length(_trim_ws(body)) == 0), F.lit("empty"))
              .when(is_obj & (F.size(keys) == 0), F.lit("empty_object"))
              .when(is_obj & lacks_keys, F.lit("error"))
              .otherwise(F.lit("no_rows")))
    rows = feed_payloads.filter(endpoint.isin(DAILY, OVERVIEW, INCOME, BALANCE))
    return rows.select("ticker", "endpoint", "fetched_at",
                       F.when(~F.coalesce(yields, F.lit(False)), reason).alias("reason"))


def rejected_payloads(feed_payloads: DataFrame) -> DataFrame:
    """Responses that yield no record, with the reason."""
    return checked_payloads(feed_payloads).filter(F.col("reason").isNotNull())


# Landed batches ---------------------------------------------------------------------------

PAYLOAD_DDL = "ticker string, endpoint string, fetched_at timestamp_ntz, body string"


def read_landed_payloads(spark, paths: list[str]) -> DataFrame:
    """Landed responses of many runs or tickers as one multi-path scan (duplicates kept)."""
    return spark.read.schema(T.StructType.fromDDL(PAYLOAD_DDL)).parquet(*paths)


def combine_batches(batches) -> DataFrame:
    """Concatenate per-ticker batches by column name, keeping duplicates; missing batches add nothing.

    A ticker whose fetch failed contributes no batch (``None``) rather than an error.
    """
    present = [b for b in batches if b is not None]
    if not present:
        raise ValueError("no batches to combine")
    out = present[0]
    for b in present[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
