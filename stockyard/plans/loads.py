"""Idempotent fact and dimension loads from staged lines.

Every load is one plan: classify each staged line (unknown ticker, bad date, numeric
overflow), resolve keys, drop what is already stored, keep the first line per business
key, number the new rows above the stored maximum. Loads only insert; the first row wins
and later corrections are ignored, so a rerun adds nothing.

Line order is ``(source_file, line_no)``. "First" is decided by a ``min(struct)``
aggregation per key (map-side combined), never by sorting a whole key in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.dates import FIRST_YEAR, LAST_YEAR, date_key_from_text, date_parts, is_calendar_date, key_of_date
from stockyard.functions.numeric import lenient_decimal, lenient_double, lenient_long, strict_int, too_long_integer
from stockyard.operators.dedupe import first_per_key, insert_if_absent
from stockyard.operators.keys import current_key_per_ticker, stored_ticker_keys
from stockyard.operators.numbering import keys_above_max
from stockyard.sources.payloads import is_json_object, json_string_fields

LINE_ORDER = ["source_file", "line_no"]


@dataclass(frozen=True)
class FactLayout:
    """How one staged layout maps onto its fact table."""

    date_field: str
    fact_key: str
    measures: tuple  # (staged column, fact column, precision, scale); precision None means bigint
    null_columns: tuple = ()
    column_order: tuple = ()


QUOTES = FactLayout(
    date_field="trade_date",
    fact_key="stock_fact_key",
    measures=(("open_price", "open_price", 12, 2), ("high_price", "high_price", 12, 2),
              ("low_price", "low_price", 12, 2), ("close_price", "close_price", 12, 2),
              ("volume", "volume", None, 0), ("market_cap", "market_cap", 18, 2),
              ("daily_return", "daily_return", 8, 6)),
    column_order=("stock_fact_key", "date_key", "company_key", "open_price", "high_price", "low_price",
                  "close_price", "volume", "market_cap", "daily_return"),
)

_MONEY = ("revenue", "gross_profit", "operating_income", "net_income")
STATEMENTS = FactLayout(
    date_field="quarter_end",
    fact_key="financial_key",
    measures=tuple([(c, c, 18, 2) for c in _MONEY] + [("eps", "eps", 10, 4)]
                   + [(c, c, 18, 2) for c in ("ebitda", "total_assets", "total_liabilities", "cash_and_equivalents",
                                                "total_debt", "free_cash_flow", "rnd_expense")]
                   + [(c, c, 8, 4) for c in ("gross_margin", "operating_margin", "net_margin", "roe", "roa")]),
    null_columns=("total_equity", "operating_cash_flow", "capex", "dividends_paid"),
    column_order=("financial_key", "date_key", "company_key", "revenue", "gross_profit", "operating_income",
                  "net_income", "eps", "ebitda", "total_assets", "total_liabilities", "total_equity",
                  "cash_and_equivalents", "total_debt", "operating_cash_flow", "capex", "free_cash_flow",
                  "dividends_paid", "rnd_expense", "gross_margin", "operating_margin", "net_margin", "roe", "roa"),
)


# Column jobs ---------------------------------------------------------------------------

def clean_numeric_columns(staged_quotes: DataFrame) -> DataFrame:
    """Staged price text fields as numbers by the lenient rules (doubles, and bigint volume)."""
    doubles = ["open_price", "high_price", "low_price", "close_price"]
    return staged_quotes.select(
        *LINE_ORDER, *[lenient_double(c).alias(c) for c in doubles], lenient_long("volume").alias("volume"),
        lenient_double("market_cap").alias("market_cap"), lenient_double("daily_return").alias("daily_return"))


def derive_date_keys(staged_quotes: DataFrame, field: str = "trade_date") -> DataFrame:
    """``yyyymmdd`` keys of the staged date text, with no calendar check; ``parsed`` marks success."""
    key = date_key_from_text(field)
    return staged_quotes.select(*LINE_ORDER, field, key.alias("DateKey"), key.isNotNull().alias("parsed"))


# Fact loads ----------------------------------------------------------------------------

def classify_lines(staged: DataFrame, company_dim: DataFrame, layout: FactLayout,
                   years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR)) -> DataFrame:
    """Every staged line with ``company_key``, ``date_key``, parsed measures and its first failing ``reason``.

    Reasons, in order: ``unknown_ticker`` (no current row for the exact ticker text),
    ``bad_date`` (not a real ``y-m-d`` date in the accepted ``years``, first and last), ``overflow`` (a number
    too large for its column). A null reason means the line is valid.
    """
    cur = current_key_per_ticker(company_dim)
    rows = staged.join(cur, "ticker", "left")
    y, m, d = date_parts(layout.date_field)
    date_ok = is_calendar_date(y, m, d, *years)
    date_key = F.when(date_ok, (y * 10000 + m * 100 + d).cast("int"))
    values, overflows = [], []
    for src, dst, precision, scale in layout.measures:
        if precision is None:
            values.append(lenient_long(src).alias(dst))
            overflows.append(too_long_integer(src))
        else:
            value, overflow = lenient_decimal(src, precision, scale)
            values.append(value.alias(dst))
            overflows.append(overflow)
    any_overflow = F.lit(False)
    for o in overflows:
        any_overflow = any_overflow | o
    reason = (F.when(F.col("company_key").isNull(), F.lit("unknown_ticker"))
              .when(~date_ok, F.lit("bad_date"))
              .when(any_overflow, F.lit("overflow")))
    return rows.select(*LINE_ORDER, "ticker", F.col(layout.date_field), "company_key", date_key.alias("date_key"),
                       *values, reason.alias("reason"))


def new_fact_rows(classified: DataFrame, fact: DataFrame, company_dim: DataFrame, layout: FactLayout) -> DataFrame:
    """Valid lines whose ticker and date are not stored under any version of the ticker, first line winning."""
    valid = classified.filter(F.col("reason").isNull()).drop("reason", layout.date_field)
    fresh = insert_if_absent(valid, stored_ticker_keys(fact, company_dim), ["ticker", "date_key"])
    return first_per_key(fresh, ["ticker", "date_key"], LINE_ORDER)


def load_fact(staged: DataFrame, company_dim: DataFrame, fact: DataFrame, layout: FactLayout) -> DataFrame:
    """The fact rows to append, with new keys above the stored maximum, in line order."""
    classified = classify_lines(staged, company_dim, layout)
    return keyed_fact_rows(new_fact_rows(classified, fact, company_dim, layout), fact, layout)


def keyed_fact_rows(winners: DataFrame, fact: DataFrame, layout: FactLayout) -> DataFrame:
    """Winning lines as fact rows, numbered above the stored maximum key in line order."""
    keyed = keys_above_max(winners, [F.col("source_file").asc(), F.col("line_no").asc()], fact, layout.fact_key)
    extra = [F.lit(None).cast("decimal(18,2)").alias(c) for c in layout.null_columns]
    return keyed.select(*[c for c in layout.column_order if c not in layout.null_columns], *extra) \
        .select(*layout.column_order)


def rejects(staged: DataFrame, company_dim: DataFrame, layout: FactLayout) -> DataFrame:
    """Lines the load rejects, with ticker and date text as given and the first failing reason."""
    return (classify_lines(staged, company_dim, layout).filter(F.col("reason").isNotNull())
            .select(*LINE_ORDER, "ticker", layout.date_field, "reason"))


def load_audit(staged: DataFrame, company_dim: DataFrame, fact: DataFrame, layout: FactLayout = QUOTES) -> DataFrame:
    """Lines per outcome: ``loaded``, ``unknown_ticker``, ``bad_date``, ``overflow``, ``duplicate``.

    Built from counts only: rejects per reason, valid lines, and appended rows; the
    duplicates are valid lines minus appended rows. Signed partial counts are summed in
    one small aggregation, so no line is joined back to its outcome.
    """
    classified = classify_lines(staged, company_dim, layout)
    return audit_counts(classified, new_fact_rows(classified, fact, company_dim, layout))


def audit_counts(classified: DataFrame, winners: DataFrame) -> DataFrame:
    """Outcome counts from classified lines and the winning lines among them."""
    one = F.lit(1).cast("bigint")
    by_line = classified.select(F.coalesce("reason", F.lit("duplicate")).alias("status"), one.alias("n"))
    loaded = winners.select(F.lit("loaded").alias("status"), one.alias("n"))
    not_dup = winners.select(F.lit("duplicate").alias("status"), (-one).alias("n"))
    counts = by_line.unionByName(loaded).unionByName(not_dup).groupBy("status").agg(F.sum("n").alias("rows"))
    return counts.filter(F.col("rows") > 0).select("status", F.col("rows").cast("bigint"))


# Company loads -------------------------------------------------------------------------

# Longest text each dimension column takes, in characters.
COMPANY_TEXT_LIMITS = (("company_name", 100), ("industry", 100), ("ceo", 100), ("headquarters", 100),
                       ("sector", 50), ("market_cap_tier", 20))
TICKER_LIMIT = 10


def new_company_lines(staged_companies: DataFrame, company_dim: DataFrame) -> DataFrame:
    """The first line of each ticker (exact text) that has no current dimension row."""
    first = first_per_key(staged_companies, ["ticker"], LINE_ORDER)
    return insert_if_absent(first, company_dim.filter(F.col("is_current")), ["ticker"])


def assign_surrogate_keys(staged_companies: DataFrame, company_dim: DataFrame) -> DataFrame:
    """New tickers get consecutive keys ``m + 1, m + 2, …`` in line order, ``m`` the largest stored key."""
    lines = new_company_lines(staged_companies, company_dim)
    keyed = keys_above_max(lines, [F.col("source_file").asc(), F.col("line_no").asc()], company_dim, "company_key")
    return keyed.select("ticker", "source_file", "line_no", "company_key")


def company_reason() -> Column:
    too_long = F.lit(False)
    for col, limit in COMPANY_TEXT_LIMITS:
        too_long = too_long | F.coalesce(F.length(col) > limit, F.lit(False))
    bad_ticker = F.col("ticker").isNull() | (F.length("ticker") == 0) | (F.length("ticker") > TICKER_LIMIT)
    return F.when(bad_ticker, F.lit("ticker")).when(too_long, F.lit("too_long"))


def company_load_rejects(staged_companies: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Lines that would be inserted but cannot be: empty or long ticker (``ticker``), long text (``too_long``)."""
    lines = new_company_lines(staged_companies, company_dim)
    return (lines.withColumn("reason", company_reason()).filter(F.col("reason").isNotNull())
            .select("source_file", "line_no", "ticker", "reason"))


def load_companies(staged_companies: DataFrame, company_dim: DataFrame, as_of="2026-01-05",
                   used_keys: DataFrame | None = None) -> DataFrame:
    """New current dimension rows for tickers with no current row; never updates a stored ticker.

    A rejected line still claims its ticker. ``founded`` is the integer text or null,
    ``employees`` the integer text or 0. Keys are above all of ``used_keys``, by default those of the dimension.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    lines = new_company_lines(staged_companies, company_dim).withColumn("reason", company_reason())
    keyed = keys_above_max(lines, [F.col("source_file").asc(), F.col("line_no").asc()],
                           company_dim if used_keys is None else used_keys, "company_key")
    ok = keyed.filter(F.col("reason").isNull())
    return ok.select(
        F.col("company_key").cast("bigint"), "ticker", "company_name", "sector", "industry", "ceo",
        strict_int("founded").alias("founded"), "headquarters",
        F.coalesce(strict_int("employees"), F.lit(0)).alias("employees"), "market_cap_tier",
        F.lit(None).cast("string").alias("description"), as_of_col.alias("effective_date"),
        F.lit(None).cast("date").alias("expiry_date"), F.lit(True).alias("is_current"))


# Valuations ----------------------------------------------------------------------------

# Overview keys and the valuation fact column, precision and scale each fills.
VALUATION_FIELDS = (
    ("PERatio", "pe_ratio", 10, 2), ("ForwardPE", "forward_pe", 10, 2), ("PEGRatio", "peg_ratio", 10, 4),
    ("PriceToSalesRatioTTM", "price_to_sales", 10, 2), ("PriceToBookRatio", "price_to_book", 10, 2),
    ("EVToEBITDA", "ev_to_ebitda", 10, 2), ("EVToRevenue", "ev_to_revenue", 10, 2),
    ("DividendYield", "dividend_yield", 8, 4), ("Beta", "beta", 6, 4), ("ShortRatio", "short_ratio", 8, 2),
)
PLAIN_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _plain_decimal(text: Column, precision: int, scale: int) -> Column:
    return F.when(text.rlike(PLAIN_NUMBER),
                  text.try_cast(f"decimal({precision},{scale})"))


def load_valuation(feed_payloads: DataFrame, company_dim: DataFrame, valuation_facts: DataFrame) -> DataFrame:
    """Valuation rows from overview responses: one per current ticker and fetch day, earliest fetch wins."""
    overviews = feed_payloads.filter((F.col("endpoint") == "OVERVIEW") & is_json_object("body"))
    fields = json_string_fields("body", [k for k, *_ in VALUATION_FIELDS])
    rows = overviews.select("ticker", "fetched_at", key_of_date(F.to_date("fetched_at")).alias("date_key"),
                            fields.alias("v"))
    first = first_per_key(rows, ["ticker", "date_key"], ["fetched_at"])
    known = first.join(current_key_per_ticker(company_dim), "ticker")
    fresh = known.join(stored_ticker_keys(valuation_facts, company_dim), ["ticker", "date_key"], "left_anti")
    keyed = keys_above_max(fresh, [F.col("date_key").asc(), F.col("ticker").asc()], valuation_facts, "valuation_key")
    return keyed.select("valuation_key", "date_key", F.col("company_key").cast("bigint"),
                        *[_plain_decimal(F.col(f"v.{k}"), p, s).alias(c) for k, c, p, s in VALUATION_FIELDS])
