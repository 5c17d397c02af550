"""Type 2 history of the company dimension: as-of lookup, integrity, and applying changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.dates import date_of_key
from stockyard.operators.numbering import positions, running_total

DIM_COLUMNS = ["company_key", "ticker", "company_name", "sector", "industry", "ceo", "founded", "headquarters",
               "employees", "market_cap_tier", "description", "effective_date", "expiry_date", "is_current"]

# Change-request field names (compared case-insensitively) and the dimension column each sets.
CHANGEABLE_FIELDS = {
    "ceo": "ceo", "companyname": "company_name", "sector": "sector", "industry": "industry",
    "headquarters": "headquarters", "employees": "employees", "marketcaptier": "market_cap_tier",
    "description": "description",
}


def _version_spans(dim: DataFrame) -> DataFrame:
    """``Ticker, begin, until, v``: the winning version of each ticker between any two of its change dates.

    Versions can overlap; the newest key wins. The spans of a ticker do not overlap.
    """
    live = (dim.filter(F.col("expiry_date").isNull() | (F.col("expiry_date") > F.col("effective_date")))
            .select(F.col("ticker").alias("Ticker"), "effective_date", "expiry_date",
                    F.struct("company_key", "company_name", "sector").alias("v")))
    dates = live.select("Ticker", F.explode(F.array("effective_date", "expiry_date")).alias("begin")).filter(
        F.col("begin").isNotNull()).distinct()
    spans = dates.withColumn("until", F.lead("begin").over(Window.partitionBy("Ticker").orderBy("begin")))
    covering = (F.col("effective_date") <= F.col("begin")) & (F.col("expiry_date").isNull() | (F.col("begin") < F.col("expiry_date")))
    return spans.join(live, "Ticker").filter(covering).groupBy("Ticker", "begin", "until").agg(F.max("v").alias("v"))


def company_as_of(rows: DataFrame, dim: DataFrame, date_col: str = "date_key") -> DataFrame:
    """Attach the company version valid on each row's date: ``Ticker, AsOfKey, CompanyName, Sector``.

    The ticker comes from the row's own company key; the valid versions of that ticker
    have ``effective_date <= date < expiry_date`` (open when the expiry is null), and
    the newest key among them wins. Overlaps are resolved in the dimension, so a row matches
    one span at most and is never regrouped. The range join is an equi-join on (ticker,
    year) plus the interval filter: each span is listed once per calendar year it covers, up
    to the last year of the rows. Rows whose key is unknown skip the join, so they cannot pile
    up on a null key.
    """
    keyed = rows.join(dim.select("company_key", F.col("ticker").alias("Ticker")), "company_key", "left")
    dated = keyed.withColumn("__date", date_of_key(date_col))
    last_year = F.year(rows.agg(date_of_key(F.max(date_col)).alias("d")).scalar())
    final = F.least(F.coalesce(F.year(F.date_sub("until", 1)), last_year), last_year)
    spans = _version_spans(dim).select(
        F.col("Ticker").alias("__ticker"), "begin", "until", "v",
        F.explode(F.sequence(F.year("begin"), F.greatest(F.year("begin"), final))).alias("__year"))
    known = dated.filter(F.col("Ticker").isNotNull())
    inside = ((F.col("Ticker") == F.col("__ticker")) & (F.year("__date") == F.col("__year"))
              & (F.col("begin") <= F.col("__date")) & (F.col("until").isNull() | (F.col("__date") < F.col("until"))))
    matched = known.join(spans, inside, "left").select(
        *rows.columns, "Ticker", F.col("v.company_key").alias("AsOfKey"), F.col("v.company_name").alias("CompanyName"),
        F.col("v.sector").alias("Sector"))
    return matched.unionByName(dated.filter(F.col("Ticker").isNull()).select(*rows.columns, "Ticker"), allowMissingColumns=True)


def history_integrity(dim: DataFrame) -> DataFrame:
    """Per ticker: current row count and the number of overlapping version pairs; broken tickers only.

    Overlapping pairs are counted by a sweep, never by pairing rows: every version is a
    start event and (when it expires) an end event; walking a ticker's events in time
    order, with ends before starts at the same instant, the number of versions still
    open when a version starts is the number of earlier versions it overlaps. The walk
    is :func:`running_total`, which splits a ticker with a huge history across tasks.
    Empty intervals (expiry on or before the start) take no part.
    """
    live = dim.filter(F.col("expiry_date").isNull() | (F.col("expiry_date") > F.col("effective_date")))
    starts = live.select("ticker", F.col("effective_date").alias("t"), F.lit(1).alias("kind"),
                         F.col("company_key"), F.lit(1).cast("bigint").alias("delta"))
    ends = (live.filter(F.col("expiry_date").isNotNull())
            .select("ticker", F.col("expiry_date").alias("t"), F.lit(0).alias("kind"),
                    F.col("company_key"), F.lit(-1).cast("bigint").alias("delta")))
    events = starts.unionByName(ends)
    walked = running_total(events, [F.col("t").asc(), F.col("kind").asc(), F.col("company_key").asc()],
                           group=["ticker"], weight="delta", out="open_after", nullable_groups=False)
    overlaps = (walked.filter(F.col("kind") == 1).groupBy("ticker")
                .agg(F.sum(F.col("open_after") - 1).cast("bigint").alias("overlaps")))
    current = dim.groupBy("ticker").agg(F.count(F.when(F.col("is_current"), 1)).cast("bigint").alias("current_rows"))
    rows = current.join(overlaps, "ticker", "left").withColumn("overlaps", F.coalesce("overlaps", F.lit(0).cast("bigint")))
    return rows.filter((F.col("current_rows") != 1) | (F.col("overlaps") > 0)).select("ticker", "current_rows", "overlaps")


def winning_changes(changes: DataFrame) -> DataFrame:
    """The change that counts per ticker and field: latest ``requested_at``, ties by larger ``change_id``.

    Unknown fields and null values are dropped; an Employees value must be an integer.
    """
    norm = F.lower(F.col("field"))
    mapping = F.create_map(*[x for k, v in CHANGEABLE_FIELDS.items() for x in (F.lit(k), F.lit(v))])
    valid = (changes.withColumn("column", mapping[norm]).filter(F.col("column").isNotNull() & F.col("new_value").isNotNull())
             .filter((F.col("column") != "employees") | F.col("new_value").rlike(r"^\s*[+-]?[0-9]+\s*$"))
             .filter((F.col("column") != "employees") | F.trim("new_value").try_cast("int").isNotNull()))
    latest = F.max(F.struct("requested_at", "change_id", "new_value")).alias("w")
    return valid.groupBy("ticker", "column").agg(latest).select("ticker", "column", F.col("w.new_value").alias("new_value"))


def apply_scd2_changes(dim: DataFrame, changes: DataFrame, as_of, key_base=None) -> DataFrame:
    """The whole new company dimension after applying change requests as type 2 history.

    For every ticker with a current row whose winning values differ from its current
    version (the current row with the largest key), all current rows are expired on
    ``as_of`` and one new current version is added with a new key above every existing
    key. Other tickers, and requests for unknown tickers, change nothing. Facts keep
    their keys.
    """
    as_of = F.lit(as_of).cast("date") if not hasattr(as_of, "_jc") else as_of
    wins = winning_changes(changes)
    pivoted = wins.groupBy("ticker").pivot("column", list(CHANGEABLE_FIELDS.values())).agg(F.first("new_value"))
    current = (dim.filter(F.col("is_current")).groupBy("ticker")
               .agg(F.max(F.struct(*[F.col(c) for c in DIM_COLUMNS])).alias("cur"))
               .select("ticker", *[F.col(f"cur.{c}").alias(f"cur_{c}") for c in DIM_COLUMNS if c != "ticker"]))
    cand = current.join(pivoted, "ticker")
    new_vals = {}
    differs = F.lit(False)
    for col in CHANGEABLE_FIELDS.values():
        cur = F.col(f"cur_{col}")
        if col == "employees":
            req = F.trim(F.col(col)).try_cast("int")
        else:
            req = F.col(col)
        new_vals[col] = F.when(F.col(col).isNotNull(), req).otherwise(cur)
        differs = differs | (F.col(col).isNotNull() & ~req.eqNullSafe(cur))
    changed = cand.filter(differs)
    max_key = dim.agg(F.max("company_key")).scalar() if key_base is None else F.lit(key_base)
    numbered = positions(changed, [F.col("ticker").asc()], out="__pos")
    new_rows = numbered.select(
        (max_key + F.col("__pos")).cast("bigint").alias("company_key"), "ticker",
        *[new_vals[c].alias(c) if c in new_vals else F.col(f"cur_{c}").alias(c)
          for c in DIM_COLUMNS if c not in ("company_key", "ticker", "effective_date", "expiry_date", "is_current")],
        as_of.alias("effective_date"), F.lit(None).cast("date").alias("expiry_date"), F.lit(True).alias("is_current"))
    changed_tickers = changed.select("ticker")
    marked = dim.join(changed_tickers.withColumn("__chg", F.lit(True)), "ticker", "left")
    expire = F.col("__chg").isNotNull() & F.col("is_current")
    old_rows = marked.select(
        *[F.when(expire, as_of).otherwise(F.col(c)).alias(c) if c == "expiry_date"
          else F.when(expire, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
          else F.col(c) for c in DIM_COLUMNS])
    return old_rows.unionByName(new_rows.select(*DIM_COLUMNS).select(
        *[F.col(c).cast(t) for c, t in dim.select(*DIM_COLUMNS).dtypes]))
