"""Declared table constraints checked as DataFrame jobs: keys, required columns, text lengths, number fits, references.

Parquet tables enforce none of these, so a load or an audit checks them explicitly and
routes offending rows to a rejects table instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableSpec:
    """The constraints of one table."""

    key: tuple = ()
    required: tuple = ()
    max_length: dict = field(default_factory=dict)
    decimals: dict = field(default_factory=dict)  # column -> (precision, scale)
    references: dict = field(default_factory=dict)  # column -> (referenced DataFrame, referenced column)


# Text limits and keys of the company dimension, as declared for the warehouse.
COMPANY_DIM_SPEC = TableSpec(
    key=("company_key",), required=("ticker",),
    max_length={"ticker": 10, "company_name": 100, "sector": 50, "industry": 100, "ceo": 100, "headquarters": 100,
                "market_cap_tier": 20, "description": 500})


def repeated_keys(df: DataFrame, key: tuple) -> DataFrame:
    """The keys that more than one row has.

    Integer keys are first marked as bits of blocks of 32,768 keys. A block holds a repeat only if it has more
    rows than set bits, so usually nothing but one bit per key is shuffled and no block is searched.
    """
    keys = df.select(*key)
    if len(key) == 1 and keys.dtypes[0][1] in ("int", "bigint"):
        number = F.col(key[0]).cast("bigint")
        marked = keys.filter(number.isNotNull()).groupBy(F.bitmap_bucket_number(number).alias("__block")).agg(
            F.count(F.lit(1)).alias("rows"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(number))).alias("bits"))
        doubtful = marked.filter("rows > bits").select("__block")
        keys = keys.join(doubtful, F.bitmap_bucket_number(number) == F.col("__block"), "left_semi")
    return keys.groupBy(*key).count().filter(F.col("count") > 1).select(*key)


def flag_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Every row of ``df`` with ``violation``: the first constraint it breaks, or null.

    Repeated keys come from :func:`repeated_keys` and are joined back; references are checked by left joins against the referenced
    key sets (Spark broadcasts them when they are small).
    """
    checks = []
    for c in spec.required:
        checks.append((F.col(c).isNull(), f"null_{c}"))
    for c, n in spec.max_length.items():
        checks.append((F.coalesce(F.length(c) > n, F.lit(False)), f"too_long_{c}"))
    for c, (p, s) in spec.decimals.items():
        checks.append((F.col(c).isNotNull() & F.col(c).try_cast(f"decimal({p},{s})").isNull(), f"does_not_fit_{c}"))
    rows = df
    if spec.key:
        repeated = repeated_keys(df, spec.key).withColumn("__repeated", F.lit(True))
        rows = rows.join(repeated, list(spec.key), "left")
        checks.insert(0, (F.col("__repeated").isNotNull(), "duplicate_key"))
    for c, (ref, ref_col) in spec.references.items():
        known = ref.select(F.col(ref_col).alias(c)).distinct().withColumn(f"__known_{c}", F.lit(True))
        rows = rows.join(known, c, "left")
        checks.append((F.col(c).isNotNull() & F.col(f"__known_{c}").isNull(), f"orphan_{c}"))
    if not checks:
        return df.withColumn("violation", F.lit(None).cast("string"))
    first = reduce(lambda acc, ck: acc.when(ck[0], F.lit(ck[1])), checks[1:], F.when(checks[0][0], F.lit(checks[0][1])))
    return rows.withColumn("violation", first).select(*df.columns, "violation")


def violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of ``df`` that break a constraint, with the first one broken."""
    return flag_violations(df, spec).filter(F.col("violation").isNotNull())


def validate(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejects)``: rows that meet every constraint, and the others with their violation.

    Both come from one flagged frame; checkpoint it first when both are used, so the
    checks run once.
    """
    flagged = flag_violations(df, spec)
    return (flagged.filter(F.col("violation").isNull()).drop("violation"),
            flagged.filter(F.col("violation").isNotNull()))


def star_violations(company_dim: DataFrame, daily_stock: DataFrame, financial_facts: DataFrame,
                    valuation_facts: DataFrame) -> DataFrame:
    """``table_name, row_key, violation`` for every stored row that breaks its table's constraints.

    The company dimension is checked for key, required ticker and text limits; each
    fact for its key, its company reference, and repeats of ``(date_key, company_key)``
    (``duplicate_date_company``).
    """
    keys = company_dim.select("company_key")
    parts = [violations(company_dim, COMPANY_DIM_SPEC).select(
        F.lit("company_dim").alias("table_name"), F.col("company_key").alias("row_key"), "violation")]
    for name, df, key in (("daily_stock", daily_stock, "stock_fact_key"),
                          ("financial_facts", financial_facts, "financial_key"),
                          ("valuation_facts", valuation_facts, "valuation_key")):
        by_key = TableSpec(key=(key,), required=("date_key", "company_key"),
                           references={"company_key": (keys, "company_key")})
        by_grain = TableSpec(key=("date_key", "company_key"))
        cols = df.select(key, "date_key", "company_key")
        parts.append(violations(cols, by_key).select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_key"), "violation"))
        parts.append(violations(cols, by_grain).select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_key"),
            F.lit("duplicate_date_company").alias("violation")))
    return reduce(lambda a, b: a.unionByName(b), parts)
