"""Reference SQL for the loads, for DuckDB over the same tables.

The lenient number and date rules are written out as SQL expressions by the helpers
below, from the same patterns the DataFrame code uses.
"""

from stockyard.functions.dates import DATE_PREFIX, FIRST_YEAR, LAST_YEAR
from stockyard.functions.numeric import DOUBLE_PREFIX, INTEGER_PREFIX
from stockyard.plans.loads import COMPANY_TEXT_LIMITS, QUOTES, STATEMENTS, TICKER_LIMIT, VALUATION_FIELDS


def _prefix(x):
    return f"regexp_extract({x}, '{DOUBLE_PREFIX}', 1)"


def _zero(x):
    d = f"TRY_CAST({_prefix(x)} AS DOUBLE)"
    return f"({d} IS NULL OR isinf({d}) OR isnan({d}))"


def _fitted(x, p, s):
    return f"TRY_CAST(round(TRY_CAST({_prefix(x)} AS DECIMAL(38,10)), {s}) AS DECIMAL({p},{s}))"


def _decimal(x, p, s):
    return f"CASE WHEN {_zero(x)} THEN CAST(0 AS DECIMAL({p},{s})) ELSE {_fitted(x, p, s)} END"


def _overflow(x, p, s):
    return f"(NOT {_zero(x)} AND {_fitted(x, p, s)} IS NULL)"


def _long(x):
    return f"coalesce(TRY_CAST(regexp_extract({x}, '{INTEGER_PREFIX}', 1) AS BIGINT), 0)"


def _too_long(x):
    prefix = f"regexp_extract({x}, '{INTEGER_PREFIX}', 1)"
    return f"coalesce({prefix} <> '' AND TRY_CAST({prefix} AS BIGINT) IS NULL, false)"


def _double(x):
    return f"CASE WHEN {_zero(x)} THEN CAST(0 AS DOUBLE) ELSE TRY_CAST({_prefix(x)} AS DOUBLE) END"


def _part(x, i):
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '{DATE_PREFIX}', {i}), '') AS BIGINT)"


_DAYS = ("CASE WHEN m IN (1,3,5,7,8,10,12) THEN 31 WHEN m IN (4,6,9,11) THEN 30 "
         "WHEN m = 2 THEN CASE WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 29 ELSE 28 END END")
_DATE_OK = (f"coalesce(y BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND m BETWEEN 1 AND 12 AND d >= 1 "
            f"AND d <= {_DAYS}, false)")


def classified_sql(staged, layout):
    values = []
    flags = []
    for src, dst, p, s in layout.measures:
        if p is None:
            values.append(f"{_long('q.' + src)} AS {dst}")
            flags.append(_too_long("q." + src))
        else:
            values.append(f"{_decimal('q.' + src, p, s)} AS {dst}")
            flags.append(_overflow("q." + src, p, s))
    return f"""
cur AS (SELECT ticker, max(company_key) AS company_key FROM company_dim WHERE is_current GROUP BY ticker),
parts AS (
  SELECT q.*, cur.company_key,
         {_part('q.' + layout.date_field, 1)} AS y, {_part('q.' + layout.date_field, 2)} AS m,
         {_part('q.' + layout.date_field, 3)} AS d
  FROM {staged} q LEFT JOIN cur ON cur.ticker = q.ticker),
c AS (
  SELECT q.source_file, q.line_no, q.ticker, q.{layout.date_field}, q.company_key,
         CASE WHEN {_DATE_OK} THEN CAST(y * 10000 + m * 100 + d AS INTEGER) END AS date_key,
         {', '.join(values)},
         CASE WHEN q.company_key IS NULL THEN 'unknown_ticker' WHEN NOT {_DATE_OK} THEN 'bad_date'
              WHEN {' OR '.join(flags)} THEN 'overflow' END AS reason
  FROM parts q)"""


def _winners(fact):
    return f"""
stored AS (SELECT DISTINCT d.ticker, f.date_key FROM {fact} f JOIN company_dim d ON d.company_key = f.company_key),
win AS (
  SELECT * FROM c
  WHERE reason IS NULL
    AND NOT EXISTS (SELECT 1 FROM stored WHERE stored.ticker = c.ticker AND stored.date_key = c.date_key)
  QUALIFY row_number() OVER (PARTITION BY ticker, date_key ORDER BY source_file, line_no) = 1)"""


def _load_sql(staged, fact, layout):
    cols = []
    for c in layout.column_order:
        if c == layout.fact_key:
            cols.append(f"(SELECT coalesce(max({c}), 0) FROM {fact}) + row_number() OVER (ORDER BY source_file, line_no)"
                        f" AS {c}")
        elif c in layout.null_columns:
            cols.append(f"CAST(NULL AS DECIMAL(18,2)) AS {c}")
        else:
            cols.append(c)
    return f"WITH {classified_sql(staged, layout)},{_winners(fact)}\nSELECT {', '.join(cols)} FROM win"


def _rejects_sql(staged, layout):
    return (f"WITH {classified_sql(staged, layout)}\n"
            f"SELECT source_file, line_no, ticker, {layout.date_field}, reason FROM c WHERE reason IS NOT NULL")


LOAD_DAILY_STOCK_SQL = _load_sql("staged_quotes", "daily_stock", QUOTES)
DAILY_STOCK_REJECTS_SQL = _rejects_sql("staged_quotes", QUOTES)
LOAD_FINANCIALS_SQL = _load_sql("staged_financials", "financial_facts", STATEMENTS)
FINANCIALS_REJECTS_SQL = _rejects_sql("staged_financials", STATEMENTS)

LOAD_AUDIT_SQL = f"""WITH {classified_sql("staged_quotes", QUOTES)},{_winners("daily_stock")}
SELECT status, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT CASE WHEN c.reason IS NOT NULL THEN c.reason WHEN w.line_no IS NOT NULL THEN 'loaded' ELSE 'duplicate' END
         AS status
  FROM c LEFT JOIN win w ON w.source_file = c.source_file AND w.line_no = c.line_no) s
GROUP BY status
"""

CLEAN_NUMERIC_COLUMNS_SQL = f"""
SELECT source_file, line_no, {_double('open_price')} AS open_price, {_double('high_price')} AS high_price,
       {_double('low_price')} AS low_price, {_double('close_price')} AS close_price, {_long('volume')} AS volume,
       {_double('market_cap')} AS market_cap, {_double('daily_return')} AS daily_return
FROM staged_quotes
"""

DERIVE_DATE_KEYS_SQL = f"""
WITH p AS (SELECT source_file, line_no, trade_date, {_part('trade_date', 1)} AS y, {_part('trade_date', 2)} AS m,
                  {_part('trade_date', 3)} AS d FROM staged_quotes)
SELECT source_file, line_no, trade_date, TRY_CAST(y * 10000 + m * 100 + d AS INTEGER) AS DateKey,
       coalesce(TRY_CAST(y * 10000 + m * 100 + d AS INTEGER) IS NOT NULL, false) AS parsed
FROM p
"""

_NEW_COMPANIES = """
first AS (SELECT * FROM staged_companies QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY source_file, line_no) = 1),
new AS (SELECT * FROM first f
        WHERE NOT EXISTS (SELECT 1 FROM company_dim d WHERE d.is_current AND d.ticker = f.ticker)),
keyed AS (SELECT new.*, (SELECT coalesce(max(company_key), 0) FROM company_dim)
                        + row_number() OVER (ORDER BY source_file, line_no) AS company_key FROM new)"""

_TOO_LONG = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in COMPANY_TEXT_LIMITS)
_COMPANY_REASON = (f"CASE WHEN ticker IS NULL OR length(ticker) = 0 OR length(ticker) > {TICKER_LIMIT} THEN 'ticker' "
                   f"WHEN {_TOO_LONG} THEN 'too_long' END")


def _strict_int(x):
    return f"CASE WHEN regexp_matches({x}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({x}) AS INTEGER) END"


ASSIGN_SURROGATE_KEYS_SQL = f"WITH {_NEW_COMPANIES}\nSELECT ticker, source_file, line_no, company_key FROM keyed"

COMPANY_LOAD_REJECTS_SQL = f"""WITH {_NEW_COMPANIES}
SELECT source_file, line_no, ticker, reason FROM (SELECT *, {_COMPANY_REASON} AS reason FROM keyed) r
WHERE reason IS NOT NULL
"""

LOAD_COMPANIES_SQL = f"""WITH {_NEW_COMPANIES}
SELECT company_key, ticker, company_name, sector, industry, ceo, {_strict_int('founded')} AS founded, headquarters,
       coalesce({_strict_int('employees')}, 0) AS employees, market_cap_tier, CAST(NULL AS VARCHAR) AS description,
       DATE '2026-01-05' AS effective_date, CAST(NULL AS DATE) AS expiry_date, true AS is_current
FROM keyed WHERE ({_COMPANY_REASON}) IS NULL
"""

_PLAIN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _plain_decimal(x, p, s):
    return (f"CASE WHEN regexp_matches({x}, '{_PLAIN}') THEN "
            f"TRY_CAST(round(TRY_CAST({x} AS DECIMAL(38,10)), {s}) AS DECIMAL({p},{s})) END")


LOAD_VALUATION_SQL = f"""
WITH ov AS (
  SELECT ticker, fetched_at, body FROM feed_payloads
  WHERE endpoint = 'OVERVIEW' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
first AS (
  SELECT ticker, CAST(strftime(fetched_at, '%Y%m%d') AS INTEGER) AS date_key, body FROM ov
  QUALIFY row_number() OVER (PARTITION BY ticker, CAST(strftime(fetched_at, '%Y%m%d') AS INTEGER)
                             ORDER BY fetched_at) = 1),
cur AS (SELECT ticker, max(company_key) AS company_key FROM company_dim WHERE is_current GROUP BY ticker),
stored AS (SELECT DISTINCT d.ticker, v.date_key FROM valuation_facts v JOIN company_dim d ON d.company_key = v.company_key),
fresh AS (
  SELECT f.ticker, f.date_key, cur.company_key, f.body FROM first f JOIN cur ON cur.ticker = f.ticker
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.ticker = f.ticker AND s.date_key = f.date_key))
SELECT (SELECT coalesce(max(valuation_key), 0) FROM valuation_facts)
         + row_number() OVER (ORDER BY date_key, ticker) AS valuation_key,
       date_key, company_key,
       {', '.join(_plain_decimal(f"json_extract_string(body, '$.{k}')", p, s) + ' AS ' + c
                  for k, c, p, s in VALUATION_FIELDS)}
FROM fresh
"""
