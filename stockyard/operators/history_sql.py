"""Reference SQL for the type 2 history queries, for DuckDB over the company dimension."""

COMPANY_AS_OF_SQL = """
WITH d AS (
  SELECT s.stock_fact_key, t.ticker,
         make_date(s.date_key // 10000, (s.date_key // 100) % 100, s.date_key % 100) AS dt
  FROM daily_stock s LEFT JOIN company_dim t ON t.company_key = s.company_key),
best AS (
  SELECT d.stock_fact_key, max(v.company_key) AS k
  FROM d JOIN company_dim v ON v.ticker = d.ticker AND v.effective_date <= d.dt
                            AND (v.expiry_date IS NULL OR d.dt < v.expiry_date)
  GROUP BY d.stock_fact_key)
SELECT d.stock_fact_key, d.ticker AS Ticker, best.k AS AsOfKey, v.company_name AS CompanyName, v.sector AS Sector
FROM d LEFT JOIN best ON best.stock_fact_key = d.stock_fact_key LEFT JOIN company_dim v ON v.company_key = best.k
"""

SCD2_INTEGRITY_CHECK_SQL = """
WITH iv AS (
  SELECT ticker, company_key, effective_date AS s, expiry_date AS e FROM company_dim
  WHERE expiry_date IS NULL OR expiry_date > effective_date),
pairs AS (
  SELECT a.ticker, count(*) AS overlaps FROM iv a JOIN iv b
    ON a.ticker = b.ticker AND a.company_key < b.company_key
   AND a.s < coalesce(b.e, DATE '9999-12-31') AND b.s < coalesce(a.e, DATE '9999-12-31')
  GROUP BY a.ticker),
cur AS (SELECT ticker, count(*) FILTER (WHERE is_current) AS current_rows FROM company_dim GROUP BY ticker)
SELECT cur.ticker, CAST(cur.current_rows AS BIGINT) AS current_rows,
       CAST(coalesce(pairs.overlaps, 0) AS BIGINT) AS overlaps
FROM cur LEFT JOIN pairs ON pairs.ticker = cur.ticker
WHERE cur.current_rows <> 1 OR coalesce(pairs.overlaps, 0) > 0
"""


def _scd2_update_sql(as_of: str = "2026-01-08") -> str:
    from stockyard.operators.history import CHANGEABLE_FIELDS

    case = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CHANGEABLE_FIELDS.items())
    cols = list(CHANGEABLE_FIELDS.values())
    pivot = ", ".join(f"max(new_value) FILTER (WHERE col = '{c}') AS n_{c}" for c in cols)

    def req(c):
        return f"TRY_CAST(trim(n_{c}) AS INTEGER)" if c == "employees" else f"n_{c}"

    differs = " OR ".join(f"(n_{c} IS NOT NULL AND {req(c)} IS DISTINCT FROM {c})" for c in cols)
    applied = {c: f"CASE WHEN n_{c} IS NOT NULL THEN {req(c)} ELSE {c} END" for c in cols}
    dim_cols = ["company_key", "ticker", "company_name", "sector", "industry", "ceo", "founded", "headquarters",
                "employees", "market_cap_tier", "description", "effective_date", "expiry_date", "is_current"]
    new_cols = []
    for c in dim_cols:
        if c == "company_key":
            new_cols.append("mx.m + row_number() OVER (ORDER BY ticker) AS company_key")
        elif c == "effective_date":
            new_cols.append(f"DATE '{as_of}' AS effective_date")
        elif c == "expiry_date":
            new_cols.append("CAST(NULL AS DATE) AS expiry_date")
        elif c == "is_current":
            new_cols.append("true AS is_current")
        else:
            new_cols.append(f"{applied.get(c, c)} AS {c}")
    old_cols = []
    expire = "(d.is_current AND d.ticker IN (SELECT ticker FROM changed))"
    for c in dim_cols:
        if c == "expiry_date":
            old_cols.append(f"CASE WHEN {expire} THEN DATE '{as_of}' ELSE d.expiry_date END AS expiry_date")
        elif c == "is_current":
            old_cols.append(f"CASE WHEN {expire} THEN false ELSE d.is_current END AS is_current")
        else:
            old_cols.append(f"d.{c}")
    return f"""
WITH ch AS (SELECT DISTINCT change_id, ticker, lower(field) AS f, new_value, requested_at FROM company_changes),
valid AS (
  SELECT *, CASE f {case} END AS col FROM ch WHERE new_value IS NOT NULL),
usable AS (
  SELECT * FROM valid WHERE col IS NOT NULL
    AND (col <> 'employees' OR (regexp_matches(new_value, '^\\s*[+-]?[0-9]+\\s*$')
                                AND TRY_CAST(trim(new_value) AS INTEGER) IS NOT NULL))),
win AS (
  SELECT ticker, col, new_value FROM usable
  QUALIFY row_number() OVER (PARTITION BY ticker, col ORDER BY requested_at DESC, change_id DESC) = 1),
piv AS (SELECT ticker, {pivot} FROM win GROUP BY ticker),
cur AS (SELECT * FROM company_dim WHERE is_current
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY company_key DESC) = 1),
changed AS (SELECT cur.*, {', '.join('piv.n_' + c for c in cols)} FROM cur JOIN piv ON piv.ticker = cur.ticker
            WHERE {differs}),
mx AS (SELECT max(company_key) AS m FROM company_dim)
SELECT {', '.join(old_cols)} FROM company_dim d
UNION ALL
SELECT {', '.join(new_cols)} FROM changed, mx
"""


SCD2_UPDATE_SQL = _scd2_update_sql()
