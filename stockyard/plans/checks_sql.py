"""Reference SQL for the data-quality checks, for DuckDB over the same tables.

Expected ratios are rounded half away from zero with integer arithmetic on cents, so
the statements state the exact decimal result rather than a floating-point one.
"""

DAILY_RETURN_CHECK_SQL = """
WITH r AS (
  SELECT stock_fact_key, daily_return AS stored,
         CAST(round(close_price * 100) AS HUGEINT) - CAST(round(open_price * 100) AS HUGEINT) AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d
  FROM daily_stock),
e AS (
  SELECT stock_fact_key, stored,
         TRY_CAST(CAST(CASE WHEN d > 0 THEN sign(n) * ((2 * abs(n) * 1000000 + d) // (2 * d)) ELSE 0 END
                       AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(8,6)) AS expected
  FROM r)
SELECT stock_fact_key, stored, expected FROM e WHERE stored IS DISTINCT FROM expected
"""

FINANCIAL_RATIO_CHECK_SQL = """
WITH c AS (
  SELECT financial_key,
         CAST(round(revenue * 100) AS HUGEINT) AS rev, CAST(round(gross_profit * 100) AS HUGEINT) AS gp,
         CAST(round(operating_income * 100) AS HUGEINT) AS oi, CAST(round(net_income * 100) AS HUGEINT) AS ni,
         CAST(round(total_assets * 100) AS HUGEINT) AS ta,
         CAST(round((total_assets - total_liabilities) * 100) AS HUGEINT) AS eq,
         gross_margin, operating_margin, net_margin, roe, roa
  FROM financial_facts),
u AS (
  SELECT financial_key, 'gross_margin' AS ratio, gross_margin AS stored, gp AS n, rev AS d FROM c
  UNION ALL SELECT financial_key, 'operating_margin', operating_margin, oi, rev FROM c
  UNION ALL SELECT financial_key, 'net_margin', net_margin, ni, rev FROM c
  UNION ALL SELECT financial_key, 'roe', roe, ni, eq FROM c
  UNION ALL SELECT financial_key, 'roa', roa, ni, ta FROM c),
e AS (
  SELECT financial_key, ratio, stored,
         TRY_CAST(CAST(CASE WHEN d > 0 THEN sign(n) * ((2 * abs(n) * 10000 + d) // (2 * d)) ELSE 0 END
                       AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(8,4)) AS expected
  FROM u)
SELECT financial_key, ratio, stored, expected FROM e WHERE stored IS DISTINCT FROM expected
"""

FACT_ORPHANS_SQL = """
SELECT 'daily_stock' AS fact_table, stock_fact_key AS fact_key, company_key, date_key FROM daily_stock
WHERE company_key NOT IN (SELECT company_key FROM company_dim)
UNION ALL
SELECT 'financial_facts', financial_key, company_key, date_key FROM financial_facts
WHERE company_key NOT IN (SELECT company_key FROM company_dim)
UNION ALL
SELECT 'valuation_facts', valuation_key, company_key, date_key FROM valuation_facts
WHERE company_key NOT IN (SELECT company_key FROM company_dim)
"""

DEDUPE_DAILY_STOCK_BY_TICKER_SQL = """
SELECT c.ticker AS Ticker, s.date_key, s.stock_fact_key, s.company_key, s.close_price, s.market_cap
FROM daily_stock s JOIN company_dim c ON c.company_key = s.company_key
QUALIFY row_number() OVER (PARTITION BY c.ticker, s.date_key ORDER BY s.stock_fact_key) = 1
"""
