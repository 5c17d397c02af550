"""Reference SQL for the nightly and corrective jobs, for DuckDB over the same tables."""

from stockyard.operators.history_sql import SCD2_INTEGRITY_CHECK_SQL
from stockyard.operators.indicators_sql import BACKFILL_PRICE_INDICATORS_SQL
from stockyard.plans.checks import RATIO_DEFINITIONS
from stockyard.plans.loads import STATEMENTS
from stockyard.plans.loads_sql import LOAD_DAILY_STOCK_SQL, classified_sql
from stockyard.plans.upkeep import MONEY

NIGHTLY_PRICE_UPDATE_SQL = f"""
WITH added AS ({LOAD_DAILY_STOCK_SQL}),
loaded AS (SELECT stock_fact_key, date_key, company_key, close_price FROM daily_stock
           UNION ALL SELECT stock_fact_key, date_key, company_key, close_price FROM added),
filled AS ({BACKFILL_PRICE_INDICATORS_SQL.replace("daily_stock", "loaded")}),
firsts AS (SELECT company_key, min(date_key) AS first_new FROM added GROUP BY company_key)
SELECT date_key, company_key, stock_fact_key IN (SELECT stock_fact_key FROM added) AS IsNew, close_price,
       moving_avg_50, moving_avg_200, rsi
FROM filled JOIN firsts USING (company_key) WHERE IsNew OR date_key > first_new
"""


def _ratio(over: str, under: str, name: str) -> str:
    """A ratio of money columns, half up to four decimals in whole cents."""
    n, d = (f"CAST(round(({x}) * 100) AS HUGEINT)" for x in (over, under))
    return (f"TRY_CAST(CAST(CASE WHEN {d} > 0 THEN sign({n}) * ((2 * abs({n}) * 10000 + {d}) // (2 * {d})) ELSE 0 END "
            f"AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(8,4)) AS {name}")


RESTATE_FINANCIALS_SQL = f"""
WITH {classified_sql("staged_financials", STATEMENTS)},
last AS (SELECT * FROM c WHERE reason IS NULL
         QUALIFY row_number() OVER (PARTITION BY ticker, date_key ORDER BY source_file DESC, line_no DESC) = 1),
new AS (
  SELECT f.financial_key, f.date_key, f.company_key,
         {', '.join(f"CASE WHEN l.{c} <> 0 THEN l.{c} ELSE f.{c} END AS {c}" for c in MONEY)}
  FROM financial_facts f JOIN company_dim d ON d.company_key = f.company_key
  JOIN last l ON l.ticker = d.ticker AND l.date_key = f.date_key
  WHERE {' OR '.join(f"(l.{c} <> 0 AND l.{c} IS DISTINCT FROM f.{c})" for c in MONEY)})
SELECT *, {', '.join(_ratio(n, "total_assets - total_liabilities" if d == "equity" else d, name) for name, n, d in RATIO_DEFINITIONS)}
FROM new
"""

REPAIR_COMPANY_HISTORY_SQL = f"""
WITH broken AS ({SCD2_INTEGRITY_CHECK_SQL}),
v AS (SELECT *, ticker IN (SELECT ticker FROM broken) AS mend,
             lead(effective_date) OVER (PARTITION BY ticker ORDER BY effective_date, company_key) AS later FROM company_dim)
SELECT * EXCLUDE (mend, later) REPLACE (CASE WHEN mend THEN later ELSE expiry_date END AS expiry_date,
                                        CASE WHEN mend THEN later IS NULL ELSE is_current END AS is_current)
FROM v
"""
