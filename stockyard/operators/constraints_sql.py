"""Reference SQL for the constraint audit of the stored star, for DuckDB."""


def _fact(name: str, key: str) -> str:
    return f"""
SELECT '{name}' AS table_name, f.{key} AS row_key,
       CASE WHEN (SELECT count(*) FROM {name} g WHERE g.{key} = f.{key}) > 1 THEN 'duplicate_key'
            WHEN f.date_key IS NULL THEN 'null_date_key'
            WHEN f.company_key IS NULL THEN 'null_company_key'
            WHEN f.company_key NOT IN (SELECT company_key FROM company_dim) THEN 'orphan_company_key' END AS violation
FROM {name} f
UNION ALL
SELECT '{name}', f.{key}, 'duplicate_date_company' FROM {name} f
WHERE (SELECT count(*) FROM {name} g WHERE g.date_key = f.date_key AND g.company_key = f.company_key) > 1
"""


_LIMITS = (("ticker", 10), ("company_name", 100), ("sector", 50), ("industry", 100), ("ceo", 100),
           ("headquarters", 100), ("market_cap_tier", 20), ("description", 500))

STAR_VIOLATIONS_SQL = f"""
SELECT * FROM (
SELECT 'company_dim' AS table_name, c.company_key AS row_key,
       CASE WHEN (SELECT count(*) FROM company_dim d WHERE d.company_key = c.company_key) > 1 THEN 'duplicate_key'
            WHEN c.ticker IS NULL THEN 'null_ticker'
            {' '.join(f"WHEN coalesce(length(c.{col}) > {n}, false) THEN 'too_long_{col}'" for col, n in _LIMITS)}
       END AS violation
FROM company_dim c
UNION ALL {_fact('daily_stock', 'stock_fact_key')}
UNION ALL {_fact('financial_facts', 'financial_key')}
UNION ALL {_fact('valuation_facts', 'valuation_key')}
) v WHERE violation IS NOT NULL
"""
