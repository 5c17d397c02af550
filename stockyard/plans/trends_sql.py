"""The price history reports as plain SQL over the star tables."""

_PRICES = """
    SELECT d.ticker AS Ticker, s.date_key, s.company_key, s.close_price, s.market_cap
    FROM daily_stock s JOIN company_dim d USING (company_key)
    QUALIFY row_number() OVER (PARTITION BY d.ticker, s.date_key ORDER BY s.stock_fact_key) = 1
"""

COMPANY_RISK_REPORT_SQL = f"""
WITH prices AS ({_PRICES}),
moves AS (
    SELECT Ticker, date_key, close_price::DOUBLE AS c, market_cap,
           close_price::DOUBLE / lag(close_price::DOUBLE) OVER w - 1 AS r,
           lag(market_cap) OVER w AS weight, max(close_price::DOUBLE) OVER w AS peak
    FROM prices WHERE close_price > 0
    WINDOW w AS (PARTITION BY Ticker ORDER BY date_key)),
market AS (
    SELECT date_key, sum(r * weight::DOUBLE) / nullif(sum(weight)::DOUBLE, 0) AS m
    FROM moves WHERE r IS NOT NULL GROUP BY date_key)
SELECT Ticker, count(r) AS "Returns", arg_max(c, date_key) / arg_min(c, date_key) - 1 AS TotalReturn,
       stddev_samp(r) * sqrt(252) AS Volatility, max(1 - c / peak) AS MaxDrawdown,
       covar_pop(r, m) / nullif(var_pop(m) FILTER (WHERE r IS NOT NULL), 0) AS Beta
FROM moves LEFT JOIN market USING (date_key)
GROUP BY Ticker HAVING count(r) >= 2
"""

TOP_COMPANIES_CHANGES_SQL = f"""
WITH prices AS ({_PRICES}),
days AS (SELECT date_key AS later, lag(date_key) OVER (ORDER BY date_key) AS earlier
         FROM (SELECT DISTINCT date_key FROM prices)),
listed AS (SELECT *, row_number() OVER (PARTITION BY date_key ORDER BY market_cap DESC, Ticker) AS Place
           FROM prices QUALIFY Place <= 500),
changes AS (
    SELECT later AS date_key, Ticker, 'entered' AS Change, Place, market_cap AS MarketCap, earlier AS other
    FROM listed JOIN days ON date_key = later
    WHERE earlier IS NOT NULL AND (Ticker, earlier) NOT IN (SELECT (Ticker, date_key) FROM listed)
    UNION ALL
    SELECT later, Ticker, 'left', Place, market_cap, later
    FROM listed JOIN days ON date_key = earlier
    WHERE (Ticker, later) NOT IN (SELECT (Ticker, date_key) FROM listed))
SELECT date_key, Ticker, Change, Place, MarketCap,
       (Ticker, other) IN (SELECT (Ticker, date_key) FROM prices) AS PricedBoth
FROM changes
"""

TOP_COMPANIES_INDEX_SQL = f"""
WITH prices AS (SELECT Ticker, date_key, close_price::DOUBLE AS c, market_cap FROM ({_PRICES}) WHERE close_price > 0),
days AS (SELECT date_key, lead(date_key) OVER (ORDER BY date_key) AS later FROM (SELECT DISTINCT date_key FROM prices)),
members AS (SELECT * FROM prices
            QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY market_cap DESC, Ticker) <= 500),
moves AS (SELECT p.date_key, count(*) AS n, sum((p.c / m.c - 1) * m.market_cap::DOUBLE) AS gain, sum(m.market_cap::DOUBLE) AS w
          FROM members m JOIN days USING (date_key) JOIN prices p ON p.Ticker = m.Ticker AND p.date_key = later
          GROUP BY p.date_key),
returns AS (SELECT date_key, count(*) AS Members, coalesce(any_value(n), 0) AS Compared,
                   CASE WHEN any_value(w) > 0 THEN any_value(gain) / any_value(w) ELSE 0 END AS r
            FROM members LEFT JOIN moves USING (date_key) GROUP BY date_key)
SELECT date_key, Members, Compared, r AS "Return", 1000 * product(1 + r) OVER (ORDER BY date_key) AS Level FROM returns
"""


def _ratio(value: str, divisor: str, name: str) -> str:
    """Rounded half up in whole cents; null for a divisor of 0 or less, or beyond eight digits before the point."""
    v, d = f"({value} * 100)::HUGEINT", f"({divisor} * 100)::HUGEINT"
    cents = f"(sign({v}) * ((abs({v}) * 200 + {d}) // (2 * {d})))"
    return f"CASE WHEN {divisor} > 0 AND abs({cents}) < 10000000000 THEN {cents} / 100.0 END AS {name}"


DERIVE_VALUATIONS_SQL = f"""
WITH prices AS ({_PRICES}),
statements AS (
    SELECT d.ticker AS Ticker, f.*, f.date_key // 10000 * 12 + f.date_key // 100 % 100 AS month
    FROM financial_facts f JOIN company_dim d USING (company_key)
    QUALIFY row_number() OVER (PARTITION BY d.ticker, f.date_key ORDER BY f.financial_key) = 1),
years AS (
    SELECT q.Ticker, q.date_key, any_value(q.total_assets - q.total_liabilities) AS book,
           any_value(q.total_debt - q.cash_and_equivalents) AS net_debt, count(*) AS n,
           sum(p.revenue) AS revenue, sum(p.net_income) AS net_income, sum(p.ebitda) AS ebitda
    FROM statements q JOIN statements p
      ON p.Ticker = q.Ticker AND p.date_key <= q.date_key AND p.month BETWEEN q.month - 11 AND q.month
    GROUP BY q.Ticker, q.date_key),
stored AS (SELECT d.ticker AS Ticker, v.date_key FROM valuation_facts v JOIN company_dim d USING (company_key))
SELECT p.date_key, p.company_key, {_ratio("market_cap", "net_income", "pe_ratio")},
       {_ratio("market_cap", "revenue", "price_to_sales")}, {_ratio("market_cap", "book", "price_to_book")},
       {_ratio("(market_cap + net_debt)", "ebitda", "ev_to_ebitda")},
       {_ratio("(market_cap + net_debt)", "revenue", "ev_to_revenue")}
FROM prices p ASOF JOIN years y ON p.Ticker = y.Ticker AND p.date_key >= y.date_key
WHERE market_cap > 0 AND n = 4
  AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.Ticker = p.Ticker AND s.date_key = p.date_key)
"""

CALENDAR_COVERAGE_SQL = """
WITH days AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS date_key, CAST(d AS DATE) AS full_date, year(d) AS "year",
           quarter(d) AS "quarter", month(d) AS "month", monthname(d) AS month_name, (dayofyear(d) - 1) // 7 + 1 AS week,
           dayname(d) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend, year(d + INTERVAL 3 MONTH) AS fiscal_year,
           quarter(d) % 4 + 1 AS fiscal_quarter, TRUE AS in_calendar
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) t(d)),
used AS (
    SELECT date_key, count(*) FILTER (WHERE t = 'p') AS price_rows, count(*) FILTER (WHERE t = 's') AS statement_rows,
           count(*) FILTER (WHERE t = 'v') AS valuation_rows
    FROM (SELECT date_key, 'p' AS t FROM daily_stock UNION ALL SELECT date_key, 's' FROM financial_facts
          UNION ALL SELECT date_key, 'v' FROM valuation_facts) GROUP BY date_key)
SELECT date_key, full_date, "year", "quarter", "month", month_name, week, day_of_week, is_weekend, fiscal_year,
       fiscal_quarter, coalesce(in_calendar, FALSE) AS in_calendar, coalesce(price_rows, 0) AS price_rows,
       coalesce(statement_rows, 0) AS statement_rows, coalesce(valuation_rows, 0) AS valuation_rows
FROM days FULL JOIN used USING (date_key)
"""
