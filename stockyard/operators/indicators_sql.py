"""Reference SQL for the price indicators, for DuckDB over the daily fact.

Means and RSI are rounded half up with integer arithmetic on cents, so each statement
states the exact decimal result.
"""

MOVING_AVERAGES_SQL = """
WITH w AS (
  SELECT stock_fact_key,
         sum(CAST(round(close_price * 100) AS HUGEINT)) OVER (PARTITION BY company_key ORDER BY date_key
             ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
         count(*) OVER (PARTITION BY company_key ORDER BY date_key ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n50,
         sum(CAST(round(close_price * 100) AS HUGEINT)) OVER (PARTITION BY company_key ORDER BY date_key
             ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS s200,
         count(*) OVER (PARTITION BY company_key ORDER BY date_key ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS n200
  FROM daily_stock)
SELECT stock_fact_key,
       CASE WHEN n50 = 50 THEN CAST(CAST(sign(s50) * ((2 * abs(s50) + 50) // 100) AS DECIMAL(38,0))
                                    * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2)) END AS MovingAvg50,
       CASE WHEN n200 = 200 THEN CAST(CAST(sign(s200) * ((2 * abs(s200) + 200) // 400) AS DECIMAL(38,0))
                                      * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2)) END AS MovingAvg200
FROM w
"""

RSI_SQL = """
WITH c AS (
  SELECT stock_fact_key, company_key, date_key,
         CAST(round(close_price * 100) AS HUGEINT)
           - lag(CAST(round(close_price * 100) AS HUGEINT)) OVER (PARTITION BY company_key ORDER BY date_key) AS ch
  FROM daily_stock),
w AS (
  SELECT stock_fact_key,
         sum(CASE WHEN ch > 0 THEN ch ELSE 0 END) OVER f AS g,
         sum(CASE WHEN ch < 0 THEN -ch ELSE 0 END) OVER f AS l,
         count(ch) OVER f AS n
  FROM c WINDOW f AS (PARTITION BY company_key ORDER BY date_key ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT stock_fact_key,
       CASE WHEN n = 14 THEN
         CASE WHEN g + l = 0 THEN CAST(50 AS DECIMAL(6,2))
              ELSE CAST(CAST((2 * g * 10000 + (g + l)) // (2 * (g + l)) AS DECIMAL(38,0))
                        * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(6,2)) END
       END AS RSI
FROM w
"""

BACKFILL_PRICE_INDICATORS_SQL = f"""
WITH ma AS ({MOVING_AVERAGES_SQL}), r AS ({RSI_SQL})
SELECT s.stock_fact_key, s.date_key, s.company_key, s.close_price,
       ma.MovingAvg50 AS moving_avg_50, ma.MovingAvg200 AS moving_avg_200, r.RSI AS rsi
FROM daily_stock s JOIN ma USING (stock_fact_key) JOIN r USING (stock_fact_key)
"""
