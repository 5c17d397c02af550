"""Reference SQL for the reports, written for DuckDB over the same tables (views named like the tables).

The tests run each statement next to the DataFrame version and compare the rows. The
statements spell out what each report returns; they are not used by the jobs.
"""

LATEST_PRICES_SQL = """
SELECT stock_fact_key, date_key, company_key, close_price, volume, market_cap
FROM daily_stock WHERE date_key = (SELECT max(date_key) FROM daily_stock)
"""

LATEST_STATEMENTS_SQL = """
SELECT f.financial_key, f.date_key, f.company_key, f.revenue, f.net_income, f.gross_margin, f.net_margin
FROM financial_facts f
WHERE f.date_key = (SELECT max(g.date_key) FROM financial_facts g WHERE g.company_key = f.company_key)
"""

SECTOR_BREAKDOWN_SQL = """
SELECT c.sector AS Sector, count(DISTINCT c.ticker)::BIGINT AS Companies,
       CAST(sum(s.market_cap) AS DOUBLE) / 1e12 AS TotalMarketCapT
FROM daily_stock s JOIN company_dim c ON s.company_key = c.company_key AND c.is_current
WHERE s.date_key = (SELECT max(date_key) FROM daily_stock)
GROUP BY c.sector
ORDER BY TotalMarketCapT DESC, Sector ASC NULLS FIRST
"""

MARKET_CAP_RANKING_SQL = """
WITH top AS (
  SELECT c.ticker, c.company_name, c.sector, s.market_cap
  FROM daily_stock s JOIN company_dim c ON s.company_key = c.company_key AND c.is_current
  WHERE s.date_key = (SELECT max(date_key) FROM daily_stock)
  ORDER BY s.market_cap DESC, c.ticker ASC, c.company_key ASC
  LIMIT 50)
SELECT ticker AS Ticker, company_name AS CompanyName, sector AS Sector,
       CAST(market_cap AS DOUBLE) / 1e12 AS MarketCapT,
       CAST(rank() OVER (ORDER BY market_cap DESC) AS INTEGER) AS Rank
FROM top ORDER BY Rank, Ticker
"""

COMPANIES_WITH_MARKET_CAP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY c.ticker, c.company_key) AS INTEGER) AS RowNumber,
       c.ticker AS Ticker, c.company_name AS CompanyName, c.sector AS Sector, c.industry AS Industry,
       coalesce(CAST(s.market_cap AS DOUBLE) / 1e9, 0.0) AS MarketCapB
FROM company_dim c
LEFT JOIN (SELECT company_key, market_cap FROM daily_stock
           WHERE date_key = (SELECT max(date_key) FROM daily_stock)) s ON s.company_key = c.company_key
WHERE c.is_current
ORDER BY RowNumber
"""

LATEST_FINANCIALS_SQL = """
SELECT c.ticker AS Ticker, c.company_name AS CompanyName,
       CAST(f.revenue AS DOUBLE) / 1e9 AS RevenueB, CAST(f.net_income AS DOUBLE) / 1e9 AS NetIncomeB,
       CAST(f.gross_margin AS DOUBLE) * 100 AS GrossMargin, CAST(f.net_margin AS DOUBLE) * 100 AS NetMargin,
       CAST(f.roe AS DOUBLE) * 100 AS ROE, CAST(f.roa AS DOUBLE) * 100 AS ROA
FROM financial_facts f JOIN company_dim c ON f.company_key = c.company_key AND c.is_current
WHERE f.date_key = (SELECT max(g.date_key) FROM financial_facts g WHERE g.company_key = f.company_key)
ORDER BY RevenueB DESC, Ticker, c.company_key
"""

SECTOR_ANALYSIS_SQL = """
WITH base AS (
  SELECT s.stock_fact_key, s.company_key, s.market_cap, c.ticker, c.sector
  FROM daily_stock s JOIN company_dim c ON s.company_key = c.company_key AND c.is_current
  WHERE s.date_key = (SELECT max(date_key) FROM daily_stock)),
fin AS (
  SELECT f.* FROM financial_facts f
  WHERE f.date_key = (SELECT max(g.date_key) FROM financial_facts g WHERE g.company_key = f.company_key)),
caps AS (
  SELECT sector, count(DISTINCT ticker)::BIGINT AS Companies,
         CAST(sum(market_cap) AS DOUBLE) / 1e12 AS TotalMarketCapT
  FROM base GROUP BY sector),
means AS (
  SELECT b.sector, avg(CAST(f.revenue AS DOUBLE)) / 1e9 AS AvgRevenueB,
         avg(CAST(f.gross_margin AS DOUBLE)) * 100 AS AvgGrossMargin,
         avg(CAST(f.net_margin AS DOUBLE)) * 100 AS AvgNetMargin
  FROM base b JOIN fin f ON f.company_key = b.company_key GROUP BY b.sector)
SELECT caps.sector AS Sector, Companies, TotalMarketCapT, AvgRevenueB, AvgGrossMargin, AvgNetMargin
FROM caps LEFT JOIN means ON caps.sector IS NOT DISTINCT FROM means.sector
ORDER BY TotalMarketCapT DESC, Sector ASC NULLS FIRST
"""

SECTOR_PERFORMANCE_SQL = """
SELECT c.sector AS Sector, CAST(f.date_key // 10000 AS INTEGER) AS Year,
       CAST(((f.date_key // 100) % 100 - 1) // 3 + 1 AS INTEGER) AS Quarter,
       CAST(sum(f.revenue) AS DOUBLE) / 1e9 AS TotalRevenueBillions,
       avg(CAST(v.pe_ratio AS DOUBLE)) AS AvgPE,
       CAST(sum(f.net_income) AS DOUBLE) / 1e9 AS TotalNetIncomeBillions
FROM financial_facts f
JOIN company_dim c ON f.company_key = c.company_key AND c.is_current
JOIN valuation_facts v ON v.company_key = f.company_key AND v.date_key = f.date_key
GROUP BY 1, 2, 3
ORDER BY Year DESC, Quarter DESC, Sector ASC NULLS FIRST
"""

SECTOR_LIST_SQL = """
SELECT DISTINCT sector AS Sector FROM company_dim WHERE is_current ORDER BY Sector ASC NULLS FIRST
"""

COMPANY_DIRECTORY_SQL = """
SELECT ticker AS Ticker, company_name AS CompanyName, sector AS Sector, industry AS Industry, ceo AS CEO,
       headquarters AS Headquarters, employees AS Employees, market_cap_tier AS MarketCapTier
FROM company_dim WHERE is_current ORDER BY ticker, company_key
"""

COMPANY_LIST_SQL = """
SELECT ticker AS Ticker, company_name AS CompanyName FROM company_dim WHERE is_current ORDER BY ticker, company_key
"""

MARKET_CAP_RANKING_HISTORY_SQL = """
SELECT make_date(s.date_key // 10000, (s.date_key // 100) % 100, s.date_key % 100) AS FullDate,
       c.ticker AS Ticker, c.company_name AS CompanyName,
       CAST(s.market_cap AS DOUBLE) / 1e12 AS MarketCapTrillions,
       CAST(rank() OVER (PARTITION BY s.date_key ORDER BY s.market_cap DESC) AS INTEGER) AS Ranking
FROM daily_stock s JOIN company_dim c ON s.company_key = c.company_key AND c.is_current
ORDER BY FullDate DESC, Ranking, Ticker, c.company_key
"""

YOY_REVENUE_GROWTH_SQL = """
WITH annual AS (
  SELECT c.ticker, f.date_key // 10000 AS year, sum(f.revenue) AS revenue
  FROM financial_facts f JOIN company_dim c ON f.company_key = c.company_key
  GROUP BY 1, 2),
lagged AS (
  SELECT ticker, year, revenue, lag(revenue) OVER (PARTITION BY ticker ORDER BY year) AS prior FROM annual)
SELECT ticker AS Ticker, CAST(year AS INTEGER) AS Year, CAST(revenue AS DOUBLE) / 1e9 AS RevenueBillions,
       CASE WHEN prior <> 0 THEN round((CAST(revenue AS DOUBLE) - CAST(prior AS DOUBLE)) / CAST(prior AS DOUBLE) * 100, 2)
       END AS YoYGrowthPct
FROM lagged WHERE prior IS NOT NULL
ORDER BY Year DESC, YoYGrowthPct DESC NULLS LAST, Ticker
"""

TOP_REVENUE_SQL = """
SELECT c.ticker AS Ticker, c.company_name AS CompanyName,
       CAST(f.revenue AS DOUBLE) / 1e9 AS RevenueB, CAST(f.net_income AS DOUBLE) / 1e9 AS NetIncomeB,
       CAST(f.gross_margin AS DOUBLE) AS GrossMargin, CAST(f.net_margin AS DOUBLE) AS NetMargin,
       CAST(f.roe AS DOUBLE) AS ROE, CAST(f.roa AS DOUBLE) AS ROA
FROM financial_facts f JOIN company_dim c ON f.company_key = c.company_key AND c.is_current
WHERE f.date_key = (SELECT max(date_key) FROM financial_facts)
ORDER BY f.revenue DESC, c.ticker ASC, c.company_key ASC
LIMIT 20
"""

PRICE_HISTORY_SQL = """
SELECT c.ticker AS Ticker, make_date(s.date_key // 10000, (s.date_key // 100) % 100, s.date_key % 100) AS FullDate,
       s.open_price AS OpenPrice, s.high_price AS HighPrice, s.low_price AS LowPrice, s.close_price AS ClosePrice,
       s.volume AS Volume, CAST(s.market_cap AS DOUBLE) / 1e9 AS MarketCapB, s.daily_return AS DailyReturn
FROM daily_stock s JOIN company_dim c ON s.company_key = c.company_key AND c.is_current
ORDER BY s.date_key DESC, c.ticker ASC, c.company_key ASC
LIMIT 100
"""

STALE_TICKERS_SQL = """
WITH latest AS (SELECT max(date_key) AS d FROM daily_stock),
last AS (SELECT company_key, max(date_key) AS last_date_key FROM daily_stock GROUP BY company_key),
days AS (SELECT DISTINCT date_key FROM daily_stock)
SELECT c.company_key, c.ticker, CAST(l.last_date_key AS INTEGER) AS last_date_key,
       CASE WHEN l.last_date_key IS NOT NULL
            THEN (SELECT count(*) FROM days WHERE days.date_key > l.last_date_key) END::BIGINT AS days_behind
FROM company_dim c LEFT JOIN last l ON l.company_key = c.company_key
WHERE c.is_current
  AND NOT EXISTS (SELECT 1 FROM daily_stock s, latest WHERE s.company_key = c.company_key AND s.date_key = latest.d)
"""

LATEST_VALUATIONS_SQL = """
SELECT c.ticker AS Ticker, c.company_name AS CompanyName,
       make_date(v.date_key // 10000, (v.date_key // 100) % 100, v.date_key % 100) AS FullDate,
       v.pe_ratio AS PERatio, v.forward_pe AS ForwardPE, v.peg_ratio AS PEGRatio, v.price_to_sales AS PriceToSales,
       v.price_to_book AS PriceToBook, v.ev_to_ebitda AS EVToEBITDA, v.ev_to_revenue AS EVToRevenue,
       v.dividend_yield AS DividendYield, v.beta AS Beta, v.short_ratio AS ShortRatio
FROM valuation_facts v JOIN company_dim c ON c.company_key = v.company_key AND c.is_current
WHERE v.date_key = (SELECT max(w.date_key) FROM valuation_facts w WHERE w.company_key = v.company_key)
ORDER BY c.ticker, c.company_key, v.valuation_key
"""

SECTOR_PEER_COMPARISON_SQL = """
WITH cur AS (SELECT * FROM company_dim WHERE is_current
             QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY company_key DESC) = 1),
v AS (SELECT d.ticker, f.pe_ratio::DOUBLE AS pe, f.price_to_sales::DOUBLE AS ps
      FROM valuation_facts f JOIN company_dim d USING (company_key)
      QUALIFY row_number() OVER (PARTITION BY d.ticker ORDER BY f.date_key DESC, f.valuation_key) = 1),
s AS (SELECT d.ticker, f.net_margin::DOUBLE AS nm, f.roe::DOUBLE AS roe
      FROM financial_facts f JOIN company_dim d USING (company_key)
      QUALIFY row_number() OVER (PARTITION BY d.ticker ORDER BY f.date_key DESC, f.financial_key) = 1)
SELECT ticker AS Ticker, company_name AS CompanyName, sector AS Sector, count(*) OVER w AS Peers,
       pe AS PE, median(pe) OVER w AS SectorPE, ps AS PriceToSales, median(ps) OVER w AS SectorPriceToSales,
       nm AS NetMargin, median(nm) OVER w AS SectorNetMargin, roe AS ROE, median(roe) OVER w AS SectorROE
FROM cur LEFT JOIN v USING (ticker) LEFT JOIN s USING (ticker)
WINDOW w AS (PARTITION BY sector)
"""
