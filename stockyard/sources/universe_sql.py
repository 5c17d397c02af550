"""Reference SQL for the universe queries, for DuckDB over the listing table."""

SCAN_UNIVERSE_SQL = """
SELECT symbol AS Symbol, coalesce(market_cap, 0.0) AS MarketCap
FROM ticker_universe WHERE symbol IS NOT NULL AND symbol <> ''
"""

RANK_UNIVERSE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY MarketCap DESC, Symbol ASC) AS INTEGER) AS Rank, Symbol,
       CAST(round(MarketCap) AS BIGINT) AS MarketCap
FROM ({SCAN_UNIVERSE_SQL}) u
"""

SELECT_UNIVERSE_SQL = f"SELECT Rank, Symbol FROM ({RANK_UNIVERSE_SQL}) r"
