"""Reference SQL for the streaming price load: the batch load's rows, without the surrogate key."""

from stockyard.plans.loads import QUOTES
from stockyard.plans.loads_sql import LOAD_DAILY_STOCK_SQL

STREAMING_QUOTE_LOAD_SQL = (f"SELECT {', '.join(QUOTES.column_order[1:])} "
                            f"FROM ({LOAD_DAILY_STOCK_SQL}) loaded")
