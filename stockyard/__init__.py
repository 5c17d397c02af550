"""stockyard: a Spark-native star-schema warehouse for company, price and statement data.

Landed market-data responses and staging files become a dimensional model (a calendar,
a company dimension with type 2 history, daily price, quarterly statement and
valuation facts), and the reports over it are lazy DataFrames built from Spark's
own operators.
"""

__version__ = "0.1.0"
