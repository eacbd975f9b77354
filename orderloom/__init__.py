"""Order consolidation and delivery analytics on Spark.

Orders from a SQL database and manually maintained workbooks are merged into one cleaned
table, the mart, which feeds reports, data quality checks, forecasts and streaming views.
"""

__version__ = "0.1.0"
