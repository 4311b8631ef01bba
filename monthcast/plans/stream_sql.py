"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs."""

from __future__ import annotations

from monthcast.plans.ingest_sql import INGEST_ORDERS_SQL
from monthcast.plans.series_sql import MONTHLY_SALES_TOTAL_SQL

# Once every record is processed the stream's table equals the batch load.
INGEST_ORDERS_STREAM_SQL = INGEST_ORDERS_SQL

STREAMING_MONTHLY_TOTALS_SQL = f"""
SELECT ds, y, n_lines FROM ({MONTHLY_SALES_TOTAL_SQL}) WHERE n_lines > 0
"""
