"""Spark-native monthly sales forecasting and reporting.

Cleans landed order lines, rolls them into gap-free monthly series, derives
calendar, lag and rolling features, fits a trend-and-seasonality model per
series in parallel, scores it on a chronological holdout and publishes an
actual-versus-forecast report with prediction intervals and dashboard
measures. Every operator is a DataFrame transformation keyed by the columns
that identify a series, so one job serves one series or millions.
"""

__version__ = "0.1.0"
