"""tidemark: price-bar analytics on Spark.

Cleans hourly OHLCV bars, numbers each symbol's series, derives technical
indicators (lags, returns, rolling statistics, EMA, RSI, MACD, Bollinger
bands, ATR, channel distances, z-scores, momentum), attaches market and
volatility context with as-of joins, trains one pooled gradient-boosted
regressor and forecasts every symbol's next bar.  Ingest of landed quote
payloads and per-symbol CSV histories, and streaming variants of ingest and
forecasting, are included.
"""

__version__ = "0.1.0"


def _ship_with_tasks():
    # Grouped-map functions defined in this package are pickled by value, so
    # Python workers run them even where the package is not installed.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
