"""Fixed vocabulary of the bar model: symbol roles, indicator periods and the
ordered list of model features."""

# Symbols whose pooled closes form the market index context series.
INDEX_SYMBOLS = ("SPY", "QQQ", "^GSPC", "GSPC", "SPX", "IXIC", "^IXIC", "NASDAQ")
# Symbols whose pooled closes form the volatility context series.
VOLATILITY_SYMBOLS = ("VIX", "^VIX")
CONTEXT_SYMBOLS = INDEX_SYMBOLS + VOLATILITY_SYMBOLS

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = ("open", "high", "low", "close", "volume")
REQUIRED_BAR_COLUMNS = ("symbol", "ts") + BAR_COLUMNS
# Order of clean bars within a symbol; repeated rows keep separate positions.
SERIES_ORDER = ("ts",) + BAR_COLUMNS

LAG_PERIODS = (1, 2, 3, 5, 10, 20, 50)
RETURN_PERIODS = (1, 5, 10, 20)
ROLLING_WINDOWS = (5, 10, 20, 50, 100, 200)
EMA_SPANS = (12, 26, 50)
RSI_PERIODS = (7, 14, 21)
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
BOLLINGER_WINDOW, BOLLINGER_WIDTH = 20, 2.0
ATR_PERIOD = 14
CHANNEL_WINDOWS = (20, 50)
ZSCORE_WINDOW = 20
MOMENTUM_PERIODS = (5, 10, 20)
CONTEXT_RETURN_PERIODS = (1, 5)

# Longest look-back, in rows, of any bounded window feature.
MAX_LOOKBACK = max(max(ROLLING_WINDOWS) - 1, max(LAG_PERIODS), max(RETURN_PERIODS),
                   max(CHANNEL_WINDOWS) - 1, max(MOMENTUM_PERIODS))


def _feature_names():
    names = list(BAR_COLUMNS)
    names += [f"close_lag_{n}" for n in LAG_PERIODS]
    names += [f"return_{n}" for n in RETURN_PERIODS]
    for n in ROLLING_WINDOWS:
        names += [f"rolling_mean_{n}", f"rolling_std_{n}"]
    names += [f"ema_{n}" for n in EMA_SPANS]
    names += [f"rsi_{n}" for n in RSI_PERIODS]
    names += ["macd", "macd_signal", "macd_histogram"]
    names += ["bollinger_middle", "bollinger_upper", "bollinger_lower", "bollinger_bandwidth"]
    names += [f"atr_{ATR_PERIOD}"]
    for n in CHANNEL_WINDOWS:
        names += [f"distance_high_{n}", f"distance_low_{n}"]
    names += [f"zscore_{ZSCORE_WINDOW}"]
    names += [f"momentum_{n}" for n in MOMENTUM_PERIODS]
    names += ["market_return_1", "market_return_5", "vix_return_1", "vix_return_5", "vix_close"]
    names += ["dayofweek_sin", "dayofweek_cos", "month_sin", "month_cos"]
    return tuple(names)


# The 59 model features in model-input order.
FEATURE_COLUMNS = _feature_names()
LABEL_COLUMN = "target_return"
FLAG_PREFIX = "stock_"
MARKET_COLUMNS = ("market_return_1", "market_return_5")
VOLATILITY_COLUMNS = ("vix_return_1", "vix_return_5", "vix_close")

# Model defaults: boosted regression trees, 100 trees, learning rate 0.05.
MODEL_TREES = 100
MODEL_LEARNING_RATE = 0.05
MODEL_MAX_DEPTH = 5
MODEL_MIN_LEAF_ROWS = 20
MODEL_MAX_BINS = 255
MODEL_ROWS_PER_TASK = 50_000
HOLDOUT_FRACTION = 0.2
MIN_TRAINING_ROWS = 10
MODEL_TYPE = "GBTRegressor"
TRAINING_MODE = "all_stocks"
