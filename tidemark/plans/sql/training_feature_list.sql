-- The ordered model inputs: 59 features, then one flag per training symbol.
WITH clean AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, open, high, low, close, volume) AS seq
  FROM bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(open) AND isfinite(high)
    AND isfinite(low) AND isfinite(close) AND isfinite(volume)
), labelled AS (
  SELECT symbol, seq, ts, close / nullif(lag(close, 1) OVER w, 0) - 1 AS return_1,
         lead(close, 1) OVER w / nullif(close, 0) - 1 AS target_return
  FROM clean WHERE symbol NOT IN ('SPY', 'QQQ', '^GSPC', 'GSPC', 'SPX', 'IXIC', '^IXIC', 'NASDAQ', 'VIX', '^VIX')
  WINDOW w AS (PARTITION BY symbol ORDER BY seq)
), training AS (
  SELECT * FROM labelled WHERE isfinite(target_return)
)
SELECT * FROM (VALUES (1, 'open', 'feature'), (2, 'high', 'feature'), (3, 'low', 'feature'), (4, 'close', 'feature'), (5, 'volume', 'feature'), (6, 'close_lag_1', 'feature'), (7, 'close_lag_2', 'feature'), (8, 'close_lag_3', 'feature'), (9, 'close_lag_5', 'feature'), (10, 'close_lag_10', 'feature'), (11, 'close_lag_20', 'feature'), (12, 'close_lag_50', 'feature'), (13, 'return_1', 'feature'), (14, 'return_5', 'feature'), (15, 'return_10', 'feature'), (16, 'return_20', 'feature'), (17, 'rolling_mean_5', 'feature'), (18, 'rolling_std_5', 'feature'), (19, 'rolling_mean_10', 'feature'), (20, 'rolling_std_10', 'feature'), (21, 'rolling_mean_20', 'feature'), (22, 'rolling_std_20', 'feature'), (23, 'rolling_mean_50', 'feature'), (24, 'rolling_std_50', 'feature'), (25, 'rolling_mean_100', 'feature'), (26, 'rolling_std_100', 'feature'), (27, 'rolling_mean_200', 'feature'), (28, 'rolling_std_200', 'feature'), (29, 'ema_12', 'feature'), (30, 'ema_26', 'feature'), (31, 'ema_50', 'feature'), (32, 'rsi_7', 'feature'), (33, 'rsi_14', 'feature'), (34, 'rsi_21', 'feature'), (35, 'macd', 'feature'), (36, 'macd_signal', 'feature'), (37, 'macd_histogram', 'feature'), (38, 'bollinger_middle', 'feature'), (39, 'bollinger_upper', 'feature'), (40, 'bollinger_lower', 'feature'), (41, 'bollinger_bandwidth', 'feature'), (42, 'atr_14', 'feature'), (43, 'distance_high_20', 'feature'), (44, 'distance_low_20', 'feature'), (45, 'distance_high_50', 'feature'), (46, 'distance_low_50', 'feature'), (47, 'zscore_20', 'feature'), (48, 'momentum_5', 'feature'), (49, 'momentum_10', 'feature'), (50, 'momentum_20', 'feature'), (51, 'market_return_1', 'feature'), (52, 'market_return_5', 'feature'), (53, 'vix_return_1', 'feature'), (54, 'vix_return_5', 'feature'), (55, 'vix_close', 'feature'), (56, 'dayofweek_sin', 'feature'), (57, 'dayofweek_cos', 'feature'), (58, 'month_sin', 'feature'), (59, 'month_cos', 'feature')
) AS f(position, feature, kind)
UNION ALL
SELECT (59 + row_number() OVER (ORDER BY symbol))::INTEGER, 'stock_' || symbol, 'flag' FROM (SELECT DISTINCT symbol FROM training)
