-- Latest market and volatility series times at or before each clean bar.
WITH clean AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, open, high, low, close, volume) AS seq
  FROM bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(open) AND isfinite(high)
    AND isfinite(low) AND isfinite(close) AND isfinite(volume)
), mkt AS (
  SELECT ts, source_symbol, close,
    close / nullif(lag(close, 1) OVER (ORDER BY ts), 0) - 1 AS market_return_1,
    close / nullif(lag(close, 5) OVER (ORDER BY ts), 0) - 1 AS market_return_5
  FROM (
    SELECT ts, symbol AS source_symbol, close,
      row_number() OVER (PARTITION BY ts ORDER BY symbol DESC, open DESC, high DESC, low DESC, close DESC, volume DESC) AS rn
    FROM clean WHERE symbol IN ('SPY', 'QQQ', '^GSPC', 'GSPC', 'SPX', 'IXIC', '^IXIC', 'NASDAQ')
  ) WHERE rn = 1
), vix AS (
  SELECT ts, source_symbol, close AS vix_close,
    close / nullif(lag(close, 1) OVER (ORDER BY ts), 0) - 1 AS vix_return_1,
    close / nullif(lag(close, 5) OVER (ORDER BY ts), 0) - 1 AS vix_return_5
  FROM (
    SELECT ts, symbol AS source_symbol, close,
      row_number() OVER (PARTITION BY ts ORDER BY symbol DESC, open DESC, high DESC, low DESC, close DESC, volume DESC) AS rn
    FROM clean WHERE symbol IN ('VIX', '^VIX')
  ) WHERE rn = 1
), m AS (
  SELECT c.symbol, c.seq, c.ts, s.ts AS market_ts FROM clean c ASOF LEFT JOIN mkt s ON c.ts >= s.ts
)
SELECT m.symbol, m.seq, m.ts, m.market_ts, v.ts AS vix_ts FROM m ASOF LEFT JOIN vix v ON m.ts >= v.ts
