-- The last ceil(0.2 N) training rows in (ts, symbol, seq) order are validation.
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
SELECT symbol, seq, ts,
  row_number() OVER (ORDER BY ts, symbol, seq) > count(*) OVER () - ceil(0.2 * count(*) OVER ()) AS is_validation
FROM training
