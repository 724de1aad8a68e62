-- True range and its 14-row exponentially smoothed average.
WITH RECURSIVE clean AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, open, high, low, close, volume) AS seq
  FROM bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(open) AND isfinite(high)
    AND isfinite(low) AND isfinite(close) AND isfinite(volume)
), base AS (
  SELECT symbol, seq, ts, close, high, low, lag(close) OVER (PARTITION BY symbol ORDER BY seq) AS prev FROM clean
), r AS (
  SELECT symbol, seq, ts, close, close AS e12, close AS e26, close AS e50, CAST(NULL AS DOUBLE) AS sig,
    CAST(NULL AS DOUBLE) AS g7, CAST(NULL AS DOUBLE) AS l7, CAST(NULL AS DOUBLE) AS g14, CAST(NULL AS DOUBLE) AS l14,
    CAST(NULL AS DOUBLE) AS g21, CAST(NULL AS DOUBLE) AS l21, high - low AS tr, high - low AS atr
  FROM base WHERE seq = 1
  UNION ALL
  SELECT b.symbol, b.seq, b.ts, b.close, ((1 - 2.0 / 13) * r.e12 + 2.0 / 13 * b.close), ((1 - 2.0 / 27) * r.e26 + 2.0 / 27 * b.close),
    (1 - 2.0 / 51) * r.e50 + 2.0 / 51 * b.close,
    CASE WHEN b.seq = 26 THEN ((1 - 2.0 / 13) * r.e12 + 2.0 / 13 * b.close) - ((1 - 2.0 / 27) * r.e26 + 2.0 / 27 * b.close) WHEN b.seq > 26 THEN 0.8 * r.sig + 0.2 * (((1 - 2.0 / 13) * r.e12 + 2.0 / 13 * b.close) - ((1 - 2.0 / 27) * r.e26 + 2.0 / 27 * b.close)) END,
    CASE WHEN b.seq = 2 THEN greatest(b.close - b.prev, 0) ELSE (1 - 1.0 / 7) * r.g7 + 1.0 / 7 * greatest(b.close - b.prev, 0) END, CASE WHEN b.seq = 2 THEN greatest(b.prev - b.close, 0) ELSE (1 - 1.0 / 7) * r.l7 + 1.0 / 7 * greatest(b.prev - b.close, 0) END,
    CASE WHEN b.seq = 2 THEN greatest(b.close - b.prev, 0) ELSE (1 - 1.0 / 14) * r.g14 + 1.0 / 14 * greatest(b.close - b.prev, 0) END, CASE WHEN b.seq = 2 THEN greatest(b.prev - b.close, 0) ELSE (1 - 1.0 / 14) * r.l14 + 1.0 / 14 * greatest(b.prev - b.close, 0) END,
    CASE WHEN b.seq = 2 THEN greatest(b.close - b.prev, 0) ELSE (1 - 1.0 / 21) * r.g21 + 1.0 / 21 * greatest(b.close - b.prev, 0) END, CASE WHEN b.seq = 2 THEN greatest(b.prev - b.close, 0) ELSE (1 - 1.0 / 21) * r.l21 + 1.0 / 21 * greatest(b.prev - b.close, 0) END,
    greatest(b.high - b.low, abs(b.high - b.prev), abs(b.low - b.prev)),
    (1 - 1.0 / 14) * r.atr + 1.0 / 14 * greatest(b.high - b.low, abs(b.high - b.prev), abs(b.low - b.prev))
  FROM r JOIN base b ON b.symbol = r.symbol AND b.seq = r.seq + 1
)
SELECT symbol, seq, ts, round(tr, 6) + 0.0 AS true_range, round(CASE WHEN seq >= 14 THEN atr END, 6) + 0.0 AS atr_14
FROM r
