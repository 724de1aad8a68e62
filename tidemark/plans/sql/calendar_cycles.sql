-- Sine and cosine of the UTC weekday (Monday = 0) and month (January = 1).
WITH clean AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, open, high, low, close, volume) AS seq
  FROM bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(open) AND isfinite(high)
    AND isfinite(low) AND isfinite(close) AND isfinite(volume)
), c AS (
  SELECT symbol, seq, ts, isodow(ts AT TIME ZONE 'UTC') - 1 AS d, month(ts AT TIME ZONE 'UTC') AS m FROM clean
)
SELECT symbol, seq, ts,
  round(sin(2 * pi() * d / 7), 6) + 0.0 AS dayofweek_sin, round(cos(2 * pi() * d / 7), 6) + 0.0 AS dayofweek_cos,
  round(sin(2 * pi() * m / 12), 6) + 0.0 AS month_sin, round(cos(2 * pi() * m / 12), 6) + 0.0 AS month_cos
FROM c
