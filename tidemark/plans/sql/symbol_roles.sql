-- Every stored symbol with its role and row count.
SELECT symbol,
  CASE WHEN symbol IN ('SPY', 'QQQ', '^GSPC', 'GSPC', 'SPX', 'IXIC', '^IXIC', 'NASDAQ') THEN 'index'
       WHEN symbol IN ('VIX', '^VIX') THEN 'volatility' ELSE 'tradable' END AS role,
  count(*) AS rows
FROM bars GROUP BY symbol
