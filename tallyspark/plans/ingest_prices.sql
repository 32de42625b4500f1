-- Stock-price fact: per symbol and month the close of the last usable arrival, rounded to 4 decimals.
SELECT upper(trim(regexp_replace(ticker, '\.NS$', ''))) AS symbol, price_date,
  (sign(arg_max(close, (landed_at, source_file, source_row))) * floor(abs(arg_max(close, (landed_at, source_file, source_row))) * 10000.0 + 0.5 + 1e-7) / 10000.0) AS close_price
FROM price_quotes
WHERE close IS NOT NULL AND NOT isnan(close)
GROUP BY 1, 2
