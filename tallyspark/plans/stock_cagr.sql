-- Share-price CAGR over 10, 5 and 3 years with an as-of start price.
WITH pr AS (SELECT upper(trim(regexp_replace(ticker, '\.NS$', ''))) AS symbol, price_date,
  (sign(arg_max(close, (landed_at, source_file, source_row))) * floor(abs(arg_max(close, (landed_at, source_file, source_row))) * 10000.0 + 0.5 + 1e-7) / 10000.0) AS close_price
FROM price_quotes
WHERE close IS NOT NULL AND NOT isnan(close)
GROUP BY 1, 2), sc AS (
  SELECT symbol, period,
    CASE WHEN s.d IS NOT NULL AND date_diff('day', s.d, l.last_date) / 365.25 >= 0.5 AND s.c > 0 AND l.last_close >= 0
         THEN (sign((power(l.last_close / s.c, 1.0 / (date_diff('day', s.d, l.last_date) / 365.25)) - 1) * 100) * floor(abs((power(l.last_close / s.c, 1.0 / (date_diff('day', s.d, l.last_date) / 365.25)) - 1) * 100) * 100.0 + 0.5 + 1e-7) / 100.0) END AS stock_cagr_pct
  FROM (SELECT symbol, max(price_date) AS last_date, arg_max(close_price, price_date) AS last_close, count(*) AS n
        FROM pr GROUP BY symbol) l,
       (VALUES ('10Y', 10), ('5Y', 5), ('3Y', 3)) p(period, years),
       LATERAL (SELECT max(price_date) AS d, arg_max(close_price, price_date) AS c FROM pr
                WHERE pr.symbol = l.symbol AND pr.price_date <= l.last_date - to_years(p.years) + INTERVAL 45 DAY) s
  WHERE l.n >= 2
)
SELECT symbol, period, stock_cagr_pct FROM sc
