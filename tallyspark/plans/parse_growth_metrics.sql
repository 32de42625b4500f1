-- Growth cells parsed to one row per company and period.
WITH pg AS (
  SELECT symbol, period, compounded_sales_growth_pct, compounded_profit_growth_pct, stock_price_cagr_pct, roe_pct FROM (
    SELECT upper((CASE WHEN regexp_replace(company_id, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(company_id, '^\s+|\s+$', '', 'g') END)) AS symbol,
      coalesce((CASE WHEN (CASE WHEN regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') END) IS NULL THEN NULL WHEN regexp_extract((CASE WHEN regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) <> '' THEN regexp_extract((CASE WHEN regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) || 'Y' WHEN contains(upper((CASE WHEN regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') END)), 'TTM') THEN 'TTM' END), (CASE WHEN (CASE WHEN regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') END) IS NULL THEN NULL WHEN regexp_extract((CASE WHEN regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) <> '' THEN regexp_extract((CASE WHEN regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) || 'Y' WHEN contains(upper((CASE WHEN regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') END)), 'TTM') THEN 'TTM' END), (CASE WHEN (CASE WHEN regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') END) IS NULL THEN NULL WHEN regexp_extract((CASE WHEN regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) <> '' THEN regexp_extract((CASE WHEN regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) || 'Y' WHEN contains(upper((CASE WHEN regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') END)), 'TTM') THEN 'TTM' END), (CASE WHEN (CASE WHEN regexp_replace(roe, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe, '^\s+|\s+$', '', 'g') END) IS NULL THEN NULL WHEN regexp_extract((CASE WHEN regexp_replace(roe, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) <> '' THEN regexp_extract((CASE WHEN regexp_replace(roe, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) || 'Y' WHEN contains(upper((CASE WHEN regexp_replace(roe, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe, '^\s+|\s+$', '', 'g') END)), 'TTM') THEN 'TTM' END)) AS period,
      (CASE WHEN regexp_extract((CASE WHEN regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) <> '' THEN CAST(regexp_extract((CASE WHEN regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) AS DOUBLE) END) AS compounded_sales_growth_pct, (CASE WHEN regexp_extract((CASE WHEN regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) <> '' THEN CAST(regexp_extract((CASE WHEN regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) AS DOUBLE) END) AS compounded_profit_growth_pct, (CASE WHEN regexp_extract((CASE WHEN regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) <> '' THEN CAST(regexp_extract((CASE WHEN regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) AS DOUBLE) END) AS stock_price_cagr_pct, (CASE WHEN regexp_extract((CASE WHEN regexp_replace(roe, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) <> '' THEN CAST(regexp_extract((CASE WHEN regexp_replace(roe, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) AS DOUBLE) END) AS roe_pct,
      source_file, source_row
    FROM analysis)
  WHERE symbol IS NOT NULL AND period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, period ORDER BY source_file DESC, source_row DESC) = 1
)
SELECT * FROM pg
