-- Growth rows numbered per company by period text.
WITH ga0 AS (WITH pl AS (WITH src AS (
  SELECT upper((CASE WHEN regexp_replace(company_id, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(company_id, '^\s+|\s+$', '', 'g') END)) AS symbol, (CASE WHEN regexp_replace(year, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(year, '^\s+|\s+$', '', 'g') END) AS y,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(sales, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(sales, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(sales, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(sales, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS sales,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(expenses, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(expenses, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(expenses, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(expenses, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS expenses,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(operating_profit, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(operating_profit, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(operating_profit, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(operating_profit, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS operating_profit,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(other_income, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(other_income, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(other_income, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(other_income, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS other_income,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(interest, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(interest, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(interest, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(interest, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS interest,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(depreciation, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(depreciation, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(depreciation, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(depreciation, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS depreciation,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(profit_before_tax, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(profit_before_tax, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(profit_before_tax, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(profit_before_tax, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS profit_before_tax,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(net_profit, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(net_profit, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(net_profit, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(net_profit, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS net_profit,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(eps, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(eps, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(eps, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(eps, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS eps,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(opm_percentage, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(opm_percentage, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(opm_percentage, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(opm_percentage, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS opm_pct,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(tax_percentage, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(tax_percentage, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(tax_percentage, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(tax_percentage, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS tax_pct,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(dividend_payout, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(dividend_payout, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(dividend_payout, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(dividend_payout, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS dividend_payout_pct,
    source_file, source_row
  FROM profitandloss
),
p1 AS (
  SELECT *,
    CASE WHEN upper(y) = 'TTM' THEN 'ttm'
         WHEN regexp_full_match(y, '[0-9]{4}\.5') THEN 'half'
         WHEN regexp_full_match(y, '[0-9]{4}(\.0)?') THEN 'whole'
         WHEN regexp_full_match(y, '[A-Za-z]{3}-[0-9]{2}') THEN 'dash'
         WHEN regexp_full_match(y, '[A-Za-z]{3}\s+[0-9]{4}(\s+.*)?') THEN 'spaced'
         ELSE 'other' END AS kind
  FROM src
),
p2 AS (
  SELECT *,
    CASE kind WHEN 'half' THEN CAST(substr(y, 1, 4) AS INTEGER)
              WHEN 'whole' THEN CAST(substr(y, 1, 4) AS INTEGER)
              WHEN 'dash' THEN 2000 + CAST(substr(y, 5, 2) AS INTEGER)
              WHEN 'spaced' THEN CAST(regexp_extract(y, '^[A-Za-z]{3}\s+([0-9]{4})', 1) AS INTEGER) END AS yr,
    CASE kind WHEN 'half' THEN 9 WHEN 'whole' THEN 3 WHEN 'dash' THEN (CASE lower(substr(y, 1, 3)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 ELSE 3 END) WHEN 'spaced' THEN (CASE lower(substr(y, 1, 3)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 ELSE 3 END) END AS mo,
    CASE WHEN kind = 'spaced' THEN trim(regexp_extract(y, '^[A-Za-z]{3}\s+[0-9]{4}(\s+.*)?$', 1)) ELSE '' END AS sfx
  FROM p1
),
p3 AS (
  SELECT *,
    CASE kind WHEN 'ttm' THEN 'TTM'
              WHEN 'half' THEN 'Sep ' || yr
              WHEN 'whole' THEN 'Mar ' || yr
              WHEN 'dash' THEN (upper(substr(y, 1, 1)) || lower(substr(y, 2, 2))) || ' ' || yr
              WHEN 'spaced' THEN (upper(substr(y, 1, 1)) || lower(substr(y, 2, 2))) || ' ' || yr || CASE WHEN sfx <> '' THEN ' (' || sfx || ')' ELSE '' END
              ELSE y END AS year_label,
    CASE WHEN kind IN ('half', 'whole', 'dash', 'spaced') THEN CASE WHEN mo < 4 THEN yr ELSE yr + 1 END END AS fiscal_year,
    CASE WHEN kind = 'ttm' THEN 999999
         WHEN kind IN ('half', 'whole', 'dash', 'spaced') THEN yr * 100 + mo + CASE WHEN sfx <> '' THEN 1 ELSE 0 END
         ELSE 0 END AS sort_order
  FROM p2
),
kept AS (
  SELECT * FROM p3
  WHERE symbol IS NOT NULL AND y IS NOT NULL AND (fiscal_year IS NOT NULL OR kind = 'ttm')
  QUALIFY row_number() OVER (PARTITION BY symbol, year_label ORDER BY source_file DESC, source_row DESC) = 1
)
SELECT symbol, year_label, fiscal_year, sort_order, sales, expenses, operating_profit, opm_pct, other_income, interest, depreciation, profit_before_tax, tax_pct, net_profit, eps, dividend_payout_pct, net_profit_margin_pct, expense_ratio_pct, interest_coverage
FROM (SELECT *, CASE WHEN sales > 0 THEN (sign(100 * net_profit / sales) * floor(abs(100 * net_profit / sales) * 100.0 + 0.5 + 1e-7) / 100.0) END AS net_profit_margin_pct, CASE WHEN sales > 0 THEN (sign(100 * expenses / sales) * floor(abs(100 * expenses / sales) * 100.0 + 0.5 + 1e-7) / 100.0) END AS expense_ratio_pct, CASE WHEN interest > 0 THEN (sign(operating_profit / interest) * floor(abs(operating_profit / interest) * 100.0 + 0.5 + 1e-7) / 100.0) END AS interest_coverage FROM kept) t), co AS (WITH c AS (
  SELECT upper((CASE WHEN regexp_replace(symbol, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(symbol, '^\s+|\s+$', '', 'g') END)) AS symbol, (CASE WHEN regexp_replace(company_name, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(company_name, '^\s+|\s+$', '', 'g') END) AS company_name,
    (CASE WHEN regexp_replace(company_logo, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE company_logo END) AS company_logo, (CASE WHEN regexp_replace(website, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE website END) AS website, (CASE WHEN regexp_replace(nse_profile, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE nse_profile END) AS nse_profile, (CASE WHEN regexp_replace(bse_profile, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE bse_profile END) AS bse_profile, (CASE WHEN regexp_replace(chart_link, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE chart_link END) AS chart_link, (CASE WHEN regexp_replace(about_company, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE about_company END) AS about_company,
    (sign((CASE WHEN regexp_full_match((CASE WHEN regexp_replace(face_value, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(face_value, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(face_value, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(face_value, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END)) * floor(abs((CASE WHEN regexp_full_match((CASE WHEN regexp_replace(face_value, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(face_value, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(face_value, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(face_value, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END)) * 100.0 + 0.5 + 1e-7) / 100.0) AS face_value, (sign((CASE WHEN regexp_full_match((CASE WHEN regexp_replace(book_value, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(book_value, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(book_value, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(book_value, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END)) * floor(abs((CASE WHEN regexp_full_match((CASE WHEN regexp_replace(book_value, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(book_value, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(book_value, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(book_value, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END)) * 100.0 + 0.5 + 1e-7) / 100.0) AS book_value, (sign((CASE WHEN regexp_full_match((CASE WHEN regexp_replace(roce_percentage, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roce_percentage, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(roce_percentage, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roce_percentage, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END)) * floor(abs((CASE WHEN regexp_full_match((CASE WHEN regexp_replace(roce_percentage, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roce_percentage, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(roce_percentage, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roce_percentage, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END)) * 100.0 + 0.5 + 1e-7) / 100.0) AS roce_percentage, (sign((CASE WHEN regexp_full_match((CASE WHEN regexp_replace(roe_percentage, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe_percentage, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(roe_percentage, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe_percentage, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END)) * floor(abs((CASE WHEN regexp_full_match((CASE WHEN regexp_replace(roe_percentage, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe_percentage, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(roe_percentage, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe_percentage, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END)) * 100.0 + 0.5 + 1e-7) / 100.0) AS roe_percentage,
    source_file, source_row
  FROM companies
), last AS (
  SELECT * FROM c WHERE symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY source_file DESC, source_row DESC) = 1
), m AS (
  SELECT upper((CASE WHEN regexp_replace(symbol, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(symbol, '^\s+|\s+$', '', 'g') END)) AS symbol, min((CASE WHEN regexp_replace(sector, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(sector, '^\s+|\s+$', '', 'g') END)) AS sector
  FROM sector_map WHERE upper((CASE WHEN regexp_replace(symbol, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(symbol, '^\s+|\s+$', '', 'g') END)) IS NOT NULL GROUP BY 1
)
SELECT last.symbol, company_name, coalesce(m.sector, 'Other') AS sector, company_logo, website, nse_profile,
  bse_profile, chart_link, about_company, face_value, book_value, roce_percentage, roe_percentage
FROM last LEFT JOIN m ON last.symbol = m.symbol), pr AS (SELECT upper(trim(regexp_replace(ticker, '\.NS$', ''))) AS symbol, price_date,
  (sign(arg_max(close, (landed_at, source_file, source_row))) * floor(abs(arg_max(close, (landed_at, source_file, source_row))) * 10000.0 + 0.5 + 1e-7) / 10000.0) AS close_price
FROM price_quotes
WHERE close IS NOT NULL AND NOT isnan(close)
GROUP BY 1, 2), pg AS (
  SELECT symbol, period, compounded_sales_growth_pct, compounded_profit_growth_pct, stock_price_cagr_pct, roe_pct FROM (
    SELECT upper((CASE WHEN regexp_replace(company_id, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(company_id, '^\s+|\s+$', '', 'g') END)) AS symbol,
      coalesce((CASE WHEN (CASE WHEN regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') END) IS NULL THEN NULL WHEN regexp_extract((CASE WHEN regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) <> '' THEN regexp_extract((CASE WHEN regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) || 'Y' WHEN contains(upper((CASE WHEN regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') END)), 'TTM') THEN 'TTM' END), (CASE WHEN (CASE WHEN regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') END) IS NULL THEN NULL WHEN regexp_extract((CASE WHEN regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) <> '' THEN regexp_extract((CASE WHEN regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) || 'Y' WHEN contains(upper((CASE WHEN regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') END)), 'TTM') THEN 'TTM' END), (CASE WHEN (CASE WHEN regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') END) IS NULL THEN NULL WHEN regexp_extract((CASE WHEN regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) <> '' THEN regexp_extract((CASE WHEN regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) || 'Y' WHEN contains(upper((CASE WHEN regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') END)), 'TTM') THEN 'TTM' END), (CASE WHEN (CASE WHEN regexp_replace(roe, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe, '^\s+|\s+$', '', 'g') END) IS NULL THEN NULL WHEN regexp_extract((CASE WHEN regexp_replace(roe, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) <> '' THEN regexp_extract((CASE WHEN regexp_replace(roe, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe, '^\s+|\s+$', '', 'g') END), '(?i)([0-9]+)\s*years?', 1) || 'Y' WHEN contains(upper((CASE WHEN regexp_replace(roe, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe, '^\s+|\s+$', '', 'g') END)), 'TTM') THEN 'TTM' END)) AS period,
      (CASE WHEN regexp_extract((CASE WHEN regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) <> '' THEN CAST(regexp_extract((CASE WHEN regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_sales_growth, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) AS DOUBLE) END) AS compounded_sales_growth_pct, (CASE WHEN regexp_extract((CASE WHEN regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) <> '' THEN CAST(regexp_extract((CASE WHEN regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(compounded_profit_growth, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) AS DOUBLE) END) AS compounded_profit_growth_pct, (CASE WHEN regexp_extract((CASE WHEN regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) <> '' THEN CAST(regexp_extract((CASE WHEN regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(stock_price_cagr, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) AS DOUBLE) END) AS stock_price_cagr_pct, (CASE WHEN regexp_extract((CASE WHEN regexp_replace(roe, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) <> '' THEN CAST(regexp_extract((CASE WHEN regexp_replace(roe, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(roe, '^\s+|\s+$', '', 'g') END), '(-?[0-9]+(\.[0-9]+)?)\s*%', 1) AS DOUBLE) END) AS roe_pct,
      source_file, source_row
    FROM analysis)
  WHERE symbol IS NOT NULL AND period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, period ORDER BY source_file DESC, source_row DESC) = 1
), h AS (
  SELECT symbol, fiscal_year, sales, net_profit,
    row_number() OVER (PARTITION BY symbol ORDER BY fiscal_year, sort_order, year_label) AS rn,
    count(*) OVER (PARTITION BY symbol) AS n
  FROM pl WHERE fiscal_year IS NOT NULL
), pc AS (
  SELECT symbol, period, CASE WHEN s0 IS NOT NULL AND s1 IS NOT NULL AND s0 > 0 AND k > 0 AND NOT (s1 < 0 AND k <> 1) THEN (sign((power(s1 / s0, 1.0 / k) - 1) * 100) * floor(abs((power(s1 / s0, 1.0 / k) - 1) * 100) * 100.0 + 0.5 + 1e-7) / 100.0) END AS sales_cagr_pct,
    CASE WHEN p0 > 0 AND p1 > 0 THEN CASE WHEN p0 IS NOT NULL AND p1 IS NOT NULL AND p0 > 0 AND k > 0 AND NOT (p1 < 0 AND k <> 1) THEN (sign((power(p1 / p0, 1.0 / k) - 1) * 100) * floor(abs((power(p1 / p0, 1.0 / k) - 1) * 100) * 100.0 + 0.5 + 1e-7) / 100.0) END END AS profit_cagr_pct
  FROM (SELECT h.symbol, p.period, least(p.years, h.n - 1) AS k,
      max(CASE WHEN rn = n - least(p.years, n - 1) THEN sales END) AS s0, max(CASE WHEN rn = n THEN sales END) AS s1,
      max(CASE WHEN rn = n - least(p.years, n - 1) THEN net_profit END) AS p0, max(CASE WHEN rn = n THEN net_profit END) AS p1
    FROM h, (VALUES ('10Y', 10), ('5Y', 5), ('3Y', 3)) p(period, years) WHERE h.n >= 2 GROUP BY 1, 2, 3)
), tg AS (
  SELECT l.symbol, 'TTM' AS period,
    CASE WHEN ls <> 0 THEN CASE WHEN ls IS NOT NULL AND ts IS NOT NULL AND ls > 0 AND 1 > 0 AND NOT (ts < 0 AND 1 <> 1) THEN (sign((power(ts / ls, 1.0 / 1) - 1) * 100) * floor(abs((power(ts / ls, 1.0 / 1) - 1) * 100) * 100.0 + 0.5 + 1e-7) / 100.0) END END AS sales_cagr_pct,
    CASE WHEN lp > 0 AND tp > 0 THEN CASE WHEN lp IS NOT NULL AND tp IS NOT NULL AND lp > 0 AND 1 > 0 AND NOT (tp < 0 AND 1 <> 1) THEN (sign((power(tp / lp, 1.0 / 1) - 1) * 100) * floor(abs((power(tp / lp, 1.0 / 1) - 1) * 100) * 100.0 + 0.5 + 1e-7) / 100.0) END END AS profit_cagr_pct
  FROM (SELECT symbol, sales AS ls, net_profit AS lp FROM h WHERE rn = n) l
  JOIN (SELECT symbol, sales AS ts, net_profit AS tp FROM pl WHERE fiscal_year IS NULL) t USING (symbol)
), pp AS (
  SELECT symbol, net_profit AS p,
    row_number() OVER (PARTITION BY symbol ORDER BY fiscal_year, sort_order, year_label) AS i,
    sum(net_profit) OVER (PARTITION BY symbol ORDER BY fiscal_year, sort_order, year_label ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM pl WHERE fiscal_year IS NOT NULL AND net_profit IS NOT NULL
), pm AS (SELECT symbol, count(*) AS m FROM pp GROUP BY symbol),
rk AS (
  SELECT h2.symbol, p.period, CASE WHEN p.period = 'TTM' THEN 1 ELSE least(p.years, h2.n - 1) END AS k
  FROM (SELECT symbol, count(fiscal_year) AS n FROM pl GROUP BY symbol) h2, (VALUES ('10Y', 10), ('5Y', 5), ('3Y', 3), ('TTM', 1)) p(period, years)
  WHERE CASE WHEN p.period = 'TTM' THEN h2.symbol IN (SELECT symbol FROM pl WHERE fiscal_year IS NULL) ELSE h2.n >= 2 END
), rp AS (
  SELECT rk.symbol, rk.period,
    CASE WHEN coalesce(pm.m, 0) >= rk.k + 1 AND avg(pp.c) FILTER (WHERE pp.i > pm.m - rk.k) > 0
         THEN (sign(100 * avg(pp.p) FILTER (WHERE pp.i > pm.m - rk.k) / avg(pp.c) FILTER (WHERE pp.i > pm.m - rk.k)) * floor(abs(100 * avg(pp.p) FILTER (WHERE pp.i > pm.m - rk.k) / avg(pp.c) FILTER (WHERE pp.i > pm.m - rk.k)) * 100.0 + 0.5 + 1e-7) / 100.0)
         ELSE any_value(co.roe_percentage) END AS roe_pct
  FROM rk LEFT JOIN pm USING (symbol) LEFT JOIN pp ON pp.symbol = rk.symbol LEFT JOIN co ON co.symbol = rk.symbol
  GROUP BY rk.symbol, rk.period, rk.k, pm.m
), sc AS (
  SELECT symbol, period,
    CASE WHEN s.d IS NOT NULL AND date_diff('day', s.d, l.last_date) / 365.25 >= 0.5 AND s.c > 0 AND l.last_close >= 0
         THEN (sign((power(l.last_close / s.c, 1.0 / (date_diff('day', s.d, l.last_date) / 365.25)) - 1) * 100) * floor(abs((power(l.last_close / s.c, 1.0 / (date_diff('day', s.d, l.last_date) / 365.25)) - 1) * 100) * 100.0 + 0.5 + 1e-7) / 100.0) END AS stock_cagr_pct
  FROM (SELECT symbol, max(price_date) AS last_date, arg_max(close_price, price_date) AS last_close, count(*) AS n
        FROM pr GROUP BY symbol) l,
       (VALUES ('10Y', 10), ('5Y', 5), ('3Y', 3)) p(period, years),
       LATERAL (SELECT max(price_date) AS d, arg_max(close_price, price_date) AS c FROM pr
                WHERE pr.symbol = l.symbol AND pr.price_date <= l.last_date - to_years(p.years) + INTERVAL 45 DAY) s
  WHERE l.n >= 2
), comp AS (
  SELECT x.symbol, x.period, x.sales_cagr_pct AS compounded_sales_growth_pct, x.profit_cagr_pct AS compounded_profit_growth_pct,
    sc.stock_cagr_pct AS stock_price_cagr_pct, rp.roe_pct
  FROM (SELECT * FROM pc UNION ALL SELECT * FROM tg) x
  LEFT JOIN rp USING (symbol, period) LEFT JOIN sc USING (symbol, period)
  WHERE x.symbol IN (SELECT symbol FROM co)
), ga AS (
  SELECT * FROM pg WHERE symbol IN (SELECT symbol FROM co)
    AND (symbol, period) NOT IN (SELECT (symbol, period) FROM comp)
  UNION ALL SELECT * FROM comp
)
SELECT * FROM ga)
SELECT symbol, period, CAST(row_number() OVER (PARTITION BY symbol ORDER BY period) AS INTEGER) AS pos,
  compounded_sales_growth_pct, compounded_profit_growth_pct, stock_price_cagr_pct, roe_pct
FROM ga0
