-- Net profit beside operating cash flow per company and fiscal year, last row of each year.
WITH pl AS (WITH src AS (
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
FROM (SELECT *, CASE WHEN sales > 0 THEN (sign(100 * net_profit / sales) * floor(abs(100 * net_profit / sales) * 100.0 + 0.5 + 1e-7) / 100.0) END AS net_profit_margin_pct, CASE WHEN sales > 0 THEN (sign(100 * expenses / sales) * floor(abs(100 * expenses / sales) * 100.0 + 0.5 + 1e-7) / 100.0) END AS expense_ratio_pct, CASE WHEN interest > 0 THEN (sign(operating_profit / interest) * floor(abs(operating_profit / interest) * 100.0 + 0.5 + 1e-7) / 100.0) END AS interest_coverage FROM kept) t), cf AS (WITH src AS (
  SELECT upper((CASE WHEN regexp_replace(company_id, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(company_id, '^\s+|\s+$', '', 'g') END)) AS symbol, (CASE WHEN regexp_replace(year, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(year, '^\s+|\s+$', '', 'g') END) AS y,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(operating_activity, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(operating_activity, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(operating_activity, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(operating_activity, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS operating_activity,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(investing_activity, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(investing_activity, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(investing_activity, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(investing_activity, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS investing_activity,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(financing_activity, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(financing_activity, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(financing_activity, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(financing_activity, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS financing_activity,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(net_cash_flow, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(net_cash_flow, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(net_cash_flow, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(net_cash_flow, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS net_cash_flow,
    source_file, source_row
  FROM cashflow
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
SELECT symbol, year_label, fiscal_year, sort_order, operating_activity, investing_activity, financing_activity, net_cash_flow, free_cash_flow
FROM (SELECT *, coalesce(operating_activity, 0) + coalesce(investing_activity, 0) AS free_cash_flow FROM kept) t), co AS (WITH c AS (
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
FROM last LEFT JOIN m ON last.symbol = m.symbol),
p AS (SELECT symbol, fiscal_year, net_profit FROM pl WHERE fiscal_year IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY symbol, fiscal_year ORDER BY sort_order DESC, year_label DESC) = 1),
c AS (SELECT symbol, fiscal_year, operating_activity FROM cf WHERE fiscal_year IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY symbol, fiscal_year ORDER BY sort_order DESC, year_label DESC) = 1)
SELECT p.symbol, p.fiscal_year, net_profit, operating_activity,
  CASE WHEN net_profit IS NULL OR operating_activity IS NULL THEN NULL WHEN net_profit = 0 THEN 0.0
       ELSE operating_activity / net_profit END AS ocf_to_profit
FROM p JOIN c USING (symbol, fiscal_year) WHERE p.symbol IN (SELECT symbol FROM co)
