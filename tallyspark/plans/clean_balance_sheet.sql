-- balancesheet cleaned: one row per (symbol, period label), last in load order, with derived ratios.
WITH src AS (
  SELECT upper((CASE WHEN regexp_replace(company_id, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(company_id, '^\s+|\s+$', '', 'g') END)) AS symbol, (CASE WHEN regexp_replace(year, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(year, '^\s+|\s+$', '', 'g') END) AS y,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(equity_capital, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(equity_capital, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(equity_capital, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(equity_capital, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS equity_capital,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(reserves, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(reserves, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(reserves, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(reserves, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS reserves,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(borrowings, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(borrowings, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(borrowings, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(borrowings, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS borrowings,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(other_liabilities, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(other_liabilities, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(other_liabilities, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(other_liabilities, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS other_liabilities,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(total_liabilities, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(total_liabilities, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(total_liabilities, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(total_liabilities, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS total_liabilities,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(fixed_assets, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(fixed_assets, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(fixed_assets, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(fixed_assets, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS fixed_assets,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(cwip, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(cwip, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(cwip, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(cwip, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS cwip,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(investments, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(investments, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(investments, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(investments, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS investments,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(other_asset, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(other_asset, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(other_asset, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(other_asset, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS other_asset,
    (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(total_assets, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(total_assets, '^\s+|\s+$', '', 'g') END), '-?[0-9]+(\.[0-9]+)?') THEN CAST((CASE WHEN regexp_replace(total_assets, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(total_assets, '^\s+|\s+$', '', 'g') END) AS DOUBLE) END) AS total_assets,
    source_file, source_row
  FROM balancesheet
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
SELECT symbol, year_label, fiscal_year, sort_order, equity_capital, reserves, borrowings, other_liabilities, total_liabilities, fixed_assets, cwip, investments, other_asset, total_assets, debt_to_equity, equity_ratio
FROM (SELECT *, CASE WHEN (coalesce(equity_capital, 0) + coalesce(reserves, 0)) > 0 THEN (sign(borrowings / (coalesce(equity_capital, 0) + coalesce(reserves, 0))) * floor(abs(borrowings / (coalesce(equity_capital, 0) + coalesce(reserves, 0))) * 10000.0 + 0.5 + 1e-7) / 10000.0) END AS debt_to_equity, CASE WHEN total_assets > 0 THEN (sign((coalesce(equity_capital, 0) + coalesce(reserves, 0)) / total_assets) * floor(abs((coalesce(equity_capital, 0) + coalesce(reserves, 0)) / total_assets) * 10000.0 + 0.5 + 1e-7) / 10000.0) END AS equity_ratio FROM kept) t
