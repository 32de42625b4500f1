-- Period dimension of the three statement sheets, numbered by (sort_order, label).
WITH ys AS (
  SELECT DISTINCT y FROM (
    SELECT (CASE WHEN regexp_replace(year, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(year, '^\s+|\s+$', '', 'g') END) AS y FROM profitandloss UNION ALL SELECT (CASE WHEN regexp_replace(year, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(year, '^\s+|\s+$', '', 'g') END) FROM balancesheet
    UNION ALL SELECT (CASE WHEN regexp_replace(year, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(year, '^\s+|\s+$', '', 'g') END) FROM cashflow) WHERE y IS NOT NULL
), src AS (SELECT y FROM ys),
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
d AS (SELECT year_label, any_value(fiscal_year) AS fiscal_year, any_value(sort_order) AS sort_order,
        bool_or(kind = 'ttm') AS is_ttm, bool_or(kind = 'half' OR sfx <> '') AS is_half_year FROM p3 GROUP BY year_label)
SELECT CAST(row_number() OVER (ORDER BY sort_order, year_label) AS INTEGER) AS year_id, year_label, fiscal_year, sort_order,
  is_ttm, is_half_year, CASE WHEN fiscal_year IS NOT NULL THEN make_date(fiscal_year, 3, 31) END AS year_date
FROM d
