-- Sector dimension of a first build: distinct sector names numbered in binary order.
WITH co AS (WITH c AS (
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
FROM last LEFT JOIN m ON last.symbol = m.symbol)
SELECT CAST(row_number() OVER (ORDER BY CAST(sector_name AS BLOB)) AS INTEGER) AS sector_id, sector_name
FROM (SELECT DISTINCT sector AS sector_name FROM co)
