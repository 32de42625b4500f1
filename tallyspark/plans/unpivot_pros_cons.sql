-- Manual insights: one row per non-empty pro or con of each pros-and-cons row.
SELECT symbol, is_pro, text, 'MANUAL' AS source FROM (
  SELECT upper((CASE WHEN regexp_replace(company_id, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(company_id, '^\s+|\s+$', '', 'g') END)) AS symbol, true AS is_pro, (CASE WHEN regexp_replace(pros, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(pros, '^\s+|\s+$', '', 'g') END) AS text FROM prosandcons
  UNION ALL
  SELECT upper((CASE WHEN regexp_replace(company_id, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(company_id, '^\s+|\s+$', '', 'g') END)) AS symbol, false AS is_pro, (CASE WHEN regexp_replace(cons, '^\s+|\s+$', '', 'g') IN ('NULL','Null','null','nan','') THEN NULL ELSE regexp_replace(cons, '^\s+|\s+$', '', 'g') END) AS text FROM prosandcons
) WHERE symbol IS NOT NULL AND text IS NOT NULL
