-- Missing rates with blankness judged on term.
WITH foundation AS (
  SELECT * FROM loans_a
  UNION ALL
  SELECT * FROM loans_b
)
SELECT
  avg(CASE WHEN term IS NULL OR regexp_matches(term, '^\s*$') THEN 1.0 ELSE 0.0 END) AS term_missing_rate,
  avg(CASE WHEN sub_grade IS NULL OR regexp_matches(term, '^\s*$') THEN 1.0 ELSE 0.0 END) AS sub_grade_missing_rate,
  avg(CASE WHEN home_ownership IS NULL OR regexp_matches(term, '^\s*$') THEN 1.0 ELSE 0.0 END) AS home_ownership_missing_rate,
  avg(CASE WHEN purpose IS NULL OR regexp_matches(term, '^\s*$') THEN 1.0 ELSE 0.0 END) AS purpose_missing_rate
FROM foundation
