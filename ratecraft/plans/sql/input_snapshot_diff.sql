-- Keys added, removed or changed from loans_a's snapshot to the foundation's.
WITH foundation AS (
  SELECT * FROM loans_a
  UNION ALL
  SELECT * FROM loans_b
),
bef AS (SELECT member_id, term, annual_inc, loan_amnt, sub_grade, home_ownership, purpose, count(*) AS nb FROM loans_a WHERE member_id IS NOT NULL GROUP BY ALL),
aft AS (SELECT member_id, term, annual_inc, loan_amnt, sub_grade, home_ownership, purpose, count(*) AS na FROM foundation WHERE member_id IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(b.member_id, a.member_id) AS member_id, coalesce(nb, 0) AS nb, coalesce(na, 0) AS na FROM bef b FULL OUTER JOIN aft a ON b.member_id IS NOT DISTINCT FROM a.member_id AND b.term IS NOT DISTINCT FROM a.term AND b.annual_inc IS NOT DISTINCT FROM a.annual_inc AND b.loan_amnt IS NOT DISTINCT FROM a.loan_amnt AND b.sub_grade IS NOT DISTINCT FROM a.sub_grade AND b.home_ownership IS NOT DISTINCT FROM a.home_ownership AND b.purpose IS NOT DISTINCT FROM a.purpose),
k AS (SELECT member_id, sum(nb) AS rows_before, sum(na) AS rows_after, max(CASE WHEN nb <> na THEN 1 ELSE 0 END) AS d FROM j GROUP BY member_id)
SELECT member_id, CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END AS status, rows_before, rows_after FROM k WHERE rows_before = 0 OR rows_after = 0 OR d = 1
