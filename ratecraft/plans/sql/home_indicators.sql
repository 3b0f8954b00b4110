-- Per member key, rows whose home_ownership matches each code.
WITH foundation AS (
  SELECT * FROM loans_a
  UNION ALL
  SELECT * FROM loans_b
)
SELECT member_id,
  count(*) FILTER (WHERE home_ownership = 'MORTGAGE') AS home_mortgage,
  count(*) FILTER (WHERE home_ownership = 'RENT') AS home_rent,
  count(*) FILTER (WHERE home_ownership = 'OWN') AS home_own
FROM foundation GROUP BY member_id
