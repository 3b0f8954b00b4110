-- Rows, rated rows and exact mean, min and max actual rate per raw sub-grade.
WITH foundation AS (
  SELECT * FROM loans_a
  UNION ALL
  SELECT * FROM loans_b
)
SELECT sub_grade,
  count(*) AS rows,
  count(int_rate) AS rated,
  CASE WHEN count(int_rate) > 0 THEN
    CAST(CAST(sign(sum(CAST(replace(CAST(int_rate AS VARCHAR), '.', '') AS HUGEINT)))
              * ((2 * abs(sum(CAST(replace(CAST(int_rate AS VARCHAR), '.', '') AS HUGEINT))) + count(int_rate))
                 // (2 * count(int_rate))) AS DECIMAL(38,0))
         * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(38,9)) END AS mean_rate,
  min(int_rate) AS min_rate,
  max(int_rate) AS max_rate
FROM foundation
GROUP BY sub_grade
