-- Dated summary row of the foundation's input snapshot.
WITH
foundation AS (
  SELECT * FROM loans_a
  UNION ALL
  SELECT * FROM loans_b
),
stripped AS (
  SELECT *,
    regexp_replace(loan_amnt, '^\s+|\s+$', '', 'g') AS l_txt,
    regexp_replace(annual_inc, '^\s+|\s+$', '', 'g') AS i_txt,
    regexp_replace(substr(term, 1, 2), '^\s+|\s+$', '', 'g') AS t_txt
  FROM foundation
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(l_txt, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(l_txt AS DECIMAL(38,9)) END AS l_num,
    CASE WHEN regexp_matches(t_txt, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(t_txt AS DECIMAL(38,9)) END AS t_num,
    CASE WHEN regexp_matches(i_txt, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(i_txt AS DECIMAL(38,9)) END AS i_num
  FROM stripped
),
-- values scaled by 10^9 as exact integers
scaled AS (
  SELECT *,
    CAST(replace(CAST(l_num AS VARCHAR), '.', '') AS HUGEINT) AS ls,
    CAST(replace(CAST(t_num AS VARCHAR), '.', '') AS HUGEINT) AS ts,
    CAST(replace(CAST(i_num AS VARCHAR), '.', '') AS HUGEINT) AS is_
  FROM parsed
),
-- a / b on scaled integers, rounded half away from zero to nine decimals
step_years AS (
  SELECT *, sign(ts) * ((2 * abs(ts) * 1000000000 + 12000000000) // 24000000000) AS ys FROM scaled
),
step_per_year AS (
  SELECT *, CASE WHEN ys <> 0 THEN sign(ls) * sign(ys) * ((2 * abs(ls) * 1000000000 + abs(ys)) // (2 * abs(ys))) END AS ms
  FROM step_years
),
step_ratio AS (
  SELECT *, CASE WHEN is_ + 1000000 <> 0 THEN sign(ms) * sign(is_ + 1000000)
              * ((2 * abs(ms) * 1000000000 + abs(is_ + 1000000)) // (2 * abs(is_ + 1000000))) END AS qs
  FROM step_per_year
),
derived AS (
  SELECT *,
    CAST(CAST(sign(qs) * ((abs(qs) + 5000000) // 10000000) * 10000000 AS DECIMAL(38,0))
         * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(38,9)) AS ratio,
    CAST(CASE WHEN substr(sub_grade, 1, 1) IN ('A', 'B', 'C', 'D', 'E', 'F') THEN
           CASE substr(sub_grade, 1, 1) WHEN 'A' THEN 700 WHEN 'B' THEN 600 WHEN 'C' THEN 500
                WHEN 'D' THEN 400 WHEN 'E' THEN 300 ELSE 200 END
           + 10 * CASE WHEN regexp_matches(substr(sub_grade, 2, 1), '^[0-9]$')
                       THEN CAST(substr(sub_grade, 2, 1) AS INTEGER) END
         ELSE 100 END AS DECIMAL(38,9)) AS rating
  FROM step_ratio
),
features AS (
  SELECT member_id AS uuid, l_num AS loan_amnt, t_num AS term, i_num AS annual_inc,
    ratio AS debt_inc_ratio, rating AS cc_rating,
    count(*) FILTER (WHERE home_ownership = 'MORTGAGE') AS home_mortgage,
    count(*) FILTER (WHERE home_ownership = 'RENT') AS home_rent,
    count(*) FILTER (WHERE home_ownership = 'OWN') AS home_own,
    count(*) FILTER (WHERE purpose = 'debt') AS purpose_debt,
    count(*) FILTER (WHERE purpose = 'credit') AS purpose_cc,
    count(*) FILTER (WHERE purpose = 'home') AS purpose_home,
    count(*) FILTER (WHERE purpose = 'purchase') AS purpose_purchase,
    count(*) FILTER (WHERE purpose = 'business') AS purpose_biz,
    count(*) FILTER (WHERE purpose = 'car') AS purpose_car,
    count(*) FILTER (WHERE purpose = 'vacation') AS purpose_vacation,
    count(*) FILTER (WHERE purpose = 'moving') AS purpose_moving
  FROM derived
  GROUP BY ALL
)
SELECT DATE '2024-01-01' AS "RUNNING_DATE",
  avg(CASE WHEN term IS NULL OR regexp_matches(term, '^\s*$') THEN 1.0 ELSE 0.0 END) AS term_missing_rate,
  CASE WHEN count(i_num) > 0 THEN CAST(CAST(sign(sum(CAST(replace(CAST(i_num AS VARCHAR), '.', '') AS HUGEINT))) * ((2 * abs(sum(CAST(replace(CAST(i_num AS VARCHAR), '.', '') AS HUGEINT))) + count(i_num)) // (2 * count(i_num))) AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(38,9)) END AS annual_inc_average,
  CASE WHEN count(l_num) > 0 THEN CAST(CAST(sign(sum(CAST(replace(CAST(l_num AS VARCHAR), '.', '') AS HUGEINT))) * ((2 * abs(sum(CAST(replace(CAST(l_num AS VARCHAR), '.', '') AS HUGEINT))) + count(l_num)) // (2 * count(l_num))) AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(38,9)) END AS loan_amnt_average,
  avg(CASE WHEN sub_grade IS NULL OR regexp_matches(term, '^\s*$') THEN 1.0 ELSE 0.0 END) AS sub_grade_missing_rate,
  avg(CASE WHEN home_ownership IS NULL OR regexp_matches(term, '^\s*$') THEN 1.0 ELSE 0.0 END) AS home_ownership_missing_rate,
  avg(CASE WHEN purpose IS NULL OR regexp_matches(term, '^\s*$') THEN 1.0 ELSE 0.0 END) AS purpose_missing_rate
FROM parsed
