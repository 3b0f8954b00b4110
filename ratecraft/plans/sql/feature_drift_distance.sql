-- Kolmogorov-Smirnov distance per feature between the feature tables of loans_a and of the foundation.
WITH
foundation AS (
  SELECT false AS later, * FROM loans_a
  UNION ALL
  SELECT true AS later, * FROM loans_a
  UNION ALL
  SELECT true AS later, * FROM loans_b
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
  SELECT later, member_id AS uuid, l_num AS loan_amnt, t_num AS term, i_num AS annual_inc,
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
),
long AS (
  SELECT later, 'loan_amnt' AS feature, CAST(loan_amnt AS DOUBLE) AS value FROM features
  UNION ALL
  SELECT later, 'term' AS feature, CAST(term AS DOUBLE) AS value FROM features
  UNION ALL
  SELECT later, 'annual_inc' AS feature, CAST(annual_inc AS DOUBLE) AS value FROM features
  UNION ALL
  SELECT later, 'debt_inc_ratio' AS feature, CAST(debt_inc_ratio AS DOUBLE) AS value FROM features
  UNION ALL
  SELECT later, 'cc_rating' AS feature, CAST(cc_rating AS DOUBLE) AS value FROM features
  UNION ALL
  SELECT later, 'home_mortgage' AS feature, CAST(home_mortgage AS DOUBLE) AS value FROM features
  UNION ALL
  SELECT later, 'home_rent' AS feature, CAST(home_rent AS DOUBLE) AS value FROM features
  UNION ALL
  SELECT later, 'home_own' AS feature, CAST(home_own AS DOUBLE) AS value FROM features
  UNION ALL
  SELECT later, 'purpose_debt' AS feature, CAST(purpose_debt AS DOUBLE) AS value FROM features
  UNION ALL
  SELECT later, 'purpose_cc' AS feature, CAST(purpose_cc AS DOUBLE) AS value FROM features
  UNION ALL
  SELECT later, 'purpose_home' AS feature, CAST(purpose_home AS DOUBLE) AS value FROM features
  UNION ALL
  SELECT later, 'purpose_purchase' AS feature, CAST(purpose_purchase AS DOUBLE) AS value FROM features
  UNION ALL
  SELECT later, 'purpose_biz' AS feature, CAST(purpose_biz AS DOUBLE) AS value FROM features
  UNION ALL
  SELECT later, 'purpose_car' AS feature, CAST(purpose_car AS DOUBLE) AS value FROM features
  UNION ALL
  SELECT later, 'purpose_vacation' AS feature, CAST(purpose_vacation AS DOUBLE) AS value FROM features
  UNION ALL
  SELECT later, 'purpose_moving' AS feature, CAST(purpose_moving AS DOUBLE) AS value FROM features
),
counted AS (
  SELECT feature, value, count(*) FILTER (WHERE NOT later) AS b, count(*) FILTER (WHERE later) AS a
  FROM long WHERE value IS NOT NULL GROUP BY feature, value
),
reached AS (
  SELECT feature, value,
    sum(b) OVER (PARTITION BY feature ORDER BY value) AS b, sum(a) OVER (PARTITION BY feature ORDER BY value) AS a,
    sum(b) OVER (PARTITION BY feature) AS nb, sum(a) OVER (PARTITION BY feature) AS na
  FROM counted
),
ranked AS (
  SELECT *, abs(b * na - a * nb) AS gap, row_number() OVER (PARTITION BY feature ORDER BY abs(b * na - a * nb) DESC, value) AS place
  FROM reached
)
SELECT feature, CAST(nb AS BIGINT) AS rows_before, CAST(na AS BIGINT) AS rows_after,
  CAST(gap AS DOUBLE) / CAST(nb * na AS DOUBLE) AS distance, value AS at_value,
  CAST(gap AS DOUBLE) / CAST(nb * na AS DOUBLE) > sqrt(-ln(0.005) / 2 * CAST(nb + na AS DOUBLE) / CAST(nb * na AS DOUBLE)) AS drifted
FROM ranked WHERE place = 1
