-- Feature table plus the tree walk's prediction (0.5 plus one leaf per tree).
WITH RECURSIVE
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
),
scored_input AS (
  SELECT row_number() OVER () AS rid, * FROM features
),
fvals AS (
  UNPIVOT (SELECT rid, CAST(loan_amnt AS DOUBLE) AS loan_amnt, CAST(term AS DOUBLE) AS term, CAST(annual_inc AS DOUBLE) AS annual_inc, CAST(debt_inc_ratio AS DOUBLE) AS debt_inc_ratio, CAST(cc_rating AS DOUBLE) AS cc_rating, CAST(home_mortgage AS DOUBLE) AS home_mortgage, CAST(home_rent AS DOUBLE) AS home_rent, CAST(home_own AS DOUBLE) AS home_own, CAST(purpose_debt AS DOUBLE) AS purpose_debt, CAST(purpose_cc AS DOUBLE) AS purpose_cc, CAST(purpose_home AS DOUBLE) AS purpose_home, CAST(purpose_purchase AS DOUBLE) AS purpose_purchase, CAST(purpose_biz AS DOUBLE) AS purpose_biz, CAST(purpose_car AS DOUBLE) AS purpose_car, CAST(purpose_vacation AS DOUBLE) AS purpose_vacation, CAST(purpose_moving AS DOUBLE) AS purpose_moving FROM scored_input)
  ON loan_amnt, term, annual_inc, debt_inc_ratio, cc_rating, home_mortgage, home_rent, home_own, purpose_debt, purpose_cc, purpose_home, purpose_purchase, purpose_biz, purpose_car, purpose_vacation, purpose_moving INTO NAME feature VALUE v
),
trees AS (SELECT DISTINCT tree_id FROM model_nodes),
walk AS (
  SELECT s.rid, t.tree_id, 0 AS node_id, 0 AS steps FROM scored_input s, trees t
  UNION ALL
  SELECT w.rid, w.tree_id,
    CASE WHEN f.v IS NULL OR isnan(f.v) THEN n.missing_id
         WHEN CAST(f.v AS FLOAT) < n.threshold THEN n.yes_id ELSE n.no_id END,
    w.steps + 1
  FROM walk w
  JOIN model_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
    AND n.leaf IS NULL AND (n.yes_id IS NOT NULL OR n.no_id IS NOT NULL)
  LEFT JOIN fvals f ON f.rid = w.rid AND f.feature = n.feature
  WHERE w.steps < 1000
),
leaves AS (
  SELECT w.rid, w.tree_id, w.node_id, n.leaf
  FROM walk w JOIN model_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
    AND (n.leaf IS NOT NULL OR (n.yes_id IS NULL AND n.no_id IS NULL))
),
preds AS (
  -- a walk that ends nowhere, or at a leaf without value, makes the prediction NULL
  SELECT rid, CASE WHEN count(leaf) = (SELECT count(*) FROM trees)
                   THEN CAST(0.5 + sum(CAST(leaf AS DOUBLE)) AS FLOAT) END AS pred_int_rate
  FROM leaves GROUP BY rid
)
SELECT s.* EXCLUDE (rid), p.pred_int_rate FROM scored_input s LEFT JOIN preds p USING (rid)
