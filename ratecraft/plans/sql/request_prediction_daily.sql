-- Daily prediction statistics per client over valid first copies.
WITH RECURSIVE req AS (
  SELECT row_number() OVER () AS rid, *,
    CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'not_object'
         WHEN json_type(body, '$."loan_amnt"') IS NULL OR json_type(body, '$."term"') IS NULL OR json_type(body, '$."annual_inc"') IS NULL OR json_type(body, '$."debt_inc_ratio"') IS NULL OR json_type(body, '$."cc_rating"') IS NULL OR json_type(body, '$."home_mortgage"') IS NULL OR json_type(body, '$."home_rent"') IS NULL OR json_type(body, '$."home_own"') IS NULL OR json_type(body, '$."purpose_debt"') IS NULL OR json_type(body, '$."purpose_cc"') IS NULL OR json_type(body, '$."purpose_home"') IS NULL OR json_type(body, '$."purpose_purchase"') IS NULL OR json_type(body, '$."purpose_biz"') IS NULL OR json_type(body, '$."purpose_car"') IS NULL OR json_type(body, '$."purpose_vacation"') IS NULL OR json_type(body, '$."purpose_moving"') IS NULL THEN 'missing_key'
         WHEN json_type(body, '$."loan_amnt"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(body, '$."term"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(body, '$."annual_inc"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(body, '$."debt_inc_ratio"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(body, '$."cc_rating"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(body, '$."home_mortgage"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(body, '$."home_rent"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(body, '$."home_own"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(body, '$."purpose_debt"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(body, '$."purpose_cc"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(body, '$."purpose_home"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(body, '$."purpose_purchase"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(body, '$."purpose_biz"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(body, '$."purpose_car"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(body, '$."purpose_vacation"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(body, '$."purpose_moving"') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN 'not_number' END AS error
  FROM score_requests
),
req_values AS (
  SELECT rid, request_id, client_id, sent_at, received_at, error,
    CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."loan_amnt"') AS DOUBLE) END AS loan_amnt, CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."term"') AS DOUBLE) END AS term, CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."annual_inc"') AS DOUBLE) END AS annual_inc, CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."debt_inc_ratio"') AS DOUBLE) END AS debt_inc_ratio, CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."cc_rating"') AS DOUBLE) END AS cc_rating, CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."home_mortgage"') AS DOUBLE) END AS home_mortgage, CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."home_rent"') AS DOUBLE) END AS home_rent, CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."home_own"') AS DOUBLE) END AS home_own, CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."purpose_debt"') AS DOUBLE) END AS purpose_debt, CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."purpose_cc"') AS DOUBLE) END AS purpose_cc, CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."purpose_home"') AS DOUBLE) END AS purpose_home, CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."purpose_purchase"') AS DOUBLE) END AS purpose_purchase, CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."purpose_biz"') AS DOUBLE) END AS purpose_biz, CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."purpose_car"') AS DOUBLE) END AS purpose_car, CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."purpose_vacation"') AS DOUBLE) END AS purpose_vacation, CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$."purpose_moving"') AS DOUBLE) END AS purpose_moving
  FROM req
),
scored_input AS (
  SELECT * FROM req_values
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
),
scored AS (
  SELECT r.rid, r.request_id, r.client_id, r.sent_at, r.received_at,
    CASE WHEN r.error IS NULL THEN p.pred_int_rate END AS pred_int_rate,
    CASE WHEN r.error IS NULL THEN CAST(p.pred_int_rate AS VARCHAR) END AS prediction_text, r.error
  FROM req_values r LEFT JOIN preds p USING (rid)
),
firsts AS (SELECT request_id, arg_min(rid, received_at) AS rid FROM req GROUP BY request_id)
SELECT s.client_id, CAST(s.sent_at AT TIME ZONE 'UTC' AS DATE) AS sent_date, count(*) AS requests, avg(CAST(s.pred_int_rate AS DOUBLE)) AS mean_pred, min(s.pred_int_rate) AS min_pred, max(s.pred_int_rate) AS max_pred
FROM scored s JOIN firsts f USING (rid) WHERE s.error IS NULL GROUP BY 1, 2
