-- Request bodies as feature doubles with the first failing check.
WITH req AS (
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
)
SELECT request_id, received_at, loan_amnt, term, annual_inc, debt_inc_ratio, cc_rating, home_mortgage, home_rent, home_own, purpose_debt, purpose_cc, purpose_home, purpose_purchase, purpose_biz, purpose_car, purpose_vacation, purpose_moving, error FROM req_values
