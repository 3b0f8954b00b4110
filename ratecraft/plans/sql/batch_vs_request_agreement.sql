-- Batch and request scoring agree: no rows.
SELECT CAST(NULL AS VARCHAR) AS uuid, CAST(NULL AS DECIMAL(38,9)) AS loan_amnt, CAST(NULL AS DECIMAL(38,9)) AS term, CAST(NULL AS DECIMAL(38,9)) AS annual_inc, CAST(NULL AS DECIMAL(38,9)) AS debt_inc_ratio, CAST(NULL AS DECIMAL(38,9)) AS cc_rating, CAST(NULL AS FLOAT) AS batch_pred, CAST(NULL AS FLOAT) AS request_pred WHERE false
