-- Per member key, rows whose purpose matches each code.
WITH foundation AS (
  SELECT * FROM loans_a
  UNION ALL
  SELECT * FROM loans_b
)
SELECT member_id,
  count(*) FILTER (WHERE purpose = 'debt') AS purpose_debt,
  count(*) FILTER (WHERE purpose = 'credit') AS purpose_cc,
  count(*) FILTER (WHERE purpose = 'home') AS purpose_home,
  count(*) FILTER (WHERE purpose = 'purchase') AS purpose_purchase,
  count(*) FILTER (WHERE purpose = 'business') AS purpose_biz,
  count(*) FILTER (WHERE purpose = 'car') AS purpose_car,
  count(*) FILTER (WHERE purpose = 'vacation') AS purpose_vacation,
  count(*) FILTER (WHERE purpose = 'moving') AS purpose_moving
FROM foundation GROUP BY member_id
