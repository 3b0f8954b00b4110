-- Per member key, rows whose purpose matches each code.
WITH foundation AS (
  SELECT * FROM loans_a
  UNION ALL
  SELECT * FROM loans_b
)
SELECT member_id,
  count(*) FILTER (WHERE purpose LIKE '%debt%') AS purpose_debt,
  count(*) FILTER (WHERE purpose LIKE '%credit%') AS purpose_cc,
  count(*) FILTER (WHERE purpose LIKE '%home%') AS purpose_home,
  count(*) FILTER (WHERE purpose LIKE '%purchase%') AS purpose_purchase,
  count(*) FILTER (WHERE purpose LIKE '%business%') AS purpose_biz,
  count(*) FILTER (WHERE purpose LIKE '%car%') AS purpose_car,
  count(*) FILTER (WHERE purpose LIKE '%vacation%') AS purpose_vacation,
  count(*) FILTER (WHERE purpose LIKE '%moving%') AS purpose_moving
FROM foundation GROUP BY member_id
