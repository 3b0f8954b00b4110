-- Keys on two or more foundation rows.
WITH foundation AS (
  SELECT * FROM loans_a
  UNION ALL
  SELECT * FROM loans_b
),
per_row AS (SELECT member_id, loan_amnt, funded_amnt, funded_amnt_inv, term, int_rate, installment, grade, sub_grade, emp_title, emp_length, home_ownership, annual_inc, verification_status, issue_d, loan_status, pymnt_plan, url, "desc", purpose, title, zip_code, addr_state, dti, delinq_2yrs, earliest_cr_line, inq_last_6mths, mths_since_last_delinq, mths_since_last_record, open_acc, pub_rec, revol_bal, revol_util, total_acc, count(*) AS n FROM foundation GROUP BY ALL)
SELECT member_id, sum(n) AS rows, count(*) AS distinct_rows FROM per_row WHERE member_id IS NOT NULL GROUP BY member_id HAVING sum(n) >= 2
