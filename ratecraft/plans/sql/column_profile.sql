-- Nulls, blanks and distinct values per column.
WITH foundation AS (
  SELECT * FROM loans_a
  UNION ALL
  SELECT * FROM loans_b
)
SELECT 'member_id' AS column_name, 1 AS position, count(*) AS rows, count(*) FILTER (WHERE member_id IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(member_id, '^\s*$')) AS blanks, count(DISTINCT member_id) AS distinct_values FROM foundation
UNION ALL SELECT 'loan_amnt' AS column_name, 2 AS position, count(*) AS rows, count(*) FILTER (WHERE loan_amnt IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(loan_amnt, '^\s*$')) AS blanks, count(DISTINCT loan_amnt) AS distinct_values FROM foundation
UNION ALL SELECT 'funded_amnt' AS column_name, 3 AS position, count(*) AS rows, count(*) FILTER (WHERE funded_amnt IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(funded_amnt, '^\s*$')) AS blanks, count(DISTINCT funded_amnt) AS distinct_values FROM foundation
UNION ALL SELECT 'funded_amnt_inv' AS column_name, 4 AS position, count(*) AS rows, count(*) FILTER (WHERE funded_amnt_inv IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(funded_amnt_inv, '^\s*$')) AS blanks, count(DISTINCT funded_amnt_inv) AS distinct_values FROM foundation
UNION ALL SELECT 'term' AS column_name, 5 AS position, count(*) AS rows, count(*) FILTER (WHERE term IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(term, '^\s*$')) AS blanks, count(DISTINCT term) AS distinct_values FROM foundation
UNION ALL SELECT 'int_rate' AS column_name, 6 AS position, count(*) AS rows, count(*) FILTER (WHERE int_rate IS NULL) AS nulls, 0 AS blanks, count(DISTINCT int_rate) AS distinct_values FROM foundation
UNION ALL SELECT 'installment' AS column_name, 7 AS position, count(*) AS rows, count(*) FILTER (WHERE installment IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(installment, '^\s*$')) AS blanks, count(DISTINCT installment) AS distinct_values FROM foundation
UNION ALL SELECT 'grade' AS column_name, 8 AS position, count(*) AS rows, count(*) FILTER (WHERE grade IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(grade, '^\s*$')) AS blanks, count(DISTINCT grade) AS distinct_values FROM foundation
UNION ALL SELECT 'sub_grade' AS column_name, 9 AS position, count(*) AS rows, count(*) FILTER (WHERE sub_grade IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(sub_grade, '^\s*$')) AS blanks, count(DISTINCT sub_grade) AS distinct_values FROM foundation
UNION ALL SELECT 'emp_title' AS column_name, 10 AS position, count(*) AS rows, count(*) FILTER (WHERE emp_title IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(emp_title, '^\s*$')) AS blanks, count(DISTINCT emp_title) AS distinct_values FROM foundation
UNION ALL SELECT 'emp_length' AS column_name, 11 AS position, count(*) AS rows, count(*) FILTER (WHERE emp_length IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(emp_length, '^\s*$')) AS blanks, count(DISTINCT emp_length) AS distinct_values FROM foundation
UNION ALL SELECT 'home_ownership' AS column_name, 12 AS position, count(*) AS rows, count(*) FILTER (WHERE home_ownership IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(home_ownership, '^\s*$')) AS blanks, count(DISTINCT home_ownership) AS distinct_values FROM foundation
UNION ALL SELECT 'annual_inc' AS column_name, 13 AS position, count(*) AS rows, count(*) FILTER (WHERE annual_inc IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(annual_inc, '^\s*$')) AS blanks, count(DISTINCT annual_inc) AS distinct_values FROM foundation
UNION ALL SELECT 'verification_status' AS column_name, 14 AS position, count(*) AS rows, count(*) FILTER (WHERE verification_status IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(verification_status, '^\s*$')) AS blanks, count(DISTINCT verification_status) AS distinct_values FROM foundation
UNION ALL SELECT 'issue_d' AS column_name, 15 AS position, count(*) AS rows, count(*) FILTER (WHERE issue_d IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(issue_d, '^\s*$')) AS blanks, count(DISTINCT issue_d) AS distinct_values FROM foundation
UNION ALL SELECT 'loan_status' AS column_name, 16 AS position, count(*) AS rows, count(*) FILTER (WHERE loan_status IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(loan_status, '^\s*$')) AS blanks, count(DISTINCT loan_status) AS distinct_values FROM foundation
UNION ALL SELECT 'pymnt_plan' AS column_name, 17 AS position, count(*) AS rows, count(*) FILTER (WHERE pymnt_plan IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(pymnt_plan, '^\s*$')) AS blanks, count(DISTINCT pymnt_plan) AS distinct_values FROM foundation
UNION ALL SELECT 'url' AS column_name, 18 AS position, count(*) AS rows, count(*) FILTER (WHERE url IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(url, '^\s*$')) AS blanks, count(DISTINCT url) AS distinct_values FROM foundation
UNION ALL SELECT 'desc' AS column_name, 19 AS position, count(*) AS rows, count(*) FILTER (WHERE "desc" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches("desc", '^\s*$')) AS blanks, count(DISTINCT "desc") AS distinct_values FROM foundation
UNION ALL SELECT 'purpose' AS column_name, 20 AS position, count(*) AS rows, count(*) FILTER (WHERE purpose IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(purpose, '^\s*$')) AS blanks, count(DISTINCT purpose) AS distinct_values FROM foundation
UNION ALL SELECT 'title' AS column_name, 21 AS position, count(*) AS rows, count(*) FILTER (WHERE title IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(title, '^\s*$')) AS blanks, count(DISTINCT title) AS distinct_values FROM foundation
UNION ALL SELECT 'zip_code' AS column_name, 22 AS position, count(*) AS rows, count(*) FILTER (WHERE zip_code IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(zip_code, '^\s*$')) AS blanks, count(DISTINCT zip_code) AS distinct_values FROM foundation
UNION ALL SELECT 'addr_state' AS column_name, 23 AS position, count(*) AS rows, count(*) FILTER (WHERE addr_state IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(addr_state, '^\s*$')) AS blanks, count(DISTINCT addr_state) AS distinct_values FROM foundation
UNION ALL SELECT 'dti' AS column_name, 24 AS position, count(*) AS rows, count(*) FILTER (WHERE dti IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(dti, '^\s*$')) AS blanks, count(DISTINCT dti) AS distinct_values FROM foundation
UNION ALL SELECT 'delinq_2yrs' AS column_name, 25 AS position, count(*) AS rows, count(*) FILTER (WHERE delinq_2yrs IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(delinq_2yrs, '^\s*$')) AS blanks, count(DISTINCT delinq_2yrs) AS distinct_values FROM foundation
UNION ALL SELECT 'earliest_cr_line' AS column_name, 26 AS position, count(*) AS rows, count(*) FILTER (WHERE earliest_cr_line IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(earliest_cr_line, '^\s*$')) AS blanks, count(DISTINCT earliest_cr_line) AS distinct_values FROM foundation
UNION ALL SELECT 'inq_last_6mths' AS column_name, 27 AS position, count(*) AS rows, count(*) FILTER (WHERE inq_last_6mths IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(inq_last_6mths, '^\s*$')) AS blanks, count(DISTINCT inq_last_6mths) AS distinct_values FROM foundation
UNION ALL SELECT 'mths_since_last_delinq' AS column_name, 28 AS position, count(*) AS rows, count(*) FILTER (WHERE mths_since_last_delinq IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(mths_since_last_delinq, '^\s*$')) AS blanks, count(DISTINCT mths_since_last_delinq) AS distinct_values FROM foundation
UNION ALL SELECT 'mths_since_last_record' AS column_name, 29 AS position, count(*) AS rows, count(*) FILTER (WHERE mths_since_last_record IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(mths_since_last_record, '^\s*$')) AS blanks, count(DISTINCT mths_since_last_record) AS distinct_values FROM foundation
UNION ALL SELECT 'open_acc' AS column_name, 30 AS position, count(*) AS rows, count(*) FILTER (WHERE open_acc IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(open_acc, '^\s*$')) AS blanks, count(DISTINCT open_acc) AS distinct_values FROM foundation
UNION ALL SELECT 'pub_rec' AS column_name, 31 AS position, count(*) AS rows, count(*) FILTER (WHERE pub_rec IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(pub_rec, '^\s*$')) AS blanks, count(DISTINCT pub_rec) AS distinct_values FROM foundation
UNION ALL SELECT 'revol_bal' AS column_name, 32 AS position, count(*) AS rows, count(*) FILTER (WHERE revol_bal IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(revol_bal, '^\s*$')) AS blanks, count(DISTINCT revol_bal) AS distinct_values FROM foundation
UNION ALL SELECT 'revol_util' AS column_name, 33 AS position, count(*) AS rows, count(*) FILTER (WHERE revol_util IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(revol_util, '^\s*$')) AS blanks, count(DISTINCT revol_util) AS distinct_values FROM foundation
UNION ALL SELECT 'total_acc' AS column_name, 34 AS position, count(*) AS rows, count(*) FILTER (WHERE total_acc IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(total_acc, '^\s*$')) AS blanks, count(DISTINCT total_acc) AS distinct_values FROM foundation
