-- Full rows present in both sources.
WITH ca AS (SELECT member_id, loan_amnt, funded_amnt, funded_amnt_inv, term, int_rate, installment, grade, sub_grade, emp_title, emp_length, home_ownership, annual_inc, verification_status, issue_d, loan_status, pymnt_plan, url, "desc", purpose, title, zip_code, addr_state, dti, delinq_2yrs, earliest_cr_line, inq_last_6mths, mths_since_last_delinq, mths_since_last_record, open_acc, pub_rec, revol_bal, revol_util, total_acc, count(*) AS rows_a FROM loans_a GROUP BY ALL),
cb AS (SELECT member_id, loan_amnt, funded_amnt, funded_amnt_inv, term, int_rate, installment, grade, sub_grade, emp_title, emp_length, home_ownership, annual_inc, verification_status, issue_d, loan_status, pymnt_plan, url, "desc", purpose, title, zip_code, addr_state, dti, delinq_2yrs, earliest_cr_line, inq_last_6mths, mths_since_last_delinq, mths_since_last_record, open_acc, pub_rec, revol_bal, revol_util, total_acc, count(*) AS rows_b FROM loans_b GROUP BY ALL)
SELECT a.member_id, a.rows_a, b.rows_b FROM ca a JOIN cb b ON a.member_id IS NOT DISTINCT FROM b.member_id AND a.loan_amnt IS NOT DISTINCT FROM b.loan_amnt AND a.funded_amnt IS NOT DISTINCT FROM b.funded_amnt AND a.funded_amnt_inv IS NOT DISTINCT FROM b.funded_amnt_inv AND a.term IS NOT DISTINCT FROM b.term AND a.int_rate IS NOT DISTINCT FROM b.int_rate AND a.installment IS NOT DISTINCT FROM b.installment AND a.grade IS NOT DISTINCT FROM b.grade AND a.sub_grade IS NOT DISTINCT FROM b.sub_grade AND a.emp_title IS NOT DISTINCT FROM b.emp_title AND a.emp_length IS NOT DISTINCT FROM b.emp_length AND a.home_ownership IS NOT DISTINCT FROM b.home_ownership AND a.annual_inc IS NOT DISTINCT FROM b.annual_inc AND a.verification_status IS NOT DISTINCT FROM b.verification_status AND a.issue_d IS NOT DISTINCT FROM b.issue_d AND a.loan_status IS NOT DISTINCT FROM b.loan_status AND a.pymnt_plan IS NOT DISTINCT FROM b.pymnt_plan AND a.url IS NOT DISTINCT FROM b.url AND a."desc" IS NOT DISTINCT FROM b."desc" AND a.purpose IS NOT DISTINCT FROM b.purpose AND a.title IS NOT DISTINCT FROM b.title AND a.zip_code IS NOT DISTINCT FROM b.zip_code AND a.addr_state IS NOT DISTINCT FROM b.addr_state AND a.dti IS NOT DISTINCT FROM b.dti AND a.delinq_2yrs IS NOT DISTINCT FROM b.delinq_2yrs AND a.earliest_cr_line IS NOT DISTINCT FROM b.earliest_cr_line AND a.inq_last_6mths IS NOT DISTINCT FROM b.inq_last_6mths AND a.mths_since_last_delinq IS NOT DISTINCT FROM b.mths_since_last_delinq AND a.mths_since_last_record IS NOT DISTINCT FROM b.mths_since_last_record AND a.open_acc IS NOT DISTINCT FROM b.open_acc AND a.pub_rec IS NOT DISTINCT FROM b.pub_rec AND a.revol_bal IS NOT DISTINCT FROM b.revol_bal AND a.revol_util IS NOT DISTINCT FROM b.revol_util AND a.total_acc IS NOT DISTINCT FROM b.total_acc
