-- Snapshot table after writing a, b then a, and nothing.
SELECT DATE '2024-01-01' AS run_date, member_id, term, annual_inc, loan_amnt, sub_grade, home_ownership, purpose FROM loans_a
UNION ALL
SELECT DATE '2024-01-02' AS run_date, member_id, term, annual_inc, loan_amnt, sub_grade, home_ownership, purpose FROM loans_a
