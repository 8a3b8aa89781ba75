-- Whether a student withdrew from any course of a regular term.
-- uses: withdrawal_counts
SELECT student_id, term_code, target FROM withdrawal_counts
