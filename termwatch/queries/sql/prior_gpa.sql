-- For each GPA row of the cohort, the value on the student's row before it.
-- uses: cohort_records, full_length_terms
SELECT student_id, term_code,
       CASE WHEN row_number() OVER reports = 1 THEN 0 ELSE lag(cum_gpa) OVER reports END
           AS prior_cum_gpa
FROM gpa JOIN cohort_records USING (student_uid) JOIN full_length_terms USING (term_id)
WINDOW reports AS (PARTITION BY student_id ORDER BY term_code, cum_gpa NULLS FIRST)
