-- The cohort's declared majors of 2013 to 2023, each with the declaration before it.
-- uses: cohort_records, full_length_terms
SELECT DISTINCT student_id, term_code, major_name AS major,
       coalesce(lag(major_name) OVER declarations, major_name) AS last_major
FROM student_programs
JOIN majors USING (major_id)
JOIN student_status USING (status_id)
JOIN cohort_records USING (student_uid)
JOIN full_length_terms USING (term_id)
WHERE trim(major_name, ' ') <> '' AND regexp_full_match(term_code[2:3], '1[3-9]|2[0-3]')
WINDOW declarations AS (PARTITION BY student_id ORDER BY term_code, major_name)
