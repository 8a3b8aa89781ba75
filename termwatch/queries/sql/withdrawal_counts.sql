-- Each student's enrolment rows and withdrawals per regular term.
-- uses: regular_terms
SELECT student_id, term_code,
       count(*) AS enrollment_rows,
       count(*) FILTER (upper(rtrim(grade, ' ')) = 'W') AS withdrawal_rows,
       (withdrawal_rows > 0)::INTEGER AS target
FROM enrollments JOIN students USING (student_uid) JOIN regular_terms USING (term_id)
GROUP BY student_id, term_code
