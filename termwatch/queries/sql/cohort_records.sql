-- All the student records that carry a cohort student's number.
-- uses: student_cohort
SELECT * FROM students SEMI JOIN student_cohort USING (student_id)
