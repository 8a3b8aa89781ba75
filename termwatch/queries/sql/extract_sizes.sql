-- The rows, students and terms of each extract.
-- uses: withdrawal_labels, student_cohort, cumulative_absence
-- uses: major_history, course_history, prior_gpa
SELECT 'student_cohort' AS extract_name, count(*) AS row_count,
       count(DISTINCT student_id) AS student_count, 0::BIGINT AS term_count
FROM student_cohort
UNION ALL
SELECT 'withdrawal_labels', count(*), count(DISTINCT student_id),
       count(DISTINCT nullif(term_code, ''))
FROM withdrawal_labels
UNION ALL
SELECT 'cumulative_absence', count(*), count(DISTINCT student_id), count(DISTINCT term_code)
FROM cumulative_absence
UNION ALL
SELECT 'major_history', count(*), count(DISTINCT student_id), count(DISTINCT term_code)
FROM major_history
UNION ALL
SELECT 'course_history', count(*), count(DISTINCT student_id), count(DISTINCT term_code)
FROM course_history
UNION ALL
SELECT 'prior_gpa', count(*), count(DISTINCT student_id), count(DISTINCT term_code)
FROM prior_gpa
