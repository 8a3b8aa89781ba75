-- The spring and fall terms from 2017 on in which somebody took a course.
-- uses: course_history
SELECT DISTINCT term_code
FROM course_history
WHERE regexp_full_match(term_code, 'B(1[7-9]|[2-9][0-9])[CQ]')
