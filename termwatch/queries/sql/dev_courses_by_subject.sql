-- Developmental courses per student and term, by subject.
-- uses: course_flags
SELECT student_id, term_code,
       count(*) FILTER (is_dev = 1 AND lower(trim(department, ' ')) = 'math') AS dev_math,
       count(*) FILTER (is_dev = 1 AND lower(trim(department, ' ')) IN ('engl', 'read'))
           AS dev_english,
       count(*) FILTER (is_dev = 1) - dev_math - dev_english AS dev_other
FROM course_flags
GROUP BY student_id, term_code
