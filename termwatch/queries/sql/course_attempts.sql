-- Each history row with the number of its student's earlier rows for the same course.
-- uses: course_flags
SELECT student_id, term_code, course,
       (SELECT count(*) FROM course_flags past
        WHERE past.student_id = taken.student_id
          AND past.course IS NOT DISTINCT FROM taken.course
          AND past.term_code < taken.term_code) AS earlier_attempts
FROM course_flags taken
