-- The courses of each term that the student has taken before.
-- uses: course_attempts
SELECT student_id, term_code,
       count(DISTINCT [course]) AS distinct_courses,
       count(DISTINCT [course]) FILTER (earlier_attempts > 0) AS retaken_courses,
       count(*) FILTER (earlier_attempts > 0) / count(*) AS plain_repeat_rate
FROM course_attempts
GROUP BY student_id, term_code
