-- Each student's course load per term.
-- uses: course_flags
SELECT student_id, term_code,
       count(*) AS course_count,
       coalesce(sum(credits), 0) AS credits_attempted,
       max(is_full_time) AS is_full_time,
       max(age) AS age,
       sum(is_dev)::BIGINT AS dev_courses,
       sum(is_online)::BIGINT AS online_courses,
       sum(is_withdrawn)::BIGINT AS withdrawn_courses
FROM course_flags
GROUP BY student_id, term_code
