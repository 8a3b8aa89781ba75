-- The course history with each row's course and kind.
-- uses: course_history
SELECT *,
       CASE WHEN department <> '' AND course_id <> '' THEN department || course_id END AS course,
       coalesce(course_id LIKE '0%', false)::INTEGER AS is_dev,
       coalesce(section LIKE '%NT%', false)::INTEGER AS is_online,
       coalesce(grade = 'W', false)::INTEGER AS is_withdrawn
FROM course_history
