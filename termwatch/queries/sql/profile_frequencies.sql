-- The ten most frequent values of each hand-typed column.
SELECT table_name, column_name,
       (row_number() OVER (of_column ORDER BY count(*) DESC, value_text))::INTEGER AS value_rank,
       value_text, count(*) AS value_count, count(*) / sum(count(*)) OVER of_column AS value_share
FROM (SELECT 'attendance', 'comment', comment FROM attendance
      UNION ALL SELECT 'enrollments', 'grade', grade FROM enrollments
      UNION ALL SELECT 'demographics', 'gender', gender FROM demographics
      UNION ALL SELECT 'offerings', 'department', department FROM offerings
      UNION ALL SELECT 'offerings', 'course_id', course_id FROM offerings
      UNION ALL SELECT 'offerings', 'section', section FROM offerings
) texts(table_name, column_name, value_text)
WHERE value_text IS NOT NULL
GROUP BY table_name, column_name, value_text
WINDOW of_column AS (PARTITION BY table_name, column_name)
QUALIFY value_rank <= 10
