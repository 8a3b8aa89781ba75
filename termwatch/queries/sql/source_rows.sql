-- Every row of every source table, as a JSON object.
SELECT 'term_calendar' AS table_name, to_json(t) AS cells FROM term_calendar t
UNION ALL SELECT 'lookup', to_json(t) FROM lookup t
UNION ALL SELECT 'majors', to_json(t) FROM majors t
UNION ALL SELECT 'students', to_json(t) FROM students t
UNION ALL SELECT 'demographics', to_json(t) FROM demographics t
UNION ALL SELECT 'student_status', to_json(t) FROM student_status t
UNION ALL SELECT 'student_programs', to_json(t) FROM student_programs t
UNION ALL SELECT 'offerings', to_json(t) FROM offerings t
UNION ALL SELECT 'enrollments', to_json(t) FROM enrollments t
UNION ALL SELECT 'gpa', to_json(t) FROM gpa t
UNION ALL SELECT 'attendance', to_json(t) FROM attendance t
