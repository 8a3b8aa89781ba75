-- The null and dangling values of each foreign key, in tables that have rows.
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_orphan) AS orphan_rows,
       count(DISTINCT id) FILTER (is_orphan) AS orphan_values
FROM (
    SELECT 'demographics', 'student_uid', student_uid,
           student_uid NOT IN (SELECT student_uid FROM students) FROM demographics
    UNION ALL
    SELECT 'demographics', 'ethnicity_id', ethnicity_id,
           ethnicity_id NOT IN (SELECT lookup_id FROM lookup) FROM demographics
    UNION ALL
    SELECT 'student_status', 'student_uid', student_uid,
           student_uid NOT IN (SELECT student_uid FROM students) FROM student_status
    UNION ALL
    SELECT 'student_status', 'term_id', term_id,
           term_id NOT IN (SELECT term_id FROM term_calendar) FROM student_status
    UNION ALL
    SELECT 'student_status', 'load_id', load_id,
           load_id NOT IN (SELECT lookup_id FROM lookup) FROM student_status
    UNION ALL
    SELECT 'student_programs', 'status_id', status_id,
           status_id NOT IN (SELECT status_id FROM student_status) FROM student_programs
    UNION ALL
    SELECT 'student_programs', 'major_id', major_id,
           major_id NOT IN (SELECT major_id FROM majors) FROM student_programs
    UNION ALL
    SELECT 'offerings', 'term_id', term_id,
           term_id NOT IN (SELECT term_id FROM term_calendar) FROM offerings
    UNION ALL
    SELECT 'enrollments', 'student_uid', student_uid,
           student_uid NOT IN (SELECT student_uid FROM students) FROM enrollments
    UNION ALL
    SELECT 'enrollments', 'term_id', term_id,
           term_id NOT IN (SELECT term_id FROM term_calendar) FROM enrollments
    UNION ALL
    SELECT 'enrollments', 'offer_id', offer_id,
           offer_id NOT IN (SELECT offer_id FROM offerings) FROM enrollments
    UNION ALL
    SELECT 'gpa', 'student_uid', student_uid,
           student_uid NOT IN (SELECT student_uid FROM students) FROM gpa
    UNION ALL
    SELECT 'gpa', 'term_id', term_id,
           term_id NOT IN (SELECT term_id FROM term_calendar) FROM gpa
    UNION ALL
    SELECT 'attendance', 'student_uid', student_uid,
           student_uid NOT IN (SELECT student_uid FROM students) FROM attendance
    UNION ALL
    SELECT 'attendance', 'term_id', term_id,
           term_id NOT IN (SELECT term_id FROM term_calendar) FROM attendance
    UNION ALL
    SELECT 'attendance', 'offer_id', offer_id,
           offer_id NOT IN (SELECT offer_id FROM offerings) FROM attendance
) foreign_keys(table_name, column_name, id, is_orphan)
GROUP BY table_name, column_name
