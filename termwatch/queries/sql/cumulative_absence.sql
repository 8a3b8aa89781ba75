-- The running absence rate by student, term and course week.
-- uses: running_absence
SELECT student_id, term_code, week_number, absence_rate FROM running_absence
