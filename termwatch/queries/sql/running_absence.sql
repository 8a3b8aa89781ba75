-- For each week with an event, the events and absences of the term up to that week.
-- uses: attendance_events
SELECT student_id, term_code, weeks.week_number,
       count(*) AS records_so_far,
       sum(is_absent)::BIGINT AS absences_so_far,
       absences_so_far / records_so_far AS absence_rate
FROM (SELECT DISTINCT student_id, term_code, week_number FROM attendance_events) weeks
JOIN attendance_events so_far USING (student_id, term_code)
WHERE so_far.week_number <= weeks.week_number
GROUP BY student_id, term_code, weeks.week_number
