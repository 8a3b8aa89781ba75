-- The week-4 absence rate in hindsight, and as known 28 days into the term.
-- uses: counted_attendance
SELECT student_id, term_code, count(*) AS hindsight_records, avg(is_absent) AS hindsight_rate,
       count(*) FILTER (attendance_date < cutoff AND recorded_at < cutoff) AS known_records,
       avg(is_absent) FILTER (attendance_date < cutoff AND recorded_at < cutoff) AS known_rate
FROM counted_attendance
JOIN (SELECT term_code, min(term_start_date) + INTERVAL 28 DAY AS cutoff
      FROM term_calendar
      GROUP BY term_code) USING (term_code)
WHERE week_number <= 4 AND cutoff IS NOT NULL
GROUP BY student_id, term_code
HAVING bool_or(week_number = 4)
