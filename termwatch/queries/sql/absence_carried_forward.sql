-- The last known absence rate as of week 4.
-- uses: cumulative_absence
SELECT student_id, term_code,
       max(week_number) AS source_week,
       arg_max(absence_rate, week_number) AS absence_rate,
       (source_week < 4)::INTEGER AS is_carried
FROM cumulative_absence
WHERE week_number <= 4
GROUP BY student_id, term_code
