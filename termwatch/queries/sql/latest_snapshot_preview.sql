-- The first five rows of the snapshot of week 10.
-- uses: weekly_snapshots
SELECT (row_number() OVER (
           ORDER BY student_id, term_code, credits_attempted, is_full_time, age, dev_courses,
                    online_courses, repeat_rate, prior_drop_rate, major_changed, major_records,
                    distinct_majors, prior_cum_gpa NULLS FIRST, absence_rate, ethnicity, gender,
                    is_hispanic, target))::INTEGER AS row_no,
       week_number, * EXCLUDE (week_number)
FROM weekly_snapshots
WHERE week_number = 10
QUALIFY row_no <= 5
