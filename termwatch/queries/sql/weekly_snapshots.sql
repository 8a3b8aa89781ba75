-- The snapshots of all weeks.
-- uses: course_features, major_features, prior_gpa, cumulative_absence
-- uses: withdrawal_labels, student_cohort
SELECT DISTINCT student_id, credits_attempted, is_full_time, age, dev_courses, online_courses,
       repeat_rate, prior_drop_rate, term_code, major_changed, major_records, distinct_majors,
       prior_cum_gpa, absence_rate,
       CASE WHEN ethnicity <> '' THEN ethnicity ELSE 'unknown' END AS ethnicity,
       CASE WHEN gender <> '' THEN gender ELSE 'unknown' END AS gender,
       coalesce(is_hispanic::VARCHAR, 'unknown') AS is_hispanic,
       target, week_number
FROM course_features
JOIN major_features USING (student_id, term_code)
JOIN prior_gpa USING (student_id, term_code)
JOIN cumulative_absence USING (student_id, term_code)
JOIN withdrawal_labels USING (student_id, term_code)
JOIN student_cohort USING (student_id)
