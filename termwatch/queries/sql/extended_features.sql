-- The wide feature table: one row per labelled student and feature term.
-- uses: term_load, feature_terms, recent_withdrawals, course_features, new_student_flag
-- uses: retaken_course_count, dev_courses_by_subject, major_features, prior_gpa
-- uses: absence_carried_forward
SELECT student_id, term_code, term_load.credits_attempted, term_load.is_full_time, term_load.age,
       term_load.online_courses, coalesce(repeat_rate, 0) AS repeat_rate, prior_drop_rate,
       is_new_student, retaken_courses, dev_math, dev_english, withdrew_1, withdrew_2, withdrew_3,
       max(major_changed) AS major_changed, max(distinct_majors) AS distinct_majors,
       max(prior_cum_gpa) AS prior_cum_gpa, absence_rate, target
FROM term_load
JOIN feature_terms USING (term_code)
JOIN recent_withdrawals USING (student_id, term_code)
LEFT JOIN course_features USING (student_id, term_code)
LEFT JOIN new_student_flag USING (student_id, term_code)
LEFT JOIN retaken_course_count USING (student_id, term_code)
LEFT JOIN dev_courses_by_subject USING (student_id, term_code)
LEFT JOIN major_features USING (student_id, term_code)
LEFT JOIN prior_gpa USING (student_id, term_code)
LEFT JOIN absence_carried_forward USING (student_id, term_code)
GROUP BY ALL
