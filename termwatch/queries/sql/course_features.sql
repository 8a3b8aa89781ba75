-- Load, repeat rate and past withdrawal rate of returning students in feature terms.
-- uses: term_load, feature_terms, course_attempts, course_flags
SELECT student_id, term_code, credits_attempted, is_full_time, age, dev_courses, online_courses,
       repeat_rate, prior_drop_rate
FROM term_load
JOIN feature_terms USING (term_code)
JOIN (SELECT student_id, term_code,
             sum(earlier_attempts) / sum(greatest(earlier_attempts, 1)) AS repeat_rate
      FROM course_attempts
      GROUP BY student_id, term_code) USING (student_id, term_code)
JOIN (SELECT student_id, term_load.term_code, sum(is_withdrawn) / count(*) AS prior_drop_rate
      FROM term_load JOIN course_flags past USING (student_id)
      WHERE past.term_code < term_load.term_code
      GROUP BY student_id, term_load.term_code) USING (student_id, term_code)
