-- The first thing that keeps each labelled student out of the snapshot, counted per term.
-- uses: withdrawal_labels, student_cohort, course_history, course_features, major_features
-- uses: prior_gpa, cumulative_absence
SELECT term_code, outcome, count(*) AS student_count, sum(target)::BIGINT AS withdrawn
FROM (
    SELECT term_code, target, CASE
        WHEN student_id NOT IN (SELECT student_id FROM student_cohort) THEN 'not_in_cohort'
        WHEN NOT EXISTS (FROM course_history x WHERE x.student_id = l.student_id
                         AND x.term_code = l.term_code) THEN 'no_courses'
        WHEN NOT EXISTS (FROM course_features x WHERE x.student_id = l.student_id
                         AND x.term_code = l.term_code) THEN 'no_course_features'
        WHEN NOT EXISTS (FROM major_features x WHERE x.student_id = l.student_id
                         AND x.term_code = l.term_code) THEN 'no_major'
        WHEN NOT EXISTS (FROM prior_gpa x WHERE x.student_id = l.student_id
                         AND x.term_code = l.term_code) THEN 'no_gpa'
        WHEN NOT EXISTS (FROM cumulative_absence x WHERE x.student_id = l.student_id
                         AND x.term_code = l.term_code AND week_number = 4) THEN 'no_attendance'
        ELSE 'included' END AS outcome
    FROM withdrawal_labels l
)
GROUP BY term_code, outcome
