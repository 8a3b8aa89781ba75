-- What was on file about each student's background as a term began.
-- uses: withdrawal_labels, term_starts
SELECT * REPLACE (if(is_first_term = 1, high_school_gpa, NULL) AS high_school_gpa)
FROM (SELECT student_id, term_code, term_start,
             (NOT EXISTS (FROM enrollments JOIN students s USING (student_uid)
                          JOIN term_calendar USING (term_id)
                          WHERE s.student_id = l.student_id
                            AND term_start_date < term_start))::INTEGER AS is_first_term,
             (SELECT a.is_first_generation::INTEGER
              FROM admissions a JOIN students s USING (student_uid)
              WHERE s.student_id = l.student_id AND a.is_first_generation IS NOT NULL
                AND (applied_on IS NULL OR applied_on <= term_start)
              ORDER BY applied_on DESC NULLS LAST, 1 DESC LIMIT 1) AS is_first_generation,
             (SELECT a.high_school_gpa
              FROM admissions a JOIN students s USING (student_uid)
              WHERE s.student_id = l.student_id AND a.high_school_gpa IS NOT NULL
                AND (applied_on IS NULL OR applied_on <= term_start)
              ORDER BY applied_on DESC NULLS LAST, 1 DESC LIMIT 1) AS high_school_gpa,
             (EXISTS (FROM degrees JOIN students s USING (student_uid)
                      WHERE s.student_id = l.student_id
                        AND awarded_on < term_start))::INTEGER AS has_graduated
      FROM withdrawal_labels l JOIN term_starts USING (term_code))
