-- Each student's first term, and the terms attended before each of their terms.
-- uses: term_load
SELECT student_id, term_load.term_code,
       min(other.term_code) AS first_term_code,
       count(*) FILTER (other.term_code < term_load.term_code) AS prior_terms,
       (prior_terms = 0)::INTEGER AS is_new_student
FROM term_load JOIN term_load other USING (student_id)
GROUP BY student_id, term_load.term_code
