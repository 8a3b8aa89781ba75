-- The withdrawal rate for every combination of term, ethnicity, gender and full-time status.
-- uses: feature_table
SELECT term_code, ethnicity, gender, is_full_time,
       count(DISTINCT student_term) AS student_terms,
       count(DISTINCT student_term) FILTER (target = 1) AS withdrawn,
       withdrawn / student_terms AS withdrawal_rate
FROM (SELECT *, (student_id, term_code) AS student_term FROM feature_table)
GROUP BY CUBE (term_code, ethnicity, gender, is_full_time)
HAVING count(*) > 0
