-- Changes of major, and major records and majors so far, in feature terms.
-- uses: major_history, feature_terms
SELECT student_id, declared.term_code,
       (declared.major <> declared.last_major)::INTEGER AS major_changed,
       count(*) AS major_records,
       count(DISTINCT so_far.major) AS distinct_majors
FROM major_history declared JOIN major_history so_far USING (student_id)
WHERE so_far.term_code <= declared.term_code
  AND declared.term_code IN (SELECT term_code FROM feature_terms)
GROUP BY student_id, declared.term_code, declared.major, declared.last_major
