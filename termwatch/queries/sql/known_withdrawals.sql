-- Each label with its first withdrawal's day, and whether that was known 28 days into the term.
-- uses: dated_enrollments, term_starts
SELECT student_id, term_code, target, withdrawn_on, term_start + 28 AS cutoff,
       CASE WHEN target = 0 THEN 'none'
            WHEN withdrawn_on IS NULL OR cutoff IS NULL THEN 'undated'
            WHEN withdrawn_on < cutoff THEN 'known'
            ELSE 'to_come' END AS status
FROM (SELECT student_id, term_code, max(target) AS target, min(withdrawn_on) AS withdrawn_on
      FROM dated_enrollments
      GROUP BY student_id, term_code)
LEFT JOIN term_starts USING (term_code)
