-- The moves from a dropped major to an added one between a student's consecutive terms.
-- uses: major_history, withdrawal_labels
WITH held AS (
    SELECT DISTINCT student_id, term_code, major,
           dense_rank() OVER (PARTITION BY student_id ORDER BY term_code) AS term_no
    FROM major_history
), switches AS (
    SELECT student_id, later.term_code, earlier.major AS from_major, later.major AS to_major
    FROM held earlier JOIN held later USING (student_id)
    WHERE later.term_no = earlier.term_no + 1
      AND NOT EXISTS (FROM held kept WHERE kept.student_id = later.student_id
                      AND kept.term_no = later.term_no AND kept.major = earlier.major)
      AND NOT EXISTS (FROM held kept WHERE kept.student_id = later.student_id
                      AND kept.term_no = earlier.term_no AND kept.major = later.major)
)
SELECT from_major, to_major, count(*) AS moves, count(DISTINCT student_id) AS student_count,
       moves / sum(moves) OVER (PARTITION BY from_major) AS outflow_share,
       avg(target) AS withdrawal_rate
FROM switches LEFT JOIN withdrawal_labels USING (student_id, term_code)
GROUP BY from_major, to_major
