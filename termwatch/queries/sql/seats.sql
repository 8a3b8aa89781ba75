-- Each student in each offering of a regular term, and whether they withdrew from it.
-- uses: dated_enrollments
SELECT student_id, term_code, offer_id, department, course_id, max(target) AS target
FROM dated_enrollments JOIN offerings USING (offer_id)
WHERE term_code IS NOT NULL
GROUP BY ALL
