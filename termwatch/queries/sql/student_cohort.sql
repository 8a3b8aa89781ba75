-- Students enrolled in a regular term, with each version of their demographics.
-- uses: regular_terms
SELECT DISTINCT student_id, display_text AS ethnicity, gender, is_hispanic
FROM students JOIN demographics USING (student_uid) JOIN lookup ON ethnicity_id = lookup_id
WHERE student_uid IN (SELECT student_uid FROM enrollments JOIN regular_terms USING (term_id))
