-- The enrolment rows of regular terms, withdrawals with the day on which they were first posted.
-- uses: regular_terms
SELECT student_id, e.student_uid, term_code, e.offer_id,
       coalesce(upper(rtrim(e.grade, ' ')) = 'W', false)::INTEGER AS target,
       (SELECT min(posted_on) FROM grade_postings p
        WHERE upper(rtrim(e.grade, ' ')) = 'W' AND upper(rtrim(p.grade, ' ')) = 'W'
          AND p.student_uid = e.student_uid AND p.term_id = e.term_id
          AND p.offer_id IS NOT DISTINCT FROM e.offer_id) AS withdrawn_on
FROM enrollments e JOIN students USING (student_uid) JOIN regular_terms USING (term_id)
