-- Withdrawals per course, online and in person, against the department.
-- uses: regular_terms
SELECT department, course_id, coalesce(section LIKE '%NT%', false)::INTEGER AS is_online,
       count(*) AS seats, count(*) FILTER (withdrew) AS withdrawals,
       withdrawals / seats AS withdrawal_rate,
       sum(withdrawals) OVER in_department / sum(seats) OVER in_department AS department_rate,
       (rank() OVER (in_department ORDER BY withdrawals DESC))::INTEGER AS withdrawal_rank
FROM (SELECT student_uid, offer_id, bool_or(upper(rtrim(grade, ' ')) = 'W') AS withdrew
      FROM enrollments JOIN regular_terms USING (term_id)
      GROUP BY student_uid, offer_id)
JOIN offerings USING (offer_id)
GROUP BY department, course_id, is_online
WINDOW in_department AS (PARTITION BY department)
