-- Every roll-call entry with its course, empty text having become null.
SELECT student_uid, offer_id, nullif(department, '') AS department,
       nullif(course_id, '') AS course_id, credits, attendance_date,
       nullif(comment, '') AS comment
FROM attendance LEFT JOIN offerings USING (offer_id)
