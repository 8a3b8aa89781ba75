-- The past withdrawal rates of each current seat's course and student, and its absence rate.
-- uses: seats, counted_attendance
SELECT student_id, offer_id,
       (SELECT avg(past.target) FROM seats past
        WHERE past.term_code < seat.term_code
          AND past.department IS NOT DISTINCT FROM seat.department
          AND past.course_id IS NOT DISTINCT FROM seat.course_id) AS course_rate,
       (SELECT avg(past.target) FROM seats past
        WHERE past.term_code < seat.term_code
          AND past.student_id = seat.student_id) AS student_rate,
       (SELECT avg(is_absent) FROM counted_attendance entry
        WHERE entry.student_id = seat.student_id AND entry.term_code = seat.term_code
          AND entry.offer_id = seat.offer_id AND week_number <= 4) AS absence_rate,
       target
FROM seats seat
WHERE term_code = 'B23Q'
