-- The first day on which a student had missed three days of an offering within 21 days.
SELECT student_uid, offer_id, min(attendance_date) FILTER (recent >= 3) AS alert_date,
       count(*) AS absent_days, max(attendance_date) AS last_absent_date
FROM (SELECT *, count(*) OVER (PARTITION BY student_uid, offer_id ORDER BY attendance_date
                               RANGE INTERVAL 20 DAYS PRECEDING) AS recent
      FROM (SELECT DISTINCT student_uid, offer_id, attendance_date
            FROM attendance
            WHERE attendance_date IS NOT NULL AND comment ILIKE '%abs%'))
GROUP BY student_uid, offer_id
HAVING alert_date IS NOT NULL
