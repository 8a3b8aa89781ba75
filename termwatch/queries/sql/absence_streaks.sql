-- Runs of three or more missed class days, each day decided by its latest entries.
WITH deciding AS (
    SELECT * FROM attendance
    WHERE attendance_date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY student_uid, offer_id, attendance_date
                         ORDER BY recorded_at DESC NULLS LAST) = 1
), class_days AS (
    SELECT student_uid, offer_id, attendance_date,
           coalesce(bool_or(comment ILIKE '%abs%'), false) AS missed
    FROM deciding
    GROUP BY student_uid, offer_id, attendance_date
), runs AS (
    SELECT *, max(attendance_date) OVER (PARTITION BY student_uid, offer_id) AS last_class,
           row_number() OVER (PARTITION BY student_uid, offer_id ORDER BY attendance_date)
           - row_number() OVER (PARTITION BY student_uid, offer_id, missed ORDER BY attendance_date)
               AS run
    FROM class_days
)
SELECT student_uid, offer_id, min(attendance_date) AS first_date, max(attendance_date) AS last_date,
       count(*) AS missed_days, (last_date = max(last_class))::INTEGER AS is_open
FROM runs
WHERE missed
GROUP BY student_uid, offer_id, run
HAVING missed_days >= 3
