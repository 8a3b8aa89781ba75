-- Each student's absence rate in an offering, and that of the others in it.
SELECT offer_id, student_uid, records, absences / records AS absence_rate,
       count(*) OVER offering - 1 AS classmates,
       (sum(absences) OVER offering - absences) / nullif(sum(records) OVER offering - records, 0)
           AS classmates_rate,
       (rank() OVER (offering ORDER BY absences / records) - 1) / nullif(classmates, 0)
           AS share_below
FROM (SELECT offer_id, student_uid, count(*) AS records,
             count(*) FILTER (comment ILIKE '%abs%') AS absences
      FROM attendance
      GROUP BY offer_id, student_uid)
WINDOW offering AS (PARTITION BY offer_id)
