-- The size of the snapshots of weeks 1 to 16, by term.
-- uses: weekly_snapshots
SELECT week_number, term_code, count(*) AS row_count, count(DISTINCT student_id) AS student_count,
       sum(target)::BIGINT AS positives, avg(absence_rate) AS mean_absence_rate
FROM weekly_snapshots
WHERE week_number BETWEEN 1 AND 16
GROUP BY week_number, term_code
