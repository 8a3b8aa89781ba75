-- One row of counts and statistics for each column of the snapshot.
-- uses: snapshot_numbers, snapshot_texts
SELECT column_name, 4 AS week_number, count(*) AS row_count, count(*) - count(x) AS missing_count,
       count(DISTINCT x) AS distinct_count, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean_value, stddev_samp(above_min) AS std_dev,
       NULL::VARCHAR AS top_value, NULL::BIGINT AS top_count
FROM (SELECT *, x - min(x) OVER (PARTITION BY column_name) AS above_min FROM snapshot_numbers)
GROUP BY column_name
UNION ALL
SELECT column_name, 4, sum(n)::BIGINT, coalesce(sum(n) FILTER (x IS NULL), 0)::BIGINT, count(x),
       NULL, NULL, NULL, NULL, first(x ORDER BY n DESC, x), max(n)
FROM (SELECT column_name, x, count(*) AS n FROM snapshot_texts GROUP BY column_name, x)
GROUP BY column_name
