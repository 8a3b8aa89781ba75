-- The counts, moments and quantiles of each numeric feature.
-- uses: snapshot_numbers
SELECT column_name, count(x) AS value_count, count(DISTINCT x) AS distinct_count,
       count(*) FILTER (x = 0) AS zero_count, count(*) FILTER (x < 0) AS negative_count,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
       CASE WHEN min(x) < max(x) THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS skew,
       CASE WHEN min(x) < max(x) THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END AS excess_kurtosis,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95
FROM (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS d FROM snapshot_numbers)
WHERE column_name NOT IN ('student_id', 'target')
GROUP BY column_name
