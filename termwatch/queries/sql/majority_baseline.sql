-- The size and class balance of each split.
-- uses: weighted_temporal_split
SELECT split_name, count(target) AS row_count, count(DISTINCT student_id) AS student_count,
       count(*) FILTER (target = 1) AS positives, avg(1 - target) AS baseline_accuracy,
       (row_count - positives) / nullif(positives, 0) AS negatives_per_positive
FROM (VALUES ('train'), ('validation'), ('test')) splits(split_name)
LEFT JOIN weighted_temporal_split USING (split_name)
GROUP BY split_name
