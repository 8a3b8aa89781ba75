-- Each numeric feature's area under the ROC curve in the training terms.
-- uses: snapshot_numbers
SELECT column_name AS feature, count(x) FILTER (label = 1) AS positives,
       count(x) FILTER (label = 0) AS negatives,
       (sum(label * mid_rank) FILTER (x IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, (rank() OVER scores + count(*) OVER scores) / 2 AS mid_rank
      FROM snapshot_numbers
      WHERE term_code < 'B23C' AND column_name NOT IN ('student_id', 'target')
      WINDOW scores AS (PARTITION BY column_name ORDER BY x NULLS LAST))
GROUP BY column_name
