-- The rule of thumb's area under the ROC curve, from the sum of the positives' average ranks.
-- uses: absence_rule
SELECT scope AS term_code, count(*) FILTER (target = 1) AS positives,
       count(*) FILTER (target = 0) AS negatives,
       (sum(target * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS auc
FROM (SELECT scope, target, (rank() OVER scores + count(*) OVER scores) / 2 AS mid_rank
      FROM (SELECT *, unnest([term_code, 'all']) AS scope FROM absence_rule)
      WINDOW scores AS (PARTITION BY scope ORDER BY probability))
GROUP BY scope
