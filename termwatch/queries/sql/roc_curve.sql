-- What the rule of thumb flags at each possible threshold.
-- uses: absence_rule
SELECT row_number() OVER (ORDER BY threshold DESC) AS point_no, threshold,
       true_positives, false_positives,
       true_positives / positives AS true_positive_rate,
       false_positives / negatives AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS positive_precision,
       (row_number() OVER (ORDER BY true_positives * negatives - false_positives * positives DESC,
                                    threshold DESC) = 1)::INTEGER AS is_best
FROM (SELECT DISTINCT probability AS threshold,
             count(*) FILTER (target = 1) OVER flagged AS true_positives,
             count(*) FILTER (target = 0) OVER flagged AS false_positives,
             greatest(sum(target) OVER (), 1) AS positives,
             greatest(sum(1 - target) OVER (), 1) AS negatives
      FROM absence_rule
      WINDOW flagged AS (ORDER BY probability DESC))
