-- The rule of thumb's accuracy, precision and recall, per term and overall.
-- uses: absence_rule
SELECT scope AS term_code, count(*) AS row_count, avg((target = prediction)::INTEGER) AS accuracy,
       coalesce(avg(target) FILTER (prediction = 1), 0) AS positive_precision,
       coalesce(avg(prediction) FILTER (target = 1), 0) AS positive_recall,
       (avg(prediction) FILTER (target = 1) + avg(1 - prediction) FILTER (target = 0)) / 2
           AS balanced_accuracy
FROM (SELECT *, unnest([term_code, 'all']) AS scope FROM absence_rule)
GROUP BY scope
