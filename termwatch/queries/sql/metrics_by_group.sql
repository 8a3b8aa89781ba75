-- How the rule of thumb treats each demographic group.
-- uses: absence_rule
SELECT attribute_name, group_value, count(*) AS row_count, sum(target)::BIGINT AS positives,
       avg(prediction) AS flagged_share,
       coalesce(avg(prediction) FILTER (target = 1), 0) AS positive_recall,
       coalesce(avg(prediction) FILTER (target = 0), 0) AS false_positive_rate,
       coalesce(avg(target) FILTER (prediction = 1), 0) AS positive_precision,
       coalesce(flagged_share / nullif((SELECT avg(prediction) FROM absence_rule), 0), 0)
           AS flagged_ratio
FROM absence_rule UNPIVOT (group_value FOR attribute_name IN (ethnicity, gender, is_hispanic))
GROUP BY attribute_name, group_value
