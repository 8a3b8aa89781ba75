-- The warnings that apply to each snapshot column.
-- uses: snapshot_profile, snapshot_numbers, profile_correlations
SELECT column_name, alert, observed::DOUBLE AS observed
FROM (
    SELECT column_name, 'constant', distinct_count FROM snapshot_profile WHERE distinct_count = 1
    UNION ALL
    SELECT column_name, 'unique', distinct_count
    FROM snapshot_profile WHERE distinct_count = row_count
    UNION ALL
    SELECT column_name, 'high_cardinality', distinct_count
    FROM snapshot_profile WHERE distinct_count > 50 AND top_value IS NOT NULL
    UNION ALL
    SELECT column_name, 'missing', missing_count / row_count AS figure
    FROM snapshot_profile WHERE figure > 0.01
    UNION ALL
    SELECT column_name, 'zeros', count(*) FILTER (x = 0) / count(*) AS figure
    FROM snapshot_numbers GROUP BY column_name HAVING figure > 0.1
    UNION ALL
    SELECT column_name, 'skewed', abs(avg(d ^ 3) / avg(d ^ 2) ^ 1.5) AS figure
    FROM (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS d FROM snapshot_numbers)
    GROUP BY column_name HAVING min(x) < max(x) AND figure > 2
    UNION ALL
    SELECT column_name, 'correlated', max(abs(pearson)) AS figure
    FROM (SELECT unnest([column_a, column_b]) AS column_name, pearson FROM profile_correlations)
    GROUP BY column_name HAVING figure > 0.5
) alerts(column_name, alert, observed)
WHERE column_name <> 'student_id'
