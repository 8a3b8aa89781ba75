-- The snapshot, scored by rule of thumb.
-- uses: feature_table
SELECT *, round(least(3 * absence_rate, 1), 9) AS probability,
       (probability > 0.5)::INTEGER AS prediction
FROM feature_table
