-- The rule of thumb's four cells of target and prediction in each term.
-- uses: absence_rule
SELECT term_code, cell // 2 AS target, cell % 2 AS prediction,
       count(*) FILTER (2 * scored.target + scored.prediction = cell) AS row_count,
       row_count / greatest(count(*) FILTER (scored.target = cell // 2), 1) AS class_share
FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM absence_rule) scored
GROUP BY term_code, cell
