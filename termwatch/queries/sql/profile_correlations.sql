-- Pearson's and Spearman's correlation of every two numeric columns.
-- uses: snapshot_numbers
SELECT column_a, column_b, count(*) FILTER (is_pair) AS pair_count,
       nullif(corr(xa, xb) FILTER (is_pair), 'NaN'::DOUBLE) AS pearson,
       nullif(corr(rank_a, rank_b) FILTER (is_pair), 'NaN'::DOUBLE) AS spearman
FROM (
    SELECT *,
           (rank() OVER (pair ORDER BY xa) + count(*) OVER (pair ORDER BY xa)) / 2 AS rank_a,
           (rank() OVER (pair ORDER BY xb) + count(*) OVER (pair ORDER BY xb)) / 2 AS rank_b
    FROM (SELECT a.column_name AS column_a, b.column_name AS column_b, a.x AS xa, b.x AS xb,
                 a.x IS NOT NULL AND b.x IS NOT NULL AS is_pair
          FROM snapshot_numbers a JOIN snapshot_numbers b USING (row_no)
          WHERE a.column_name < b.column_name
            AND 'student_id' NOT IN (a.column_name, b.column_name))
    WINDOW pair AS (PARTITION BY column_a, column_b, is_pair)
)
GROUP BY column_a, column_b
