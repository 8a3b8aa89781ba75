-- The population stability index of each feature, from the training terms to B23Q.
-- uses: snapshot_numbers, snapshot_texts
WITH ranked AS (
    SELECT column_name, x, count(*) OVER (PARTITION BY column_name ORDER BY x) AS at_or_below,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM snapshot_numbers
    WHERE term_code < 'B23C' AND x IS NOT NULL
), cuts AS (
    SELECT DISTINCT column_name, min(x) AS cut
    FROM (SELECT *, unnest(generate_series(1, 9)) AS k FROM ranked)
    WHERE 10 * at_or_below >= k * n
    GROUP BY column_name, k
), binned AS (
    SELECT column_name, term_code, CASE WHEN x IS NOT NULL THEN
           (SELECT count(*) FROM cuts WHERE cuts.column_name = cell.column_name AND cut < x)
           END::VARCHAR AS bin
    FROM snapshot_numbers cell
    UNION ALL
    SELECT column_name, term_code, x FROM snapshot_texts
), bins AS (
    SELECT column_name, count(*) FILTER (term_code < 'B23C') AS trained,
           count(*) FILTER (term_code = 'B23Q') AS scored
    FROM binned
    WHERE column_name NOT IN ('student_id', 'term_code', 'target')
      AND (term_code < 'B23C' OR term_code = 'B23Q')
    GROUP BY column_name, bin
), shares AS (
    SELECT column_name, greatest(trained / sum(trained) OVER feature, 0.0001) AS a,
           greatest(scored / sum(scored) OVER feature, 0.0001) AS b
    FROM bins
    WINDOW feature AS (PARTITION BY column_name)
    QUALIFY sum(trained) OVER feature > 0 AND sum(scored) OVER feature > 0
)
SELECT column_name AS feature, count(*)::INTEGER AS bin_count,
       sum((b - a) * ln(b / a)) AS stability_index
FROM shares
GROUP BY column_name
