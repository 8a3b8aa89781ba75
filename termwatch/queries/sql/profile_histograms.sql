-- Each numeric feature's values in ten bins of equal width.
-- uses: snapshot_numbers
SELECT column_name, bin_no::INTEGER AS bin_no,
       lo + (bin_no - 1) * (hi - lo) / 10 AS lower_edge, lo + bin_no * (hi - lo) / 10 AS upper_edge,
       count(x) FILTER (lo = hi OR bin_no = least(1 + floor(10 * (x - lo) / (hi - lo)), 10))
           AS value_count
FROM (SELECT *, unnest(generate_series(1, CASE WHEN lo = hi THEN 1 ELSE 10 END)) AS bin_no
      FROM (SELECT column_name, min(x) AS lo, max(x) AS hi FROM snapshot_numbers GROUP BY ALL))
JOIN snapshot_numbers USING (column_name)
WHERE column_name NOT IN ('student_id', 'target') AND x IS NOT NULL
GROUP BY column_name, bin_no, lo, hi
