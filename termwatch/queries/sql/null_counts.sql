-- The null and blank values of each source column, in tables that have rows.
-- uses: source_rows
SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER ((cells ->> column_name) IS NULL) AS missing_count,
       count(*) FILTER (trim(cells ->> column_name, ' ') = '') AS blank_count,
       missing_count / row_count AS missing_share
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM source_rows)
GROUP BY table_name, column_name
