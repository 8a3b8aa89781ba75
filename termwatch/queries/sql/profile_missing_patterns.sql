-- The sets of columns that are null together in each source table.
-- uses: source_rows
SELECT table_name, coalesce(array_to_string(list_sort(gaps), ','), '') AS missing_columns,
       len(gaps)::INTEGER AS missing_count, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS row_share
FROM (SELECT table_name, [name FOR name IN json_keys(cells) IF (cells ->> name) IS NULL] AS gaps
      FROM source_rows)
GROUP BY table_name, gaps
