-- The size, null cells and repeated rows of each source table that has rows.
-- uses: source_rows
SELECT table_name, sum(copies)::BIGINT AS row_count,
       max(len(json_keys(cells)))::INTEGER AS column_count,
       sum(copies * nulls)::BIGINT AS missing_cells,
       missing_cells / (row_count * column_count) AS missing_share,
       row_count - count(*) AS duplicate_rows,
       count(*) FILTER (copies > 1) AS duplicated_groups
FROM (SELECT table_name, cells, count(*) AS copies,
             len([name FOR name IN json_keys(cells) IF (cells ->> name) IS NULL]) AS nulls
      FROM source_rows
      GROUP BY table_name, cells)
GROUP BY table_name
