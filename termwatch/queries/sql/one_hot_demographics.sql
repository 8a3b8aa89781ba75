-- One row per version of a student's demographics and indicator.
-- uses: feature_table, snapshot_texts
WITH categories AS (
    SELECT column_name, x
    FROM (SELECT DISTINCT column_name, x FROM snapshot_texts WHERE column_name <> 'term_code')
    QUALIFY x > min(x) OVER (PARTITION BY column_name)
), numbered AS (
    SELECT *, (row_number() OVER (ORDER BY column_name, x))::INTEGER AS indicator_no FROM categories
)
SELECT student_id, ethnicity, gender, is_hispanic, indicator_no,
       column_name || '_' || x AS indicator_name,
       (x = CASE column_name WHEN 'ethnicity' THEN ethnicity WHEN 'gender' THEN gender
            ELSE is_hispanic END)::INTEGER AS indicator_value
FROM (SELECT *, unnest((SELECT list(numbered) FROM numbered), recursive := true)
      FROM (SELECT DISTINCT student_id, ethnicity, gender, is_hispanic FROM feature_table))
