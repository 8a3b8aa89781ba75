-- Every text cell of the snapshot, with the term of its row.
-- uses: feature_table
SELECT row_term AS term_code, column_name, x
FROM (SELECT term_code AS row_term, term_code, ethnicity, gender, is_hispanic FROM feature_table)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (term_code, ethnicity, gender, is_hispanic))
