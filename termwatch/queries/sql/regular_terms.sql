-- The ordinary terms of 2017 to 2023, numbered in the order of their codes.
SELECT term_id, term_code, term_name,
       (row_number() OVER (ORDER BY term_code NULLS FIRST, term_id))::INTEGER AS term_index
FROM term_calendar
WHERE term_id <> 0
  AND term_start_date >= DATE '2017-01-01' AND term_start_date < DATE '2024-01-01'
  AND NOT regexp_matches(lower(term_name), '^summer|flx|qtr|wk')
