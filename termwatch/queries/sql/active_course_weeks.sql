-- The course week on 2023-10-30 of each kind of session that has not ended.
SELECT DISTINCT section[1:1] AS week_type,
       ((DATE '2023-10-29' - (start_date - dayofweek(start_date)::INTEGER)) // 7 + 1)::INTEGER
           AS week_number
FROM offerings JOIN term_calendar USING (term_id)
WHERE lower(rtrim(term_name, ' ')) = 'fall 2023' AND end_date >= DATE '2023-10-30'
