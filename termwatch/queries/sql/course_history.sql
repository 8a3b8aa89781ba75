-- The cohort's started spring and fall courses, once per matching status row.
-- uses: cohort_records
SELECT term_name, term_code, student_id, department, course_id, section, credits, grade,
       (TRY_CAST(term_name[-4:] AS INTEGER) - year(birth_date))::INTEGER AS age,
       coalesce(contains(lower(display_text), 'full'), false)::INTEGER AS is_full_time
FROM enrollments
JOIN student_status USING (student_uid, term_id)
JOIN cohort_records USING (student_uid)
JOIN term_calendar USING (term_id)
JOIN offerings USING (offer_id)
JOIN lookup ON load_id = lookup_id
WHERE section IS NOT NULL
  AND start_date <= DATE '2023-10-30'
  AND regexp_full_match(term_code, '(?s)...[CQcq]')
  AND regexp_full_match(term_name[-4:], '[0-9]{4}')
  AND age >= 14
