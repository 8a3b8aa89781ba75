-- The cohort's roll-call entries that fall within their course, with week and absence flag.
-- uses: cohort_records, full_length_terms
SELECT student_id, term_code, offer_id, attendance_date,
       ((attendance_date - start_date + dayofweek(start_date)) // 7 + 1)::INTEGER AS week_number,
       coalesce(comment ILIKE '%abs%', false)::INTEGER AS is_absent,
       recorded_at
FROM attendance
JOIN cohort_records USING (student_uid)
JOIN full_length_terms USING (term_id)
JOIN offerings USING (offer_id)
WHERE attendance_date BETWEEN start_date AND end_date
