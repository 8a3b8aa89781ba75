-- Every numeric cell of the snapshot, with the row that it is in.
-- uses: feature_table
SELECT row_no, term_code, label, column_name, x
FROM (SELECT row_number() OVER () AS row_no, term_code, target AS label,
             COLUMNS(* EXCLUDE (term_code, ethnicity, gender, is_hispanic))::DOUBLE
      FROM feature_table)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    student_id, credits_attempted, is_full_time, age, dev_courses, online_courses, repeat_rate,
    prior_drop_rate, major_changed, major_records, distinct_majors, prior_cum_gpa, absence_rate,
    target))
