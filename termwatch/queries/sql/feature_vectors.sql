-- Each snapshot row as a vector, encoded by the mean GPA and categories of the training terms.
-- uses: feature_table
SELECT student_id, term_code, target,
       list_concat(
           [credits_attempted, is_full_time, age, dev_courses, online_courses, repeat_rate,
            prior_drop_rate, major_changed, major_records, distinct_majors,
            coalesce(prior_cum_gpa, mean_gpa), absence_rate, (prior_cum_gpa IS NULL)::DOUBLE],
           [(ethnicity = category)::DOUBLE FOR category IN ethnicities],
           [(gender = category)::DOUBLE FOR category IN genders],
           [(is_hispanic = category)::DOUBLE FOR category IN hispanic_flags]) AS features
FROM (SELECT *, coalesce(avg(prior_cum_gpa) FILTER (is_train) OVER (), 0) AS mean_gpa,
             list_sort(list(DISTINCT ethnicity) FILTER (is_train) OVER ())[2:] AS ethnicities,
             list_sort(list(DISTINCT gender) FILTER (is_train) OVER ())[2:] AS genders,
             list_sort(list(DISTINCT is_hispanic) FILTER (is_train) OVER ())[2:] AS hispanic_flags
      FROM (SELECT *, term_code < 'B23C' AS is_train FROM feature_table))
