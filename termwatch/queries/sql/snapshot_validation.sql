-- The checks that each snapshot row fails.
-- uses: feature_table
SELECT *, (has_missing + bad_age + bad_gpa + repeated_key = 0)::INTEGER AS is_valid
FROM (SELECT student_id, term_code, age, prior_cum_gpa,
             (list_count(to_json(feature_table) ->> '$.*') < 18)::INTEGER AS has_missing,
             (age < 14 OR age > 100)::INTEGER AS bad_age,
             coalesce(prior_cum_gpa < 0 OR prior_cum_gpa > 4, false)::INTEGER AS bad_gpa,
             (count(*) OVER (PARTITION BY student_id, term_code) > 1)::INTEGER AS repeated_key
      FROM feature_table)
