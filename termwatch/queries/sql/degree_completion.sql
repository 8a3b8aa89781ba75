-- The share of each entering class with a degree within two, three and four years.
-- uses: background_features, withdrawal_labels
SELECT term_code AS entry_term, is_first_generation, target AS withdrew_first, horizon_years,
       count(*) AS entrants, count(*) FILTER (graduated) AS graduates,
       graduates / entrants AS completion_rate
FROM (SELECT *, EXISTS (FROM degrees JOIN students s USING (student_uid)
                        WHERE s.student_id = entrant.student_id AND awarded_on >= term_start
                          AND awarded_on < term_start + 365 * horizon_years) AS graduated
      FROM (FROM background_features
            WHERE is_first_term = 1
            QUALIFY term_code = min(term_code) OVER (PARTITION BY student_id)) entrant
      JOIN withdrawal_labels USING (student_id, term_code),
           (VALUES (2), (3), (4)) horizons(horizon_years)
      WHERE term_start + 365 * horizon_years <= DATE '2023-10-30')
GROUP BY term_code, is_first_generation, target, horizon_years
