-- The withdrawals known by each week, scaled up by the share known as early in earlier terms.
-- uses: known_withdrawals, term_starts
SELECT *, CASE WHEN past_share > 0 THEN least(known / past_share, student_count) END AS forecast
FROM (SELECT *, sum(known) OVER earlier / nullif(sum(withdrawn) OVER earlier, 0) AS past_share
      FROM (SELECT term_code, week_number, count(*) AS student_count,
                   count(*) FILTER (target = 1) AS withdrawn,
                   count(*) FILTER (withdrawn_on < term_start + 7 * week_number) AS known
            FROM known_withdrawals JOIN term_starts USING (term_code),
                 (SELECT range::INTEGER AS week_number FROM range(1, 17))
            WHERE regexp_full_match(term_code, 'B[0-9][0-9][CQ]')
              AND term_start + 7 * week_number <= DATE '2023-10-30'
            GROUP BY term_code, week_number)
      WINDOW earlier AS (PARTITION BY week_number ORDER BY term_code
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
