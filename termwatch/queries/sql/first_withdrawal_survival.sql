-- The share of each entering class without a withdrawal, by enrolled term.
-- uses: withdrawal_labels
SELECT *, product(1 - first_withdrawals / at_risk) OVER (PARTITION BY entry_term ORDER BY term_no)
          AS survival
FROM (
    SELECT entry_term, term_no, count(*) AS at_risk, sum(target)::BIGINT AS first_withdrawals,
           count(*) FILTER (target = 0 AND term_code = last_term) AS censored
    FROM (SELECT *, min(term_code) OVER student AS entry_term,
                 max(term_code) OVER student AS last_term,
                 min(term_code) FILTER (target = 1) OVER student AS first_withdrawal,
                 (row_number() OVER (student ORDER BY term_code))::INTEGER AS term_no
          FROM withdrawal_labels
          WHERE term_code IS NOT NULL
          WINDOW student AS (PARTITION BY student_id))
    WHERE term_code <= coalesce(first_withdrawal, last_term)
    GROUP BY entry_term, term_no
)
