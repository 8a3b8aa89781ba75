-- Who returned in the next term, later or not at all, by term and label.
-- uses: withdrawal_labels
WITH attended AS (
    SELECT *, list(term_code) OVER (PARTITION BY student_id) AS all_terms,
           CASE term_code[4] WHEN 'C' THEN term_code[1:3] || 'Q'
                ELSE printf('B%02dC', TRY_CAST(term_code[2:3] AS INTEGER) + 1) END AS next_term
    FROM withdrawal_labels
    WHERE regexp_full_match(term_code, 'B[0-9]{2}[CQ]')
)
SELECT term_code, target, count(*) AS student_count,
       count(*) FILTER (list_contains(all_terms, next_term)) AS returned_next,
       count(*) FILTER (NOT list_contains(all_terms, next_term) AND list_max(all_terms) > term_code)
           AS returned_later,
       student_count - returned_next - returned_later AS not_returned,
       returned_next / student_count AS persistence_rate
FROM attended
WHERE term_code < 'B23Q'
GROUP BY term_code, target
