-- Each label with those of the student's three previous enrolled terms.
-- uses: withdrawal_labels
SELECT student_id, term_code, target,
       lag(target, 1) OVER terms AS withdrew_1,
       lag(target, 2) OVER terms AS withdrew_2,
       lag(target, 3) OVER terms AS withdrew_3
FROM withdrawal_labels
WHERE term_code IS NOT NULL
WINDOW terms AS (PARTITION BY student_id ORDER BY term_code)
