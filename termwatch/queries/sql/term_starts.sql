-- The earliest start of the terms that share a code.
SELECT term_code, min(term_start_date) AS term_start FROM term_calendar GROUP BY term_code
