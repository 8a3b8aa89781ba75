-- Terms of any year and season, except few-week terms and those with an odd code.
SELECT term_id, term_code
FROM term_calendar
WHERE length(rtrim(term_code, ' ')) = 4 AND NOT contains(lower(term_name), 'wk')
