-- Per term, how many withdrawals an absence alert announced, and how many days ahead.
-- uses: dated_enrollments, absence_alerts
SELECT term_code, count(*) AS seats, count(*) FILTER (target = 1) AS withdrawals,
       count(alert_date) AS alerts, count(alert_date) FILTER (target = 0) AS false_alerts,
       count(*) FILTER (alert_date < withdrawn_on) AS warned,
       count(*) FILTER (alert_date >= withdrawn_on) AS too_late,
       median(withdrawn_on - alert_date) FILTER (alert_date < withdrawn_on) AS median_lead_days
FROM (SELECT student_uid, term_code, offer_id, max(target) AS target,
             min(withdrawn_on) AS withdrawn_on
      FROM dated_enrollments
      WHERE offer_id IS NOT NULL
      GROUP BY student_uid, term_code, offer_id)
LEFT JOIN absence_alerts USING (student_uid, offer_id)
GROUP BY term_code
