-- Payment totals per applicant over all delivered rows.
SELECT SK_ID_CURR, COUNT(*) AS payment_rows,
       COALESCE(SUM(AMT_INSTALMENT), 0) AS instalment_total, COALESCE(SUM(AMT_PAYMENT), 0) AS payment_total,
       COUNT(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS late_rows,
       MAX(DAYS_ENTRY_PAYMENT) AS last_payment_day
FROM installments_payments GROUP BY SK_ID_CURR
