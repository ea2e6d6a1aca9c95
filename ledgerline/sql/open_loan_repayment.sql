-- Approved, still-open loans with what was due and paid so far.
WITH paid AS (
    SELECT SK_ID_PREV, COALESCE(SUM(AMT_INSTALMENT), 0) AS due, COALESCE(SUM(AMT_PAYMENT), 0) AS paid
    FROM installments_payments GROUP BY SK_ID_PREV
)
SELECT p.SK_ID_PREV, p.SK_ID_CURR, p.AMT_CREDIT, x.due AS AMT_INSTALMENT, x.paid AS AMT_PAYMENT,
       x.due - x.paid AS INSTALMENT_PAYMENT_DIFF, p.AMT_CREDIT - x.paid AS REMAINING_DEBT,
       x.paid / NULLIF(p.AMT_CREDIT, 0) AS REPAYMENT_RATIO
FROM previous_application p LEFT JOIN paid x USING (SK_ID_PREV)
WHERE p.NAME_CONTRACT_STATUS = 'Approved' AND p.DAYS_LAST_DUE = 365243
