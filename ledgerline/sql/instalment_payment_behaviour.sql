-- Row-level repayment measures of each payment row.
WITH grouped AS (
    SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, COALESCE(SUM(AMT_PAYMENT), 0) AS g
    FROM installments_payments GROUP BY SK_ID_PREV, NUM_INSTALMENT_NUMBER
), base AS (
    SELECT p.*, gr.g AS AMT_PAYMENT_GROUPED,
           CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT <= 0 THEN 0.0 ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS DPD,
           CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT <= 0 THEN 0.0 ELSE DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT END AS DBD,
           AMT_PAYMENT - AMT_INSTALMENT AS PAID_OVER_AMOUNT
    FROM installments_payments p
    LEFT JOIN grouped gr ON gr.SK_ID_PREV = p.SK_ID_PREV AND gr.NUM_INSTALMENT_NUMBER = p.NUM_INSTALMENT_NUMBER
), flags AS (
    SELECT *, AMT_INSTALMENT - AMT_PAYMENT_GROUPED AS PAYMENT_DIFFERENCE,
           AMT_INSTALMENT / NULLIF(AMT_PAYMENT_GROUPED, 0) AS PAYMENT_RATIO,
           CASE WHEN PAID_OVER_AMOUNT > 0 THEN 1 ELSE 0 END AS PAID_OVER,
           CASE WHEN DBD > 0 THEN 1 ELSE 0 END AS LATE_PAYMENT,
           CASE WHEN DPD > 7 THEN 1 ELSE 0 END AS DPD_7,
           CASE WHEN DPD > 15 THEN 1 ELSE 0 END AS DPD_15,
           CASE WHEN DBD > 0 THEN AMT_PAYMENT / NULLIF(AMT_INSTALMENT, 0) ELSE 0.0 END AS LATE_PAYMENT_RATIO
    FROM base
), behaviour AS (
    SELECT *, CASE WHEN LATE_PAYMENT_RATIO > 0.05 THEN 1 ELSE 0 END AS SIGNIFICANT_LATE_PAYMENT FROM flags
)
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT, AMT_INSTALMENT,
       AMT_PAYMENT, AMT_PAYMENT_GROUPED, PAYMENT_DIFFERENCE, PAYMENT_RATIO, PAID_OVER_AMOUNT, PAID_OVER,
       DPD, DBD, LATE_PAYMENT, LATE_PAYMENT_RATIO, SIGNIFICANT_LATE_PAYMENT, DPD_7, DPD_15
FROM behaviour
