-- Row-level card measures.
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE,
       AMT_BALANCE / NULLIF(AMT_CREDIT_LIMIT_ACTUAL, 0) AS LIMIT_USE,
       AMT_PAYMENT_CURRENT / NULLIF(AMT_INST_MIN_REGULARITY, 0) AS PAYMENT_DIV_MIN,
       AMT_DRAWINGS_ATM_CURRENT / NULLIF(AMT_CREDIT_LIMIT_ACTUAL, 0) AS DRAWING_LIMIT_RATIO,
       CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END AS LATE_PAYMENT,
       AMT_RECIVABLE AS AMT_RECEIVABLE
FROM credit_card_balance
