-- Recipe over prior applications that had a payment after its due day.
WITH prev AS (
    SELECT *,
        AMT_APPLICATION - AMT_CREDIT AS APPLICATION_CREDIT_DIFF,
        AMT_APPLICATION / NULLIF(AMT_CREDIT, 0) AS APPLICATION_CREDIT_RATIO,
        AMT_CREDIT / NULLIF(AMT_ANNUITY, 0) AS CREDIT_TO_ANNUITY_RATIO,
        AMT_DOWN_PAYMENT / NULLIF(AMT_CREDIT, 0) AS DOWN_PAYMENT_TO_CREDIT,
        (AMT_ANNUITY * CNT_PAYMENT / NULLIF(AMT_CREDIT, 0) - 1) / NULLIF(CNT_PAYMENT, 0) AS SIMPLE_INTERESTS
    FROM previous_application
), cleared AS (
    SELECT * REPLACE (NULLIF(DAYS_FIRST_DRAWING, 365243) AS DAYS_FIRST_DRAWING,
                      NULLIF(DAYS_FIRST_DUE, 365243) AS DAYS_FIRST_DUE,
                      NULLIF(DAYS_LAST_DUE_1ST_VERSION, 365243) AS DAYS_LAST_DUE_1ST_VERSION,
                      NULLIF(DAYS_LAST_DUE, 365243) AS DAYS_LAST_DUE,
                      NULLIF(DAYS_TERMINATION, 365243) AS DAYS_TERMINATION)
    FROM prev
), late AS (SELECT DISTINCT SK_ID_PREV FROM installments_payments WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT)
SELECT SK_ID_CURR,
    MIN(DAYS_DECISION) AS PREV_LATE_DAYS_DECISION_MIN, MAX(DAYS_DECISION) AS PREV_LATE_DAYS_DECISION_MAX,
    AVG(DAYS_DECISION) AS PREV_LATE_DAYS_DECISION_MEAN,
    MIN(DAYS_LAST_DUE_1ST_VERSION) AS PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MIN,
    MAX(DAYS_LAST_DUE_1ST_VERSION) AS PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MAX,
    AVG(DAYS_LAST_DUE_1ST_VERSION) AS PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MEAN,
    MIN(APPLICATION_CREDIT_DIFF) AS PREV_LATE_APPLICATION_CREDIT_DIFF_MIN,
    AVG(CASE WHEN NAME_CONTRACT_TYPE = 'Consumer loans' THEN 1.0 ELSE 0.0 END) AS PREV_LATE_NAME_CONTRACT_TYPE_Consumer_loans_MEAN,
    AVG(CASE WHEN NAME_CONTRACT_TYPE = 'Cash loans' THEN 1.0 ELSE 0.0 END) AS PREV_LATE_NAME_CONTRACT_TYPE_Cash_loans_MEAN,
    AVG(CASE WHEN NAME_CONTRACT_TYPE = 'Revolving loans' THEN 1.0 ELSE 0.0 END) AS PREV_LATE_NAME_CONTRACT_TYPE_Revolving_loans_MEAN
FROM cleared WHERE SK_ID_PREV IN (SELECT SK_ID_PREV FROM late) GROUP BY SK_ID_CURR
