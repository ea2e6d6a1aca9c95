-- General recipe over all prior applications of each applicant (sentinels cleared).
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
)
SELECT SK_ID_CURR, COUNT(DISTINCT SK_ID_PREV) AS PREV_SK_ID_PREV_NUNIQUE,
    MIN(AMT_ANNUITY) AS PREV_AMT_ANNUITY_MIN, MAX(AMT_ANNUITY) AS PREV_AMT_ANNUITY_MAX, AVG(AMT_ANNUITY) AS PREV_AMT_ANNUITY_MEAN,
    MAX(AMT_DOWN_PAYMENT) AS PREV_AMT_DOWN_PAYMENT_MAX, AVG(AMT_DOWN_PAYMENT) AS PREV_AMT_DOWN_PAYMENT_MEAN,
    MIN(HOUR_APPR_PROCESS_START) AS PREV_HOUR_APPR_PROCESS_START_MIN, MAX(HOUR_APPR_PROCESS_START) AS PREV_HOUR_APPR_PROCESS_START_MAX,
    AVG(HOUR_APPR_PROCESS_START) AS PREV_HOUR_APPR_PROCESS_START_MEAN,
    MAX(RATE_DOWN_PAYMENT) AS PREV_RATE_DOWN_PAYMENT_MAX, AVG(RATE_DOWN_PAYMENT) AS PREV_RATE_DOWN_PAYMENT_MEAN,
    MIN(DAYS_DECISION) AS PREV_DAYS_DECISION_MIN, MAX(DAYS_DECISION) AS PREV_DAYS_DECISION_MAX, AVG(DAYS_DECISION) AS PREV_DAYS_DECISION_MEAN,
    MAX(CNT_PAYMENT) AS PREV_CNT_PAYMENT_MAX, AVG(CNT_PAYMENT) AS PREV_CNT_PAYMENT_MEAN,
    MAX(DAYS_TERMINATION) AS PREV_DAYS_TERMINATION_MAX,
    AVG(CREDIT_TO_ANNUITY_RATIO) AS PREV_CREDIT_TO_ANNUITY_RATIO_MEAN, MAX(CREDIT_TO_ANNUITY_RATIO) AS PREV_CREDIT_TO_ANNUITY_RATIO_MAX,
    MIN(APPLICATION_CREDIT_DIFF) AS PREV_APPLICATION_CREDIT_DIFF_MIN, MAX(APPLICATION_CREDIT_DIFF) AS PREV_APPLICATION_CREDIT_DIFF_MAX,
    AVG(APPLICATION_CREDIT_DIFF) AS PREV_APPLICATION_CREDIT_DIFF_MEAN,
    MIN(APPLICATION_CREDIT_RATIO) AS PREV_APPLICATION_CREDIT_RATIO_MIN, MAX(APPLICATION_CREDIT_RATIO) AS PREV_APPLICATION_CREDIT_RATIO_MAX,
    AVG(APPLICATION_CREDIT_RATIO) AS PREV_APPLICATION_CREDIT_RATIO_MEAN, VAR_SAMP(APPLICATION_CREDIT_RATIO) AS PREV_APPLICATION_CREDIT_RATIO_VAR,
    AVG(DOWN_PAYMENT_TO_CREDIT) AS PREV_DOWN_PAYMENT_TO_CREDIT_MEAN
FROM cleared GROUP BY SK_ID_CURR
