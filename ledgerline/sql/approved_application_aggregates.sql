-- Recipe over approved prior applications; day columns keep the 365243 sentinel as a value.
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
SELECT SK_ID_CURR, COUNT(DISTINCT SK_ID_PREV) AS APPROVED_SK_ID_PREV_NUNIQUE,
    MIN(AMT_ANNUITY) AS APPROVED_AMT_ANNUITY_MIN, MAX(AMT_ANNUITY) AS APPROVED_AMT_ANNUITY_MAX, AVG(AMT_ANNUITY) AS APPROVED_AMT_ANNUITY_MEAN,
    MIN(AMT_CREDIT) AS APPROVED_AMT_CREDIT_MIN, MAX(AMT_CREDIT) AS APPROVED_AMT_CREDIT_MAX, AVG(AMT_CREDIT) AS APPROVED_AMT_CREDIT_MEAN,
    MAX(AMT_DOWN_PAYMENT) AS APPROVED_AMT_DOWN_PAYMENT_MAX, MAX(AMT_GOODS_PRICE) AS APPROVED_AMT_GOODS_PRICE_MAX,
    MIN(HOUR_APPR_PROCESS_START) AS APPROVED_HOUR_APPR_PROCESS_START_MIN, MAX(HOUR_APPR_PROCESS_START) AS APPROVED_HOUR_APPR_PROCESS_START_MAX,
    MIN(DAYS_DECISION) AS APPROVED_DAYS_DECISION_MIN, AVG(DAYS_DECISION) AS APPROVED_DAYS_DECISION_MEAN,
    MAX(CNT_PAYMENT) AS APPROVED_CNT_PAYMENT_MAX, AVG(CNT_PAYMENT) AS APPROVED_CNT_PAYMENT_MEAN,
    AVG(DAYS_TERMINATION) AS APPROVED_DAYS_TERMINATION_MEAN,
    AVG(CREDIT_TO_ANNUITY_RATIO) AS APPROVED_CREDIT_TO_ANNUITY_RATIO_MEAN, MAX(CREDIT_TO_ANNUITY_RATIO) AS APPROVED_CREDIT_TO_ANNUITY_RATIO_MAX,
    MAX(APPLICATION_CREDIT_DIFF) AS APPROVED_APPLICATION_CREDIT_DIFF_MAX,
    MIN(APPLICATION_CREDIT_RATIO) AS APPROVED_APPLICATION_CREDIT_RATIO_MIN, MAX(APPLICATION_CREDIT_RATIO) AS APPROVED_APPLICATION_CREDIT_RATIO_MAX,
    AVG(APPLICATION_CREDIT_RATIO) AS APPROVED_APPLICATION_CREDIT_RATIO_MEAN,
    MAX(DAYS_FIRST_DRAWING) AS APPROVED_DAYS_FIRST_DRAWING_MAX, AVG(DAYS_FIRST_DRAWING) AS APPROVED_DAYS_FIRST_DRAWING_MEAN,
    MIN(DAYS_FIRST_DUE) AS APPROVED_DAYS_FIRST_DUE_MIN, AVG(DAYS_FIRST_DUE) AS APPROVED_DAYS_FIRST_DUE_MEAN,
    MIN(DAYS_LAST_DUE_1ST_VERSION) AS APPROVED_DAYS_LAST_DUE_1ST_VERSION_MIN, MAX(DAYS_LAST_DUE_1ST_VERSION) AS APPROVED_DAYS_LAST_DUE_1ST_VERSION_MAX,
    AVG(DAYS_LAST_DUE_1ST_VERSION) AS APPROVED_DAYS_LAST_DUE_1ST_VERSION_MEAN,
    MAX(DAYS_LAST_DUE) AS APPROVED_DAYS_LAST_DUE_MAX, AVG(DAYS_LAST_DUE) AS APPROVED_DAYS_LAST_DUE_MEAN,
    MIN(DAYS_LAST_DUE_1ST_VERSION - DAYS_LAST_DUE) AS APPROVED_DAYS_LAST_DUE_DIFF_MIN,
    MAX(DAYS_LAST_DUE_1ST_VERSION - DAYS_LAST_DUE) AS APPROVED_DAYS_LAST_DUE_DIFF_MAX,
    AVG(DAYS_LAST_DUE_1ST_VERSION - DAYS_LAST_DUE) AS APPROVED_DAYS_LAST_DUE_DIFF_MEAN,
    MIN(SIMPLE_INTERESTS) AS APPROVED_SIMPLE_INTERESTS_MIN, MAX(SIMPLE_INTERESTS) AS APPROVED_SIMPLE_INTERESTS_MAX,
    AVG(SIMPLE_INTERESTS) AS APPROVED_SIMPLE_INTERESTS_MEAN
FROM prev WHERE NAME_CONTRACT_STATUS = 'Approved' GROUP BY SK_ID_CURR
