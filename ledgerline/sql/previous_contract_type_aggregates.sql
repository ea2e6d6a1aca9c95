-- Loan-type recipe over consumer and cash prior applications (sentinels cleared).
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
), w AS (
    SELECT SK_ID_CURR,
        COUNT(*) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS n_0,
        COALESCE(SUM(AMT_CREDIT) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans'), 0) AS s_0_1,
        AVG(AMT_ANNUITY) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_Consumer_AMT_ANNUITY_MEAN,
        MAX(AMT_ANNUITY) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_Consumer_AMT_ANNUITY_MAX,
        MIN(SIMPLE_INTERESTS) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_Consumer_SIMPLE_INTERESTS_MIN,
        AVG(SIMPLE_INTERESTS) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_Consumer_SIMPLE_INTERESTS_MEAN,
        MAX(SIMPLE_INTERESTS) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_Consumer_SIMPLE_INTERESTS_MAX,
        VAR_SAMP(SIMPLE_INTERESTS) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_Consumer_SIMPLE_INTERESTS_VAR,
        MIN(APPLICATION_CREDIT_DIFF) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_Consumer_APPLICATION_CREDIT_DIFF_MIN,
        VAR_SAMP(APPLICATION_CREDIT_DIFF) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_Consumer_APPLICATION_CREDIT_DIFF_VAR,
        MIN(APPLICATION_CREDIT_RATIO) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_Consumer_APPLICATION_CREDIT_RATIO_MIN,
        MAX(APPLICATION_CREDIT_RATIO) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_Consumer_APPLICATION_CREDIT_RATIO_MAX,
        AVG(APPLICATION_CREDIT_RATIO) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_Consumer_APPLICATION_CREDIT_RATIO_MEAN,
        MAX(DAYS_DECISION) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_Consumer_DAYS_DECISION_MAX,
        MAX(DAYS_LAST_DUE_1ST_VERSION) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_Consumer_DAYS_LAST_DUE_1ST_VERSION_MAX,
        AVG(DAYS_LAST_DUE_1ST_VERSION) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_Consumer_DAYS_LAST_DUE_1ST_VERSION_MEAN,
        AVG(CNT_PAYMENT) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_Consumer_CNT_PAYMENT_MEAN,
        COUNT(*) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS n_1,
        COALESCE(SUM(AMT_CREDIT) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans'), 0) AS s_1_1,
        AVG(AMT_ANNUITY) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_AMT_ANNUITY_MEAN,
        MAX(AMT_ANNUITY) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_AMT_ANNUITY_MAX,
        MIN(SIMPLE_INTERESTS) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_SIMPLE_INTERESTS_MIN,
        AVG(SIMPLE_INTERESTS) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_SIMPLE_INTERESTS_MEAN,
        MAX(SIMPLE_INTERESTS) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_SIMPLE_INTERESTS_MAX,
        VAR_SAMP(SIMPLE_INTERESTS) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_SIMPLE_INTERESTS_VAR,
        MIN(APPLICATION_CREDIT_DIFF) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_APPLICATION_CREDIT_DIFF_MIN,
        VAR_SAMP(APPLICATION_CREDIT_DIFF) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_APPLICATION_CREDIT_DIFF_VAR,
        MIN(APPLICATION_CREDIT_RATIO) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_APPLICATION_CREDIT_RATIO_MIN,
        MAX(APPLICATION_CREDIT_RATIO) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_APPLICATION_CREDIT_RATIO_MAX,
        AVG(APPLICATION_CREDIT_RATIO) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_APPLICATION_CREDIT_RATIO_MEAN,
        MAX(DAYS_DECISION) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_DAYS_DECISION_MAX,
        MAX(DAYS_LAST_DUE_1ST_VERSION) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_DAYS_LAST_DUE_1ST_VERSION_MAX,
        AVG(DAYS_LAST_DUE_1ST_VERSION) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_DAYS_LAST_DUE_1ST_VERSION_MEAN,
        AVG(CNT_PAYMENT) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_CNT_PAYMENT_MEAN
    FROM cleared GROUP BY SK_ID_CURR
)
SELECT SK_ID_CURR,
    CASE WHEN n_0 > 0 THEN s_0_1 END AS PREV_Consumer_AMT_CREDIT_SUM,
    PREV_Consumer_AMT_ANNUITY_MEAN,
    PREV_Consumer_AMT_ANNUITY_MAX,
    PREV_Consumer_SIMPLE_INTERESTS_MIN,
    PREV_Consumer_SIMPLE_INTERESTS_MEAN,
    PREV_Consumer_SIMPLE_INTERESTS_MAX,
    PREV_Consumer_SIMPLE_INTERESTS_VAR,
    PREV_Consumer_APPLICATION_CREDIT_DIFF_MIN,
    PREV_Consumer_APPLICATION_CREDIT_DIFF_VAR,
    PREV_Consumer_APPLICATION_CREDIT_RATIO_MIN,
    PREV_Consumer_APPLICATION_CREDIT_RATIO_MAX,
    PREV_Consumer_APPLICATION_CREDIT_RATIO_MEAN,
    PREV_Consumer_DAYS_DECISION_MAX,
    PREV_Consumer_DAYS_LAST_DUE_1ST_VERSION_MAX,
    PREV_Consumer_DAYS_LAST_DUE_1ST_VERSION_MEAN,
    PREV_Consumer_CNT_PAYMENT_MEAN,
    CASE WHEN n_1 > 0 THEN s_1_1 END AS PREV_Cash_AMT_CREDIT_SUM,
    PREV_Cash_AMT_ANNUITY_MEAN,
    PREV_Cash_AMT_ANNUITY_MAX,
    PREV_Cash_SIMPLE_INTERESTS_MIN,
    PREV_Cash_SIMPLE_INTERESTS_MEAN,
    PREV_Cash_SIMPLE_INTERESTS_MAX,
    PREV_Cash_SIMPLE_INTERESTS_VAR,
    PREV_Cash_APPLICATION_CREDIT_DIFF_MIN,
    PREV_Cash_APPLICATION_CREDIT_DIFF_VAR,
    PREV_Cash_APPLICATION_CREDIT_RATIO_MIN,
    PREV_Cash_APPLICATION_CREDIT_RATIO_MAX,
    PREV_Cash_APPLICATION_CREDIT_RATIO_MEAN,
    PREV_Cash_DAYS_DECISION_MAX,
    PREV_Cash_DAYS_LAST_DUE_1ST_VERSION_MAX,
    PREV_Cash_DAYS_LAST_DUE_1ST_VERSION_MEAN,
    PREV_Cash_CNT_PAYMENT_MEAN
FROM w
