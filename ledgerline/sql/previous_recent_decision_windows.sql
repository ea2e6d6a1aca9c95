-- Time recipe over prior applications decided in the last 6, 12 and 24 months.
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
        COUNT(*) FILTER (WHERE DAYS_DECISION >= -180) AS n_0,
        COALESCE(SUM(AMT_CREDIT) FILTER (WHERE DAYS_DECISION >= -180), 0) AS s_0_1,
        AVG(AMT_ANNUITY) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_AMT_ANNUITY_MEAN,
        MAX(AMT_ANNUITY) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_AMT_ANNUITY_MAX,
        AVG(SIMPLE_INTERESTS) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_SIMPLE_INTERESTS_MEAN,
        MAX(SIMPLE_INTERESTS) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_SIMPLE_INTERESTS_MAX,
        MIN(DAYS_DECISION) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_DAYS_DECISION_MIN,
        AVG(DAYS_DECISION) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_DAYS_DECISION_MEAN,
        MIN(DAYS_LAST_DUE_1ST_VERSION) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_DAYS_LAST_DUE_1ST_VERSION_MIN,
        MAX(DAYS_LAST_DUE_1ST_VERSION) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_DAYS_LAST_DUE_1ST_VERSION_MAX,
        AVG(DAYS_LAST_DUE_1ST_VERSION) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_DAYS_LAST_DUE_1ST_VERSION_MEAN,
        MIN(APPLICATION_CREDIT_DIFF) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_APPLICATION_CREDIT_DIFF_MIN,
        MIN(APPLICATION_CREDIT_RATIO) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_APPLICATION_CREDIT_RATIO_MIN,
        MAX(APPLICATION_CREDIT_RATIO) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_APPLICATION_CREDIT_RATIO_MAX,
        AVG(APPLICATION_CREDIT_RATIO) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_APPLICATION_CREDIT_RATIO_MEAN,
        AVG(CASE WHEN NAME_CONTRACT_TYPE = 'Consumer loans' THEN 1.0 ELSE 0.0 END) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_NAME_CONTRACT_TYPE_Consumer_loans_MEAN,
        AVG(CASE WHEN NAME_CONTRACT_TYPE = 'Cash loans' THEN 1.0 ELSE 0.0 END) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_NAME_CONTRACT_TYPE_Cash_loans_MEAN,
        AVG(CASE WHEN NAME_CONTRACT_TYPE = 'Revolving loans' THEN 1.0 ELSE 0.0 END) FILTER (WHERE DAYS_DECISION >= -180) AS PREV_LAST6M_NAME_CONTRACT_TYPE_Revolving_loans_MEAN,
        COUNT(*) FILTER (WHERE DAYS_DECISION >= -360) AS n_1,
        COALESCE(SUM(AMT_CREDIT) FILTER (WHERE DAYS_DECISION >= -360), 0) AS s_1_1,
        AVG(AMT_ANNUITY) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_AMT_ANNUITY_MEAN,
        MAX(AMT_ANNUITY) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_AMT_ANNUITY_MAX,
        AVG(SIMPLE_INTERESTS) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_SIMPLE_INTERESTS_MEAN,
        MAX(SIMPLE_INTERESTS) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_SIMPLE_INTERESTS_MAX,
        MIN(DAYS_DECISION) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_DAYS_DECISION_MIN,
        AVG(DAYS_DECISION) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_DAYS_DECISION_MEAN,
        MIN(DAYS_LAST_DUE_1ST_VERSION) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_DAYS_LAST_DUE_1ST_VERSION_MIN,
        MAX(DAYS_LAST_DUE_1ST_VERSION) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_DAYS_LAST_DUE_1ST_VERSION_MAX,
        AVG(DAYS_LAST_DUE_1ST_VERSION) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_DAYS_LAST_DUE_1ST_VERSION_MEAN,
        MIN(APPLICATION_CREDIT_DIFF) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_APPLICATION_CREDIT_DIFF_MIN,
        MIN(APPLICATION_CREDIT_RATIO) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_APPLICATION_CREDIT_RATIO_MIN,
        MAX(APPLICATION_CREDIT_RATIO) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_APPLICATION_CREDIT_RATIO_MAX,
        AVG(APPLICATION_CREDIT_RATIO) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_APPLICATION_CREDIT_RATIO_MEAN,
        AVG(CASE WHEN NAME_CONTRACT_TYPE = 'Consumer loans' THEN 1.0 ELSE 0.0 END) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_NAME_CONTRACT_TYPE_Consumer_loans_MEAN,
        AVG(CASE WHEN NAME_CONTRACT_TYPE = 'Cash loans' THEN 1.0 ELSE 0.0 END) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_NAME_CONTRACT_TYPE_Cash_loans_MEAN,
        AVG(CASE WHEN NAME_CONTRACT_TYPE = 'Revolving loans' THEN 1.0 ELSE 0.0 END) FILTER (WHERE DAYS_DECISION >= -360) AS PREV_LAST12M_NAME_CONTRACT_TYPE_Revolving_loans_MEAN,
        COUNT(*) FILTER (WHERE DAYS_DECISION >= -720) AS n_2,
        COALESCE(SUM(AMT_CREDIT) FILTER (WHERE DAYS_DECISION >= -720), 0) AS s_2_1,
        AVG(AMT_ANNUITY) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_AMT_ANNUITY_MEAN,
        MAX(AMT_ANNUITY) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_AMT_ANNUITY_MAX,
        AVG(SIMPLE_INTERESTS) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_SIMPLE_INTERESTS_MEAN,
        MAX(SIMPLE_INTERESTS) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_SIMPLE_INTERESTS_MAX,
        MIN(DAYS_DECISION) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_DAYS_DECISION_MIN,
        AVG(DAYS_DECISION) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_DAYS_DECISION_MEAN,
        MIN(DAYS_LAST_DUE_1ST_VERSION) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_DAYS_LAST_DUE_1ST_VERSION_MIN,
        MAX(DAYS_LAST_DUE_1ST_VERSION) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_DAYS_LAST_DUE_1ST_VERSION_MAX,
        AVG(DAYS_LAST_DUE_1ST_VERSION) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_DAYS_LAST_DUE_1ST_VERSION_MEAN,
        MIN(APPLICATION_CREDIT_DIFF) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_APPLICATION_CREDIT_DIFF_MIN,
        MIN(APPLICATION_CREDIT_RATIO) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_APPLICATION_CREDIT_RATIO_MIN,
        MAX(APPLICATION_CREDIT_RATIO) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_APPLICATION_CREDIT_RATIO_MAX,
        AVG(APPLICATION_CREDIT_RATIO) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_APPLICATION_CREDIT_RATIO_MEAN,
        AVG(CASE WHEN NAME_CONTRACT_TYPE = 'Consumer loans' THEN 1.0 ELSE 0.0 END) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_NAME_CONTRACT_TYPE_Consumer_loans_MEAN,
        AVG(CASE WHEN NAME_CONTRACT_TYPE = 'Cash loans' THEN 1.0 ELSE 0.0 END) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_NAME_CONTRACT_TYPE_Cash_loans_MEAN,
        AVG(CASE WHEN NAME_CONTRACT_TYPE = 'Revolving loans' THEN 1.0 ELSE 0.0 END) FILTER (WHERE DAYS_DECISION >= -720) AS PREV_LAST24M_NAME_CONTRACT_TYPE_Revolving_loans_MEAN
    FROM cleared GROUP BY SK_ID_CURR
)
SELECT SK_ID_CURR,
    CASE WHEN n_0 > 0 THEN s_0_1 END AS PREV_LAST6M_AMT_CREDIT_SUM,
    PREV_LAST6M_AMT_ANNUITY_MEAN,
    PREV_LAST6M_AMT_ANNUITY_MAX,
    PREV_LAST6M_SIMPLE_INTERESTS_MEAN,
    PREV_LAST6M_SIMPLE_INTERESTS_MAX,
    PREV_LAST6M_DAYS_DECISION_MIN,
    PREV_LAST6M_DAYS_DECISION_MEAN,
    PREV_LAST6M_DAYS_LAST_DUE_1ST_VERSION_MIN,
    PREV_LAST6M_DAYS_LAST_DUE_1ST_VERSION_MAX,
    PREV_LAST6M_DAYS_LAST_DUE_1ST_VERSION_MEAN,
    PREV_LAST6M_APPLICATION_CREDIT_DIFF_MIN,
    PREV_LAST6M_APPLICATION_CREDIT_RATIO_MIN,
    PREV_LAST6M_APPLICATION_CREDIT_RATIO_MAX,
    PREV_LAST6M_APPLICATION_CREDIT_RATIO_MEAN,
    PREV_LAST6M_NAME_CONTRACT_TYPE_Consumer_loans_MEAN,
    PREV_LAST6M_NAME_CONTRACT_TYPE_Cash_loans_MEAN,
    PREV_LAST6M_NAME_CONTRACT_TYPE_Revolving_loans_MEAN,
    CASE WHEN n_1 > 0 THEN s_1_1 END AS PREV_LAST12M_AMT_CREDIT_SUM,
    PREV_LAST12M_AMT_ANNUITY_MEAN,
    PREV_LAST12M_AMT_ANNUITY_MAX,
    PREV_LAST12M_SIMPLE_INTERESTS_MEAN,
    PREV_LAST12M_SIMPLE_INTERESTS_MAX,
    PREV_LAST12M_DAYS_DECISION_MIN,
    PREV_LAST12M_DAYS_DECISION_MEAN,
    PREV_LAST12M_DAYS_LAST_DUE_1ST_VERSION_MIN,
    PREV_LAST12M_DAYS_LAST_DUE_1ST_VERSION_MAX,
    PREV_LAST12M_DAYS_LAST_DUE_1ST_VERSION_MEAN,
    PREV_LAST12M_APPLICATION_CREDIT_DIFF_MIN,
    PREV_LAST12M_APPLICATION_CREDIT_RATIO_MIN,
    PREV_LAST12M_APPLICATION_CREDIT_RATIO_MAX,
    PREV_LAST12M_APPLICATION_CREDIT_RATIO_MEAN,
    PREV_LAST12M_NAME_CONTRACT_TYPE_Consumer_loans_MEAN,
    PREV_LAST12M_NAME_CONTRACT_TYPE_Cash_loans_MEAN,
    PREV_LAST12M_NAME_CONTRACT_TYPE_Revolving_loans_MEAN,
    CASE WHEN n_2 > 0 THEN s_2_1 END AS PREV_LAST24M_AMT_CREDIT_SUM,
    PREV_LAST24M_AMT_ANNUITY_MEAN,
    PREV_LAST24M_AMT_ANNUITY_MAX,
    PREV_LAST24M_SIMPLE_INTERESTS_MEAN,
    PREV_LAST24M_SIMPLE_INTERESTS_MAX,
    PREV_LAST24M_DAYS_DECISION_MIN,
    PREV_LAST24M_DAYS_DECISION_MEAN,
    PREV_LAST24M_DAYS_LAST_DUE_1ST_VERSION_MIN,
    PREV_LAST24M_DAYS_LAST_DUE_1ST_VERSION_MAX,
    PREV_LAST24M_DAYS_LAST_DUE_1ST_VERSION_MEAN,
    PREV_LAST24M_APPLICATION_CREDIT_DIFF_MIN,
    PREV_LAST24M_APPLICATION_CREDIT_RATIO_MIN,
    PREV_LAST24M_APPLICATION_CREDIT_RATIO_MAX,
    PREV_LAST24M_APPLICATION_CREDIT_RATIO_MEAN,
    PREV_LAST24M_NAME_CONTRACT_TYPE_Consumer_loans_MEAN,
    PREV_LAST24M_NAME_CONTRACT_TYPE_Cash_loans_MEAN,
    PREV_LAST24M_NAME_CONTRACT_TYPE_Revolving_loans_MEAN
FROM w
