-- Mean, median and spread of thirteen measures among applications with the same exact credit/annuity ratio.
WITH bb AS (
    SELECT SK_ID_BUREAU, COUNT(*) AS MONTHS_BALANCE_SIZE, AVG(MONTHS_BALANCE) AS MONTHS_BALANCE_MEAN,
           AVG(CASE WHEN STATUS = '0' THEN 1.0 ELSE 0.0 END) AS STATUS_0,
           AVG(CASE WHEN STATUS = '1' THEN 1.0 ELSE 0.0 END) AS STATUS_1,
           AVG(CASE WHEN STATUS = 'C' THEN 1.0 ELSE 0.0 END) AS STATUS_C,
           AVG(CASE WHEN STATUS = 'X' THEN 1.0 ELSE 0.0 END) AS STATUS_X,
           AVG(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1.0 ELSE 0.0 END) AS STATUS_12345
    FROM bureau_balance GROUP BY SK_ID_BUREAU
), loans AS (
    SELECT b.*, bb.MONTHS_BALANCE_SIZE, bb.MONTHS_BALANCE_MEAN, bb.STATUS_0, bb.STATUS_1, bb.STATUS_C,
           bb.STATUS_X, bb.STATUS_12345,
           b.AMT_CREDIT_SUM / NULLIF(b.AMT_CREDIT_SUM_DEBT, 0) AS DEBT_PERCENTAGE,
           b.AMT_CREDIT_SUM - b.AMT_CREDIT_SUM_DEBT AS DEBT_CREDIT_DIFF,
           b.AMT_CREDIT_SUM / NULLIF(b.AMT_ANNUITY, 0) AS CREDIT_TO_ANNUITY_RATIO,
           b.DAYS_CREDIT_ENDDATE - b.DAYS_ENDDATE_FACT AS ENDDATE_DIF
    FROM bureau b LEFT JOIN bb USING (SK_ID_BUREAU)
), peers AS (
    SELECT MONTHS_BALANCE_SIZE, AVG(AMT_CREDIT_SUM_OVERDUE) AS LL_AMT_CREDIT_SUM_OVERDUE,
           AVG(DEBT_CREDIT_DIFF) AS LL_DEBT_CREDIT_DIFF, AVG(STATUS_12345) AS LL_STATUS_12345
    FROM loans WHERE MONTHS_BALANCE_SIZE IS NOT NULL GROUP BY MONTHS_BALANCE_SIZE
), l AS (SELECT loans.*, peers.* EXCLUDE (MONTHS_BALANCE_SIZE) FROM loans LEFT JOIN peers USING (MONTHS_BALANCE_SIZE)),
prev AS (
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
),
grouped AS (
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
),
apps AS (
    SELECT SK_ID_CURR, CODE_GENDER, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH,
           DAYS_EMPLOYED, DAYS_REGISTRATION, HOUR_APPR_PROCESS_START, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3
    FROM application_train
    UNION ALL
    SELECT SK_ID_CURR, CODE_GENDER, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH,
           DAYS_EMPLOYED, DAYS_REGISTRATION, HOUR_APPR_PROCESS_START, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3
    FROM application_test
), clean AS (
    SELECT * REPLACE (NULLIF(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED) FROM apps
    WHERE (CODE_GENDER IS NULL OR CODE_GENDER <> 'XNA') AND AMT_INCOME_TOTAL < 20000000
), b AS (
    SELECT SK_ID_CURR, AVG(AMT_CREDIT_SUM) AS b_credit_mean, AVG(AMT_ANNUITY) AS b_annuity_mean,
           AVG(DAYS_CREDIT) AS b_days_mean,
           CASE WHEN COUNT(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0
                THEN COALESCE(SUM(AMT_CREDIT_SUM) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0) END AS ba_credit_sum,
           AVG(DAYS_CREDIT) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS ba_days_mean
    FROM l GROUP BY SK_ID_CURR
), ap AS (
    SELECT SK_ID_CURR, MIN(AMT_CREDIT) AS c_min, MAX(AMT_CREDIT) AS c_max, AVG(AMT_CREDIT) AS c_mean,
           MAX(AMT_ANNUITY) AS a_max, AVG(AMT_ANNUITY) AS a_mean, MAX(CREDIT_TO_ANNUITY_RATIO) AS cta_max,
           AVG(CREDIT_TO_ANNUITY_RATIO) AS cta_mean, AVG(DAYS_DECISION) AS dd_mean, AVG(CNT_PAYMENT) AS cnt_mean
    FROM prev WHERE NAME_CONTRACT_STATUS = 'Approved' GROUP BY SK_ID_CURR
), pv AS (SELECT SK_ID_CURR, AVG(HOUR_APPR_PROCESS_START) AS hour_mean FROM cleared GROUP BY SK_ID_CURR),
i AS (
    SELECT SK_ID_CURR, MIN(AMT_PAYMENT) AS p_min, MAX(AMT_PAYMENT) AS p_max, AVG(AMT_PAYMENT) AS p_mean,
           MAX(DAYS_ENTRY_PAYMENT) AS entry_max
    FROM behaviour GROUP BY SK_ID_CURR
), x AS (
    SELECT c.*, c.AMT_CREDIT / NULLIF(c.AMT_ANNUITY, 0) AS cta_now,
           b.*, ap.*, pv.*, i.*
    FROM clean c LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN ap USING (SK_ID_CURR)
    LEFT JOIN pv USING (SK_ID_CURR) LEFT JOIN i USING (SK_ID_CURR)
), y AS (
    SELECT SK_ID_CURR, cta_now,
    EXT_SOURCE_1 AS m_EXT_SOURCE_1,
    EXT_SOURCE_2 AS m_EXT_SOURCE_2,
    EXT_SOURCE_3 AS m_EXT_SOURCE_3,
    ba_days_mean AS m_BUREAU_ACTIVE_DAYS_CREDIT_MEAN,
    cnt_mean AS m_APPROVED_CNT_PAYMENT_MEAN,
    EXT_SOURCE_1 * EXT_SOURCE_2 * EXT_SOURCE_3 AS m_EXT_SOURCES_PROD,
    AMT_CREDIT / NULLIF(AMT_GOODS_PRICE, 0) AS m_CREDIT_TO_GOODS_RATIO,
    entry_max AS m_INS_DAYS_ENTRY_PAYMENT_MAX,
    DAYS_EMPLOYED / NULLIF(DAYS_BIRTH, 0) AS m_EMPLOYED_TO_BIRTH_RATIO,
    list_avg(list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda v: v IS NOT NULL)) AS m_EXT_SOURCES_MEAN,
    DAYS_REGISTRATION AS m_DAYS_REGISTRATION,
    DAYS_EMPLOYED AS m_DAYS_EMPLOYED,
    DAYS_BIRTH AS m_DAYS_BIRTH
    FROM x
), g AS (
    SELECT cta_now,
    AVG(m_EXT_SOURCE_1) AS CTAR_EXT_SOURCE_1_MEAN, quantile_cont(m_EXT_SOURCE_1, 0.5) AS CTAR_EXT_SOURCE_1_MEDIAN, STDDEV_SAMP(m_EXT_SOURCE_1) AS CTAR_EXT_SOURCE_1_STD,
    AVG(m_EXT_SOURCE_2) AS CTAR_EXT_SOURCE_2_MEAN, quantile_cont(m_EXT_SOURCE_2, 0.5) AS CTAR_EXT_SOURCE_2_MEDIAN, STDDEV_SAMP(m_EXT_SOURCE_2) AS CTAR_EXT_SOURCE_2_STD,
    AVG(m_EXT_SOURCE_3) AS CTAR_EXT_SOURCE_3_MEAN, quantile_cont(m_EXT_SOURCE_3, 0.5) AS CTAR_EXT_SOURCE_3_MEDIAN, STDDEV_SAMP(m_EXT_SOURCE_3) AS CTAR_EXT_SOURCE_3_STD,
    AVG(m_BUREAU_ACTIVE_DAYS_CREDIT_MEAN) AS CTAR_BUREAU_ACTIVE_DAYS_CREDIT_MEAN_MEAN, quantile_cont(m_BUREAU_ACTIVE_DAYS_CREDIT_MEAN, 0.5) AS CTAR_BUREAU_ACTIVE_DAYS_CREDIT_MEAN_MEDIAN, STDDEV_SAMP(m_BUREAU_ACTIVE_DAYS_CREDIT_MEAN) AS CTAR_BUREAU_ACTIVE_DAYS_CREDIT_MEAN_STD,
    AVG(m_APPROVED_CNT_PAYMENT_MEAN) AS CTAR_APPROVED_CNT_PAYMENT_MEAN_MEAN, quantile_cont(m_APPROVED_CNT_PAYMENT_MEAN, 0.5) AS CTAR_APPROVED_CNT_PAYMENT_MEAN_MEDIAN, STDDEV_SAMP(m_APPROVED_CNT_PAYMENT_MEAN) AS CTAR_APPROVED_CNT_PAYMENT_MEAN_STD,
    AVG(m_EXT_SOURCES_PROD) AS CTAR_EXT_SOURCES_PROD_MEAN, quantile_cont(m_EXT_SOURCES_PROD, 0.5) AS CTAR_EXT_SOURCES_PROD_MEDIAN, STDDEV_SAMP(m_EXT_SOURCES_PROD) AS CTAR_EXT_SOURCES_PROD_STD,
    AVG(m_CREDIT_TO_GOODS_RATIO) AS CTAR_CREDIT_TO_GOODS_RATIO_MEAN, quantile_cont(m_CREDIT_TO_GOODS_RATIO, 0.5) AS CTAR_CREDIT_TO_GOODS_RATIO_MEDIAN, STDDEV_SAMP(m_CREDIT_TO_GOODS_RATIO) AS CTAR_CREDIT_TO_GOODS_RATIO_STD,
    AVG(m_INS_DAYS_ENTRY_PAYMENT_MAX) AS CTAR_INS_DAYS_ENTRY_PAYMENT_MAX_MEAN, quantile_cont(m_INS_DAYS_ENTRY_PAYMENT_MAX, 0.5) AS CTAR_INS_DAYS_ENTRY_PAYMENT_MAX_MEDIAN, STDDEV_SAMP(m_INS_DAYS_ENTRY_PAYMENT_MAX) AS CTAR_INS_DAYS_ENTRY_PAYMENT_MAX_STD,
    AVG(m_EMPLOYED_TO_BIRTH_RATIO) AS CTAR_EMPLOYED_TO_BIRTH_RATIO_MEAN, quantile_cont(m_EMPLOYED_TO_BIRTH_RATIO, 0.5) AS CTAR_EMPLOYED_TO_BIRTH_RATIO_MEDIAN, STDDEV_SAMP(m_EMPLOYED_TO_BIRTH_RATIO) AS CTAR_EMPLOYED_TO_BIRTH_RATIO_STD,
    AVG(m_EXT_SOURCES_MEAN) AS CTAR_EXT_SOURCES_MEAN_MEAN, quantile_cont(m_EXT_SOURCES_MEAN, 0.5) AS CTAR_EXT_SOURCES_MEAN_MEDIAN, STDDEV_SAMP(m_EXT_SOURCES_MEAN) AS CTAR_EXT_SOURCES_MEAN_STD,
    AVG(m_DAYS_REGISTRATION) AS CTAR_DAYS_REGISTRATION_MEAN, quantile_cont(m_DAYS_REGISTRATION, 0.5) AS CTAR_DAYS_REGISTRATION_MEDIAN, STDDEV_SAMP(m_DAYS_REGISTRATION) AS CTAR_DAYS_REGISTRATION_STD,
    AVG(m_DAYS_EMPLOYED) AS CTAR_DAYS_EMPLOYED_MEAN, quantile_cont(m_DAYS_EMPLOYED, 0.5) AS CTAR_DAYS_EMPLOYED_MEDIAN, STDDEV_SAMP(m_DAYS_EMPLOYED) AS CTAR_DAYS_EMPLOYED_STD,
    AVG(m_DAYS_BIRTH) AS CTAR_DAYS_BIRTH_MEAN, quantile_cont(m_DAYS_BIRTH, 0.5) AS CTAR_DAYS_BIRTH_MEDIAN, STDDEV_SAMP(m_DAYS_BIRTH) AS CTAR_DAYS_BIRTH_STD
    FROM y WHERE cta_now IS NOT NULL GROUP BY cta_now
)
SELECT y.SK_ID_CURR,
    g.CTAR_EXT_SOURCE_1_MEAN,
    g.CTAR_EXT_SOURCE_1_MEDIAN,
    g.CTAR_EXT_SOURCE_1_STD,
    g.CTAR_EXT_SOURCE_2_MEAN,
    g.CTAR_EXT_SOURCE_2_MEDIAN,
    g.CTAR_EXT_SOURCE_2_STD,
    g.CTAR_EXT_SOURCE_3_MEAN,
    g.CTAR_EXT_SOURCE_3_MEDIAN,
    g.CTAR_EXT_SOURCE_3_STD,
    g.CTAR_BUREAU_ACTIVE_DAYS_CREDIT_MEAN_MEAN,
    g.CTAR_BUREAU_ACTIVE_DAYS_CREDIT_MEAN_MEDIAN,
    g.CTAR_BUREAU_ACTIVE_DAYS_CREDIT_MEAN_STD,
    g.CTAR_APPROVED_CNT_PAYMENT_MEAN_MEAN,
    g.CTAR_APPROVED_CNT_PAYMENT_MEAN_MEDIAN,
    g.CTAR_APPROVED_CNT_PAYMENT_MEAN_STD,
    g.CTAR_EXT_SOURCES_PROD_MEAN,
    g.CTAR_EXT_SOURCES_PROD_MEDIAN,
    g.CTAR_EXT_SOURCES_PROD_STD,
    g.CTAR_CREDIT_TO_GOODS_RATIO_MEAN,
    g.CTAR_CREDIT_TO_GOODS_RATIO_MEDIAN,
    g.CTAR_CREDIT_TO_GOODS_RATIO_STD,
    g.CTAR_INS_DAYS_ENTRY_PAYMENT_MAX_MEAN,
    g.CTAR_INS_DAYS_ENTRY_PAYMENT_MAX_MEDIAN,
    g.CTAR_INS_DAYS_ENTRY_PAYMENT_MAX_STD,
    g.CTAR_EMPLOYED_TO_BIRTH_RATIO_MEAN,
    g.CTAR_EMPLOYED_TO_BIRTH_RATIO_MEDIAN,
    g.CTAR_EMPLOYED_TO_BIRTH_RATIO_STD,
    g.CTAR_EXT_SOURCES_MEAN_MEAN,
    g.CTAR_EXT_SOURCES_MEAN_MEDIAN,
    g.CTAR_EXT_SOURCES_MEAN_STD,
    g.CTAR_DAYS_REGISTRATION_MEAN,
    g.CTAR_DAYS_REGISTRATION_MEDIAN,
    g.CTAR_DAYS_REGISTRATION_STD,
    g.CTAR_DAYS_EMPLOYED_MEAN,
    g.CTAR_DAYS_EMPLOYED_MEDIAN,
    g.CTAR_DAYS_EMPLOYED_STD,
    g.CTAR_DAYS_BIRTH_MEAN,
    g.CTAR_DAYS_BIRTH_MEDIAN,
    g.CTAR_DAYS_BIRTH_STD
FROM y LEFT JOIN g ON g.cta_now = y.cta_now
