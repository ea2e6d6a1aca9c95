-- Time recipe over the whole payment history of loans with an instalment due in the last 18 or 36 months.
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
), recent AS (
    SELECT SK_ID_PREV, MAX(DAYS_INSTALMENT) AS newest_due FROM installments_payments GROUP BY SK_ID_PREV
), rows AS (SELECT b.*, r.newest_due FROM behaviour b LEFT JOIN recent r USING (SK_ID_PREV)), w AS (
    SELECT SK_ID_CURR,
        COUNT(*) FILTER (WHERE newest_due >= -540) AS n18,
        MIN(DAYS_ENTRY_PAYMENT) FILTER (WHERE newest_due >= -540) AS INS_18M_DAYS_ENTRY_PAYMENT_MIN,
        MAX(DAYS_ENTRY_PAYMENT) FILTER (WHERE newest_due >= -540) AS INS_18M_DAYS_ENTRY_PAYMENT_MAX,
        AVG(DAYS_ENTRY_PAYMENT) FILTER (WHERE newest_due >= -540) AS INS_18M_DAYS_ENTRY_PAYMENT_MEAN,
        MIN(AMT_INSTALMENT) FILTER (WHERE newest_due >= -540) AS INS_18M_AMT_INSTALMENT_MIN,
        MAX(AMT_INSTALMENT) FILTER (WHERE newest_due >= -540) AS INS_18M_AMT_INSTALMENT_MAX,
        AVG(AMT_INSTALMENT) FILTER (WHERE newest_due >= -540) AS INS_18M_AMT_INSTALMENT_MEAN,
        COALESCE(SUM(AMT_INSTALMENT) FILTER (WHERE newest_due >= -540), 0) AS s_INS_18M_AMT_INSTALMENT_SUM,
        MIN(AMT_PAYMENT) FILTER (WHERE newest_due >= -540) AS INS_18M_AMT_PAYMENT_MIN,
        MAX(AMT_PAYMENT) FILTER (WHERE newest_due >= -540) AS INS_18M_AMT_PAYMENT_MAX,
        AVG(AMT_PAYMENT) FILTER (WHERE newest_due >= -540) AS INS_18M_AMT_PAYMENT_MEAN,
        COALESCE(SUM(AMT_PAYMENT) FILTER (WHERE newest_due >= -540), 0) AS s_INS_18M_AMT_PAYMENT_SUM,
        MAX(DPD) FILTER (WHERE newest_due >= -540) AS INS_18M_DPD_MAX,
        AVG(DPD) FILTER (WHERE newest_due >= -540) AS INS_18M_DPD_MEAN,
        VAR_SAMP(DPD) FILTER (WHERE newest_due >= -540) AS INS_18M_DPD_VAR,
        MAX(DBD) FILTER (WHERE newest_due >= -540) AS INS_18M_DBD_MAX,
        AVG(DBD) FILTER (WHERE newest_due >= -540) AS INS_18M_DBD_MEAN,
        VAR_SAMP(DBD) FILTER (WHERE newest_due >= -540) AS INS_18M_DBD_VAR,
        AVG(PAYMENT_DIFFERENCE) FILTER (WHERE newest_due >= -540) AS INS_18M_PAYMENT_DIFFERENCE_MEAN,
        AVG(PAYMENT_RATIO) FILTER (WHERE newest_due >= -540) AS INS_18M_PAYMENT_RATIO_MEAN,
        AVG(LATE_PAYMENT) FILTER (WHERE newest_due >= -540) AS INS_18M_LATE_PAYMENT_MEAN,
        AVG(SIGNIFICANT_LATE_PAYMENT) FILTER (WHERE newest_due >= -540) AS INS_18M_SIGNIFICANT_LATE_PAYMENT_MEAN,
        AVG(LATE_PAYMENT_RATIO) FILTER (WHERE newest_due >= -540) AS INS_18M_LATE_PAYMENT_RATIO_MEAN,
        AVG(DPD_7) FILTER (WHERE newest_due >= -540) AS INS_18M_DPD_7_MEAN,
        AVG(DPD_15) FILTER (WHERE newest_due >= -540) AS INS_18M_DPD_15_MEAN,
        COUNT(*) FILTER (WHERE newest_due >= -1080) AS n36,
        MIN(DAYS_ENTRY_PAYMENT) FILTER (WHERE newest_due >= -1080) AS INS_36M_DAYS_ENTRY_PAYMENT_MIN,
        MAX(DAYS_ENTRY_PAYMENT) FILTER (WHERE newest_due >= -1080) AS INS_36M_DAYS_ENTRY_PAYMENT_MAX,
        AVG(DAYS_ENTRY_PAYMENT) FILTER (WHERE newest_due >= -1080) AS INS_36M_DAYS_ENTRY_PAYMENT_MEAN,
        MIN(AMT_INSTALMENT) FILTER (WHERE newest_due >= -1080) AS INS_36M_AMT_INSTALMENT_MIN,
        MAX(AMT_INSTALMENT) FILTER (WHERE newest_due >= -1080) AS INS_36M_AMT_INSTALMENT_MAX,
        AVG(AMT_INSTALMENT) FILTER (WHERE newest_due >= -1080) AS INS_36M_AMT_INSTALMENT_MEAN,
        COALESCE(SUM(AMT_INSTALMENT) FILTER (WHERE newest_due >= -1080), 0) AS s_INS_36M_AMT_INSTALMENT_SUM,
        MIN(AMT_PAYMENT) FILTER (WHERE newest_due >= -1080) AS INS_36M_AMT_PAYMENT_MIN,
        MAX(AMT_PAYMENT) FILTER (WHERE newest_due >= -1080) AS INS_36M_AMT_PAYMENT_MAX,
        AVG(AMT_PAYMENT) FILTER (WHERE newest_due >= -1080) AS INS_36M_AMT_PAYMENT_MEAN,
        COALESCE(SUM(AMT_PAYMENT) FILTER (WHERE newest_due >= -1080), 0) AS s_INS_36M_AMT_PAYMENT_SUM,
        MAX(DPD) FILTER (WHERE newest_due >= -1080) AS INS_36M_DPD_MAX,
        AVG(DPD) FILTER (WHERE newest_due >= -1080) AS INS_36M_DPD_MEAN,
        VAR_SAMP(DPD) FILTER (WHERE newest_due >= -1080) AS INS_36M_DPD_VAR,
        MAX(DBD) FILTER (WHERE newest_due >= -1080) AS INS_36M_DBD_MAX,
        AVG(DBD) FILTER (WHERE newest_due >= -1080) AS INS_36M_DBD_MEAN,
        VAR_SAMP(DBD) FILTER (WHERE newest_due >= -1080) AS INS_36M_DBD_VAR,
        AVG(PAYMENT_DIFFERENCE) FILTER (WHERE newest_due >= -1080) AS INS_36M_PAYMENT_DIFFERENCE_MEAN,
        AVG(PAYMENT_RATIO) FILTER (WHERE newest_due >= -1080) AS INS_36M_PAYMENT_RATIO_MEAN,
        AVG(LATE_PAYMENT) FILTER (WHERE newest_due >= -1080) AS INS_36M_LATE_PAYMENT_MEAN,
        AVG(SIGNIFICANT_LATE_PAYMENT) FILTER (WHERE newest_due >= -1080) AS INS_36M_SIGNIFICANT_LATE_PAYMENT_MEAN,
        AVG(LATE_PAYMENT_RATIO) FILTER (WHERE newest_due >= -1080) AS INS_36M_LATE_PAYMENT_RATIO_MEAN,
        AVG(DPD_7) FILTER (WHERE newest_due >= -1080) AS INS_36M_DPD_7_MEAN,
        AVG(DPD_15) FILTER (WHERE newest_due >= -1080) AS INS_36M_DPD_15_MEAN
    FROM rows GROUP BY SK_ID_CURR
)
SELECT SK_ID_CURR,
    CASE WHEN n18 > 0 THEN n18 END AS INS_18M_SK_ID_PREV_SIZE,
    INS_18M_DAYS_ENTRY_PAYMENT_MIN,
    INS_18M_DAYS_ENTRY_PAYMENT_MAX,
    INS_18M_DAYS_ENTRY_PAYMENT_MEAN,
    INS_18M_AMT_INSTALMENT_MIN,
    INS_18M_AMT_INSTALMENT_MAX,
    INS_18M_AMT_INSTALMENT_MEAN,
    CASE WHEN n18 > 0 THEN s_INS_18M_AMT_INSTALMENT_SUM END AS INS_18M_AMT_INSTALMENT_SUM,
    INS_18M_AMT_PAYMENT_MIN,
    INS_18M_AMT_PAYMENT_MAX,
    INS_18M_AMT_PAYMENT_MEAN,
    CASE WHEN n18 > 0 THEN s_INS_18M_AMT_PAYMENT_SUM END AS INS_18M_AMT_PAYMENT_SUM,
    INS_18M_DPD_MAX,
    INS_18M_DPD_MEAN,
    INS_18M_DPD_VAR,
    INS_18M_DBD_MAX,
    INS_18M_DBD_MEAN,
    INS_18M_DBD_VAR,
    INS_18M_PAYMENT_DIFFERENCE_MEAN,
    INS_18M_PAYMENT_RATIO_MEAN,
    INS_18M_LATE_PAYMENT_MEAN,
    INS_18M_SIGNIFICANT_LATE_PAYMENT_MEAN,
    INS_18M_LATE_PAYMENT_RATIO_MEAN,
    INS_18M_DPD_7_MEAN,
    INS_18M_DPD_15_MEAN,
    CASE WHEN n36 > 0 THEN n36 END AS INS_36M_SK_ID_PREV_SIZE,
    INS_36M_DAYS_ENTRY_PAYMENT_MIN,
    INS_36M_DAYS_ENTRY_PAYMENT_MAX,
    INS_36M_DAYS_ENTRY_PAYMENT_MEAN,
    INS_36M_AMT_INSTALMENT_MIN,
    INS_36M_AMT_INSTALMENT_MAX,
    INS_36M_AMT_INSTALMENT_MEAN,
    CASE WHEN n36 > 0 THEN s_INS_36M_AMT_INSTALMENT_SUM END AS INS_36M_AMT_INSTALMENT_SUM,
    INS_36M_AMT_PAYMENT_MIN,
    INS_36M_AMT_PAYMENT_MAX,
    INS_36M_AMT_PAYMENT_MEAN,
    CASE WHEN n36 > 0 THEN s_INS_36M_AMT_PAYMENT_SUM END AS INS_36M_AMT_PAYMENT_SUM,
    INS_36M_DPD_MAX,
    INS_36M_DPD_MEAN,
    INS_36M_DPD_VAR,
    INS_36M_DBD_MAX,
    INS_36M_DBD_MEAN,
    INS_36M_DBD_VAR,
    INS_36M_PAYMENT_DIFFERENCE_MEAN,
    INS_36M_PAYMENT_RATIO_MEAN,
    INS_36M_LATE_PAYMENT_MEAN,
    INS_36M_SIGNIFICANT_LATE_PAYMENT_MEAN,
    INS_36M_LATE_PAYMENT_RATIO_MEAN,
    INS_36M_DPD_7_MEAN,
    INS_36M_DPD_15_MEAN
FROM w
