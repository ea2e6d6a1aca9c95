-- Payment recipe over all rows of each applicant.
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
SELECT SK_ID_CURR, COUNT(*) AS INS_SK_ID_PREV_SIZE, COUNT(DISTINCT SK_ID_PREV) AS INS_SK_ID_PREV_NUNIQUE,
    MIN(DAYS_ENTRY_PAYMENT) AS INS_DAYS_ENTRY_PAYMENT_MIN, MAX(DAYS_ENTRY_PAYMENT) AS INS_DAYS_ENTRY_PAYMENT_MAX,
    AVG(DAYS_ENTRY_PAYMENT) AS INS_DAYS_ENTRY_PAYMENT_MEAN,
    MIN(AMT_INSTALMENT) AS INS_AMT_INSTALMENT_MIN, MAX(AMT_INSTALMENT) AS INS_AMT_INSTALMENT_MAX,
    AVG(AMT_INSTALMENT) AS INS_AMT_INSTALMENT_MEAN, COALESCE(SUM(AMT_INSTALMENT), 0) AS INS_AMT_INSTALMENT_SUM,
    MIN(AMT_PAYMENT) AS INS_AMT_PAYMENT_MIN, MAX(AMT_PAYMENT) AS INS_AMT_PAYMENT_MAX,
    AVG(AMT_PAYMENT) AS INS_AMT_PAYMENT_MEAN, COALESCE(SUM(AMT_PAYMENT), 0) AS INS_AMT_PAYMENT_SUM,
    MAX(DPD) AS INS_DPD_MAX, AVG(DPD) AS INS_DPD_MEAN, VAR_SAMP(DPD) AS INS_DPD_VAR,
    MAX(DBD) AS INS_DBD_MAX, AVG(DBD) AS INS_DBD_MEAN, VAR_SAMP(DBD) AS INS_DBD_VAR,
    AVG(PAYMENT_DIFFERENCE) AS INS_PAYMENT_DIFFERENCE_MEAN, AVG(PAYMENT_RATIO) AS INS_PAYMENT_RATIO_MEAN,
    AVG(LATE_PAYMENT) AS INS_LATE_PAYMENT_MEAN, SUM(LATE_PAYMENT) AS INS_LATE_PAYMENT_SUM,
    AVG(SIGNIFICANT_LATE_PAYMENT) AS INS_SIGNIFICANT_LATE_PAYMENT_MEAN,
    SUM(SIGNIFICANT_LATE_PAYMENT) AS INS_SIGNIFICANT_LATE_PAYMENT_SUM,
    AVG(LATE_PAYMENT_RATIO) AS INS_LATE_PAYMENT_RATIO_MEAN, AVG(DPD_7) AS INS_DPD_7_MEAN,
    AVG(DPD_15) AS INS_DPD_15_MEAN, AVG(PAID_OVER) AS INS_PAID_OVER_MEAN
FROM behaviour GROUP BY SK_ID_CURR
