-- General recipe over all bureau loans of each applicant.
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
), l AS (SELECT loans.*, peers.* EXCLUDE (MONTHS_BALANCE_SIZE) FROM loans LEFT JOIN peers USING (MONTHS_BALANCE_SIZE))
SELECT SK_ID_CURR, COUNT(DISTINCT SK_ID_BUREAU) AS BUREAU_SK_ID_BUREAU_NUNIQUE,
    MIN(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MIN, MAX(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MAX, AVG(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MEAN,
    MIN(DAYS_CREDIT_ENDDATE) AS BUREAU_DAYS_CREDIT_ENDDATE_MIN, MAX(DAYS_CREDIT_ENDDATE) AS BUREAU_DAYS_CREDIT_ENDDATE_MAX,
    MAX(AMT_CREDIT_MAX_OVERDUE) AS BUREAU_AMT_CREDIT_MAX_OVERDUE_MAX, AVG(AMT_CREDIT_MAX_OVERDUE) AS BUREAU_AMT_CREDIT_MAX_OVERDUE_MEAN,
    MAX(AMT_CREDIT_SUM) AS BUREAU_AMT_CREDIT_SUM_MAX, AVG(AMT_CREDIT_SUM) AS BUREAU_AMT_CREDIT_SUM_MEAN,
    COALESCE(SUM(AMT_CREDIT_SUM), 0) AS BUREAU_AMT_CREDIT_SUM_SUM,
    MAX(AMT_CREDIT_SUM_DEBT) AS BUREAU_AMT_CREDIT_SUM_DEBT_MAX, AVG(AMT_CREDIT_SUM_DEBT) AS BUREAU_AMT_CREDIT_SUM_DEBT_MEAN,
    COALESCE(SUM(AMT_CREDIT_SUM_DEBT), 0) AS BUREAU_AMT_CREDIT_SUM_DEBT_SUM,
    MAX(AMT_CREDIT_SUM_OVERDUE) AS BUREAU_AMT_CREDIT_SUM_OVERDUE_MAX, AVG(AMT_CREDIT_SUM_OVERDUE) AS BUREAU_AMT_CREDIT_SUM_OVERDUE_MEAN,
    COALESCE(SUM(AMT_CREDIT_SUM_OVERDUE), 0) AS BUREAU_AMT_CREDIT_SUM_OVERDUE_SUM,
    AVG(AMT_ANNUITY) AS BUREAU_AMT_ANNUITY_MEAN,
    AVG(DEBT_CREDIT_DIFF) AS BUREAU_DEBT_CREDIT_DIFF_MEAN, COALESCE(SUM(DEBT_CREDIT_DIFF), 0) AS BUREAU_DEBT_CREDIT_DIFF_SUM,
    AVG(MONTHS_BALANCE_MEAN) AS BUREAU_MONTHS_BALANCE_MEAN_MEAN, VAR_SAMP(MONTHS_BALANCE_MEAN) AS BUREAU_MONTHS_BALANCE_MEAN_VAR,
    AVG(MONTHS_BALANCE_SIZE) AS BUREAU_MONTHS_BALANCE_SIZE_MEAN, COALESCE(SUM(MONTHS_BALANCE_SIZE), 0) AS BUREAU_MONTHS_BALANCE_SIZE_SUM,
    AVG(STATUS_0) AS BUREAU_STATUS_0_MEAN, AVG(STATUS_1) AS BUREAU_STATUS_1_MEAN,
    AVG(STATUS_12345) AS BUREAU_STATUS_12345_MEAN, AVG(STATUS_C) AS BUREAU_STATUS_C_MEAN, AVG(STATUS_X) AS BUREAU_STATUS_X_MEAN,
    AVG(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1.0 ELSE 0.0 END) AS BUREAU_CREDIT_ACTIVE_Active_MEAN,
    AVG(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN 1.0 ELSE 0.0 END) AS BUREAU_CREDIT_ACTIVE_Closed_MEAN,
    AVG(CASE WHEN CREDIT_ACTIVE = 'Sold' THEN 1.0 ELSE 0.0 END) AS BUREAU_CREDIT_ACTIVE_Sold_MEAN,
    AVG(CASE WHEN CREDIT_TYPE = 'Consumer credit' THEN 1.0 ELSE 0.0 END) AS BUREAU_CREDIT_TYPE_Consumer_credit_MEAN,
    AVG(CASE WHEN CREDIT_TYPE = 'Credit card' THEN 1.0 ELSE 0.0 END) AS BUREAU_CREDIT_TYPE_Credit_card_MEAN,
    AVG(CASE WHEN CREDIT_TYPE = 'Car loan' THEN 1.0 ELSE 0.0 END) AS BUREAU_CREDIT_TYPE_Car_loan_MEAN,
    AVG(CASE WHEN CREDIT_TYPE = 'Mortgage' THEN 1.0 ELSE 0.0 END) AS BUREAU_CREDIT_TYPE_Mortgage_MEAN,
    AVG(CASE WHEN CREDIT_TYPE = 'Microloan' THEN 1.0 ELSE 0.0 END) AS BUREAU_CREDIT_TYPE_Microloan_MEAN,
    AVG(LL_AMT_CREDIT_SUM_OVERDUE) AS BUREAU_LL_AMT_CREDIT_SUM_OVERDUE_MEAN,
    AVG(LL_DEBT_CREDIT_DIFF) AS BUREAU_LL_DEBT_CREDIT_DIFF_MEAN, AVG(LL_STATUS_12345) AS BUREAU_LL_STATUS_12345_MEAN
FROM l GROUP BY SK_ID_CURR
