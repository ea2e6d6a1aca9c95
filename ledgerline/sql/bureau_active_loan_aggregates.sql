-- Recipe over each applicant's active bureau loans; NULL when it has none.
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
), l AS (SELECT loans.*, peers.* EXCLUDE (MONTHS_BALANCE_SIZE) FROM loans LEFT JOIN peers USING (MONTHS_BALANCE_SIZE)), active AS (
    SELECT SK_ID_CURR, COUNT(*) AS n,
        MAX(DAYS_CREDIT) AS a1, AVG(DAYS_CREDIT) AS a2, MIN(DAYS_CREDIT_ENDDATE) AS a3, MAX(DAYS_CREDIT_ENDDATE) AS a4,
        MAX(AMT_CREDIT_MAX_OVERDUE) AS a5, AVG(AMT_CREDIT_MAX_OVERDUE) AS a6, MAX(AMT_CREDIT_SUM) AS a7,
        COALESCE(SUM(AMT_CREDIT_SUM), 0) AS a8, AVG(AMT_CREDIT_SUM_DEBT) AS a9, COALESCE(SUM(AMT_CREDIT_SUM_DEBT), 0) AS a10,
        MAX(AMT_CREDIT_SUM_OVERDUE) AS a11, AVG(AMT_CREDIT_SUM_OVERDUE) AS a12, MIN(DAYS_CREDIT_UPDATE) AS a13,
        AVG(DAYS_CREDIT_UPDATE) AS a14, AVG(DEBT_PERCENTAGE) AS a15, AVG(DEBT_CREDIT_DIFF) AS a16,
        AVG(CREDIT_TO_ANNUITY_RATIO) AS a17, AVG(MONTHS_BALANCE_MEAN) AS a18, VAR_SAMP(MONTHS_BALANCE_MEAN) AS a19,
        AVG(MONTHS_BALANCE_SIZE) AS a20, COALESCE(SUM(MONTHS_BALANCE_SIZE), 0) AS a21
    FROM l WHERE CREDIT_ACTIVE = 'Active' GROUP BY SK_ID_CURR
)
SELECT k.SK_ID_CURR, a1 AS BUREAU_ACTIVE_DAYS_CREDIT_MAX, a2 AS BUREAU_ACTIVE_DAYS_CREDIT_MEAN,
    a3 AS BUREAU_ACTIVE_DAYS_CREDIT_ENDDATE_MIN, a4 AS BUREAU_ACTIVE_DAYS_CREDIT_ENDDATE_MAX,
    a5 AS BUREAU_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MAX, a6 AS BUREAU_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MEAN,
    a7 AS BUREAU_ACTIVE_AMT_CREDIT_SUM_MAX, a8 AS BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM,
    a9 AS BUREAU_ACTIVE_AMT_CREDIT_SUM_DEBT_MEAN, a10 AS BUREAU_ACTIVE_AMT_CREDIT_SUM_DEBT_SUM,
    a11 AS BUREAU_ACTIVE_AMT_CREDIT_SUM_OVERDUE_MAX, a12 AS BUREAU_ACTIVE_AMT_CREDIT_SUM_OVERDUE_MEAN,
    a13 AS BUREAU_ACTIVE_DAYS_CREDIT_UPDATE_MIN, a14 AS BUREAU_ACTIVE_DAYS_CREDIT_UPDATE_MEAN,
    a15 AS BUREAU_ACTIVE_DEBT_PERCENTAGE_MEAN, a16 AS BUREAU_ACTIVE_DEBT_CREDIT_DIFF_MEAN,
    a17 AS BUREAU_ACTIVE_CREDIT_TO_ANNUITY_RATIO_MEAN, a18 AS BUREAU_ACTIVE_MONTHS_BALANCE_MEAN_MEAN,
    a19 AS BUREAU_ACTIVE_MONTHS_BALANCE_MEAN_VAR, a20 AS BUREAU_ACTIVE_MONTHS_BALANCE_SIZE_MEAN,
    a21 AS BUREAU_ACTIVE_MONTHS_BALANCE_SIZE_SUM
FROM (SELECT DISTINCT SK_ID_CURR FROM bureau) k LEFT JOIN active USING (SK_ID_CURR)
