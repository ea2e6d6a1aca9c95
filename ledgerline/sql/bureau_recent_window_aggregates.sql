-- Time recipe over loans opened in the last 6, 12, 24 and 36 months.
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
), l AS (SELECT loans.*, peers.* EXCLUDE (MONTHS_BALANCE_SIZE) FROM loans LEFT JOIN peers USING (MONTHS_BALANCE_SIZE)), w AS (
    SELECT SK_ID_CURR,
        COUNT(*) FILTER (WHERE DAYS_CREDIT >= -180) AS n6,
        MAX(AMT_CREDIT_MAX_OVERDUE) FILTER (WHERE DAYS_CREDIT >= -180) AS BUREAU_LAST6M_AMT_CREDIT_MAX_OVERDUE_MAX,
        AVG(AMT_CREDIT_MAX_OVERDUE) FILTER (WHERE DAYS_CREDIT >= -180) AS BUREAU_LAST6M_AMT_CREDIT_MAX_OVERDUE_MEAN,
        AVG(AMT_CREDIT_SUM_OVERDUE) FILTER (WHERE DAYS_CREDIT >= -180) AS BUREAU_LAST6M_AMT_CREDIT_SUM_OVERDUE_MEAN,
        MAX(AMT_CREDIT_SUM) FILTER (WHERE DAYS_CREDIT >= -180) AS BUREAU_LAST6M_AMT_CREDIT_SUM_MAX,
        COALESCE(SUM(AMT_CREDIT_SUM) FILTER (WHERE DAYS_CREDIT >= -180), 0) AS s6a,
        AVG(AMT_CREDIT_SUM_DEBT) FILTER (WHERE DAYS_CREDIT >= -180) AS BUREAU_LAST6M_AMT_CREDIT_SUM_DEBT_MEAN,
        COALESCE(SUM(AMT_CREDIT_SUM_DEBT) FILTER (WHERE DAYS_CREDIT >= -180), 0) AS s6b,
        AVG(DEBT_PERCENTAGE) FILTER (WHERE DAYS_CREDIT >= -180) AS BUREAU_LAST6M_DEBT_PERCENTAGE_MEAN,
        AVG(DEBT_CREDIT_DIFF) FILTER (WHERE DAYS_CREDIT >= -180) AS BUREAU_LAST6M_DEBT_CREDIT_DIFF_MEAN,
        AVG(STATUS_0) FILTER (WHERE DAYS_CREDIT >= -180) AS BUREAU_LAST6M_STATUS_0_MEAN,
        AVG(STATUS_12345) FILTER (WHERE DAYS_CREDIT >= -180) AS BUREAU_LAST6M_STATUS_12345_MEAN,
        COUNT(*) FILTER (WHERE DAYS_CREDIT >= -360) AS n12,
        MAX(AMT_CREDIT_MAX_OVERDUE) FILTER (WHERE DAYS_CREDIT >= -360) AS BUREAU_LAST12M_AMT_CREDIT_MAX_OVERDUE_MAX,
        AVG(AMT_CREDIT_MAX_OVERDUE) FILTER (WHERE DAYS_CREDIT >= -360) AS BUREAU_LAST12M_AMT_CREDIT_MAX_OVERDUE_MEAN,
        AVG(AMT_CREDIT_SUM_OVERDUE) FILTER (WHERE DAYS_CREDIT >= -360) AS BUREAU_LAST12M_AMT_CREDIT_SUM_OVERDUE_MEAN,
        MAX(AMT_CREDIT_SUM) FILTER (WHERE DAYS_CREDIT >= -360) AS BUREAU_LAST12M_AMT_CREDIT_SUM_MAX,
        COALESCE(SUM(AMT_CREDIT_SUM) FILTER (WHERE DAYS_CREDIT >= -360), 0) AS s12a,
        AVG(AMT_CREDIT_SUM_DEBT) FILTER (WHERE DAYS_CREDIT >= -360) AS BUREAU_LAST12M_AMT_CREDIT_SUM_DEBT_MEAN,
        COALESCE(SUM(AMT_CREDIT_SUM_DEBT) FILTER (WHERE DAYS_CREDIT >= -360), 0) AS s12b,
        AVG(DEBT_PERCENTAGE) FILTER (WHERE DAYS_CREDIT >= -360) AS BUREAU_LAST12M_DEBT_PERCENTAGE_MEAN,
        AVG(DEBT_CREDIT_DIFF) FILTER (WHERE DAYS_CREDIT >= -360) AS BUREAU_LAST12M_DEBT_CREDIT_DIFF_MEAN,
        AVG(STATUS_0) FILTER (WHERE DAYS_CREDIT >= -360) AS BUREAU_LAST12M_STATUS_0_MEAN,
        AVG(STATUS_12345) FILTER (WHERE DAYS_CREDIT >= -360) AS BUREAU_LAST12M_STATUS_12345_MEAN,
        COUNT(*) FILTER (WHERE DAYS_CREDIT >= -720) AS n24,
        MAX(AMT_CREDIT_MAX_OVERDUE) FILTER (WHERE DAYS_CREDIT >= -720) AS BUREAU_LAST24M_AMT_CREDIT_MAX_OVERDUE_MAX,
        AVG(AMT_CREDIT_MAX_OVERDUE) FILTER (WHERE DAYS_CREDIT >= -720) AS BUREAU_LAST24M_AMT_CREDIT_MAX_OVERDUE_MEAN,
        AVG(AMT_CREDIT_SUM_OVERDUE) FILTER (WHERE DAYS_CREDIT >= -720) AS BUREAU_LAST24M_AMT_CREDIT_SUM_OVERDUE_MEAN,
        MAX(AMT_CREDIT_SUM) FILTER (WHERE DAYS_CREDIT >= -720) AS BUREAU_LAST24M_AMT_CREDIT_SUM_MAX,
        COALESCE(SUM(AMT_CREDIT_SUM) FILTER (WHERE DAYS_CREDIT >= -720), 0) AS s24a,
        AVG(AMT_CREDIT_SUM_DEBT) FILTER (WHERE DAYS_CREDIT >= -720) AS BUREAU_LAST24M_AMT_CREDIT_SUM_DEBT_MEAN,
        COALESCE(SUM(AMT_CREDIT_SUM_DEBT) FILTER (WHERE DAYS_CREDIT >= -720), 0) AS s24b,
        AVG(DEBT_PERCENTAGE) FILTER (WHERE DAYS_CREDIT >= -720) AS BUREAU_LAST24M_DEBT_PERCENTAGE_MEAN,
        AVG(DEBT_CREDIT_DIFF) FILTER (WHERE DAYS_CREDIT >= -720) AS BUREAU_LAST24M_DEBT_CREDIT_DIFF_MEAN,
        AVG(STATUS_0) FILTER (WHERE DAYS_CREDIT >= -720) AS BUREAU_LAST24M_STATUS_0_MEAN,
        AVG(STATUS_12345) FILTER (WHERE DAYS_CREDIT >= -720) AS BUREAU_LAST24M_STATUS_12345_MEAN,
        COUNT(*) FILTER (WHERE DAYS_CREDIT >= -1080) AS n36,
        MAX(AMT_CREDIT_MAX_OVERDUE) FILTER (WHERE DAYS_CREDIT >= -1080) AS BUREAU_LAST36M_AMT_CREDIT_MAX_OVERDUE_MAX,
        AVG(AMT_CREDIT_MAX_OVERDUE) FILTER (WHERE DAYS_CREDIT >= -1080) AS BUREAU_LAST36M_AMT_CREDIT_MAX_OVERDUE_MEAN,
        AVG(AMT_CREDIT_SUM_OVERDUE) FILTER (WHERE DAYS_CREDIT >= -1080) AS BUREAU_LAST36M_AMT_CREDIT_SUM_OVERDUE_MEAN,
        MAX(AMT_CREDIT_SUM) FILTER (WHERE DAYS_CREDIT >= -1080) AS BUREAU_LAST36M_AMT_CREDIT_SUM_MAX,
        COALESCE(SUM(AMT_CREDIT_SUM) FILTER (WHERE DAYS_CREDIT >= -1080), 0) AS s36a,
        AVG(AMT_CREDIT_SUM_DEBT) FILTER (WHERE DAYS_CREDIT >= -1080) AS BUREAU_LAST36M_AMT_CREDIT_SUM_DEBT_MEAN,
        COALESCE(SUM(AMT_CREDIT_SUM_DEBT) FILTER (WHERE DAYS_CREDIT >= -1080), 0) AS s36b,
        AVG(DEBT_PERCENTAGE) FILTER (WHERE DAYS_CREDIT >= -1080) AS BUREAU_LAST36M_DEBT_PERCENTAGE_MEAN,
        AVG(DEBT_CREDIT_DIFF) FILTER (WHERE DAYS_CREDIT >= -1080) AS BUREAU_LAST36M_DEBT_CREDIT_DIFF_MEAN,
        AVG(STATUS_0) FILTER (WHERE DAYS_CREDIT >= -1080) AS BUREAU_LAST36M_STATUS_0_MEAN,
        AVG(STATUS_12345) FILTER (WHERE DAYS_CREDIT >= -1080) AS BUREAU_LAST36M_STATUS_12345_MEAN
    FROM l GROUP BY SK_ID_CURR
)
SELECT SK_ID_CURR,
    BUREAU_LAST6M_AMT_CREDIT_MAX_OVERDUE_MAX,
    BUREAU_LAST6M_AMT_CREDIT_MAX_OVERDUE_MEAN,
    BUREAU_LAST6M_AMT_CREDIT_SUM_OVERDUE_MEAN,
    BUREAU_LAST6M_AMT_CREDIT_SUM_MAX,
    CASE WHEN n6 > 0 THEN s6a END AS BUREAU_LAST6M_AMT_CREDIT_SUM_SUM,
    BUREAU_LAST6M_AMT_CREDIT_SUM_DEBT_MEAN,
    CASE WHEN n6 > 0 THEN s6b END AS BUREAU_LAST6M_AMT_CREDIT_SUM_DEBT_SUM,
    BUREAU_LAST6M_DEBT_PERCENTAGE_MEAN,
    BUREAU_LAST6M_DEBT_CREDIT_DIFF_MEAN,
    BUREAU_LAST6M_STATUS_0_MEAN,
    BUREAU_LAST6M_STATUS_12345_MEAN,
    BUREAU_LAST12M_AMT_CREDIT_MAX_OVERDUE_MAX,
    BUREAU_LAST12M_AMT_CREDIT_MAX_OVERDUE_MEAN,
    BUREAU_LAST12M_AMT_CREDIT_SUM_OVERDUE_MEAN,
    BUREAU_LAST12M_AMT_CREDIT_SUM_MAX,
    CASE WHEN n12 > 0 THEN s12a END AS BUREAU_LAST12M_AMT_CREDIT_SUM_SUM,
    BUREAU_LAST12M_AMT_CREDIT_SUM_DEBT_MEAN,
    CASE WHEN n12 > 0 THEN s12b END AS BUREAU_LAST12M_AMT_CREDIT_SUM_DEBT_SUM,
    BUREAU_LAST12M_DEBT_PERCENTAGE_MEAN,
    BUREAU_LAST12M_DEBT_CREDIT_DIFF_MEAN,
    BUREAU_LAST12M_STATUS_0_MEAN,
    BUREAU_LAST12M_STATUS_12345_MEAN,
    BUREAU_LAST24M_AMT_CREDIT_MAX_OVERDUE_MAX,
    BUREAU_LAST24M_AMT_CREDIT_MAX_OVERDUE_MEAN,
    BUREAU_LAST24M_AMT_CREDIT_SUM_OVERDUE_MEAN,
    BUREAU_LAST24M_AMT_CREDIT_SUM_MAX,
    CASE WHEN n24 > 0 THEN s24a END AS BUREAU_LAST24M_AMT_CREDIT_SUM_SUM,
    BUREAU_LAST24M_AMT_CREDIT_SUM_DEBT_MEAN,
    CASE WHEN n24 > 0 THEN s24b END AS BUREAU_LAST24M_AMT_CREDIT_SUM_DEBT_SUM,
    BUREAU_LAST24M_DEBT_PERCENTAGE_MEAN,
    BUREAU_LAST24M_DEBT_CREDIT_DIFF_MEAN,
    BUREAU_LAST24M_STATUS_0_MEAN,
    BUREAU_LAST24M_STATUS_12345_MEAN,
    BUREAU_LAST36M_AMT_CREDIT_MAX_OVERDUE_MAX,
    BUREAU_LAST36M_AMT_CREDIT_MAX_OVERDUE_MEAN,
    BUREAU_LAST36M_AMT_CREDIT_SUM_OVERDUE_MEAN,
    BUREAU_LAST36M_AMT_CREDIT_SUM_MAX,
    CASE WHEN n36 > 0 THEN s36a END AS BUREAU_LAST36M_AMT_CREDIT_SUM_SUM,
    BUREAU_LAST36M_AMT_CREDIT_SUM_DEBT_MEAN,
    CASE WHEN n36 > 0 THEN s36b END AS BUREAU_LAST36M_AMT_CREDIT_SUM_DEBT_SUM,
    BUREAU_LAST36M_DEBT_PERCENTAGE_MEAN,
    BUREAU_LAST36M_DEBT_CREDIT_DIFF_MEAN,
    BUREAU_LAST36M_STATUS_0_MEAN,
    BUREAU_LAST36M_STATUS_12345_MEAN
FROM w
