-- Means of exposure and arrears measures over loans with the same monthly-history length.
WITH bb AS (
    SELECT SK_ID_BUREAU, COUNT(*) AS n,
           AVG(CASE WHEN STATUS = '0' THEN 1.0 ELSE 0.0 END) AS s0,
           AVG(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1.0 ELSE 0.0 END) AS s12345
    FROM bureau_balance GROUP BY SK_ID_BUREAU
), loans AS (
    SELECT b.*, bb.n, bb.s0, bb.s12345,
           b.AMT_CREDIT_SUM / NULLIF(b.AMT_CREDIT_SUM_DEBT, 0) AS dp,
           b.AMT_CREDIT_SUM - b.AMT_CREDIT_SUM_DEBT AS dcd
    FROM bureau b JOIN bb USING (SK_ID_BUREAU)
)
SELECT n AS MONTHS_BALANCE_SIZE, AVG(AMT_CREDIT_MAX_OVERDUE) AS LL_AMT_CREDIT_MAX_OVERDUE,
       AVG(AMT_CREDIT_SUM_OVERDUE) AS LL_AMT_CREDIT_SUM_OVERDUE, AVG(AMT_CREDIT_SUM) AS LL_AMT_CREDIT_SUM,
       AVG(AMT_CREDIT_SUM_DEBT) AS LL_AMT_CREDIT_SUM_DEBT, AVG(dp) AS LL_DEBT_PERCENTAGE,
       AVG(dcd) AS LL_DEBT_CREDIT_DIFF, AVG(s0) AS LL_STATUS_0, AVG(s12345) AS LL_STATUS_12345
FROM loans GROUP BY n
