-- Derived measures of each bureau loan with its monthly-status summary.
WITH bb AS (
    SELECT SK_ID_BUREAU, COUNT(*) AS n, AVG(MONTHS_BALANCE) AS mean_month,
           AVG(CASE WHEN STATUS = '0' THEN 1.0 ELSE 0.0 END) AS s0,
           AVG(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1.0 ELSE 0.0 END) AS s12345
    FROM bureau_balance GROUP BY SK_ID_BUREAU
)
SELECT b.SK_ID_BUREAU, b.SK_ID_CURR,
       b.DAYS_CREDIT_ENDDATE - b.DAYS_CREDIT AS CREDIT_DURATION,
       b.DAYS_CREDIT_ENDDATE - b.DAYS_ENDDATE_FACT AS ENDDATE_DIF,
       b.AMT_CREDIT_SUM / NULLIF(b.AMT_CREDIT_SUM_DEBT, 0) AS DEBT_PERCENTAGE,
       b.AMT_CREDIT_SUM - b.AMT_CREDIT_SUM_DEBT AS DEBT_CREDIT_DIFF,
       b.AMT_CREDIT_SUM / NULLIF(b.AMT_ANNUITY, 0) AS CREDIT_TO_ANNUITY_RATIO,
       bb.n AS MONTHS_BALANCE_SIZE, bb.mean_month AS MONTHS_BALANCE_MEAN,
       bb.s0 AS STATUS_0, bb.s12345 AS STATUS_12345
FROM bureau b LEFT JOIN bb USING (SK_ID_BUREAU)
