-- Maximum overdue on each applicant's latest loan that reports one.
WITH reported AS (
    SELECT SK_ID_CURR, AMT_CREDIT_MAX_OVERDUE,
           ROW_NUMBER() OVER (PARTITION BY SK_ID_CURR
                              ORDER BY (DAYS_CREDIT IS NULL) DESC, DAYS_CREDIT DESC, SK_ID_BUREAU DESC) AS rn
    FROM bureau WHERE AMT_CREDIT_MAX_OVERDUE IS NOT NULL
)
SELECT a.SK_ID_CURR, r.AMT_CREDIT_MAX_OVERDUE
FROM (SELECT DISTINCT SK_ID_CURR FROM bureau) a
LEFT JOIN reported r ON r.SK_ID_CURR = a.SK_ID_CURR AND r.rn = 1
