-- Credit over annuity and its band; a missing ratio falls in the last band.
WITH apps AS (
    SELECT SK_ID_CURR, AMT_CREDIT / NULLIF(AMT_ANNUITY, 0) AS r FROM application_train
    UNION ALL SELECT SK_ID_CURR, AMT_CREDIT / NULLIF(AMT_ANNUITY, 0) FROM application_test
)
SELECT SK_ID_CURR, r AS CREDIT_TO_ANNUITY_RATIO,
       CASE WHEN r <= 6 THEN 1 WHEN r <= 12 THEN 2 WHEN r <= 18 THEN 3 WHEN r <= 24 THEN 4
            WHEN r <= 30 THEN 5 WHEN r <= 36 THEN 6 ELSE 7 END AS CREDIT_TO_ANNUITY_GROUP
FROM apps
