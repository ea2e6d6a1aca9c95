-- Age band from the birth-day offset; bands include their upper edge.
WITH apps AS (
    SELECT SK_ID_CURR, DAYS_BIRTH FROM application_train
    UNION ALL SELECT SK_ID_CURR, DAYS_BIRTH FROM application_test
)
SELECT SK_ID_CURR,
       CASE WHEN -DAYS_BIRTH / 365.0 <= 27 THEN 1
            WHEN -DAYS_BIRTH / 365.0 <= 40 THEN 2
            WHEN -DAYS_BIRTH / 365.0 <= 50 THEN 3
            WHEN -DAYS_BIRTH / 365.0 <= 65 THEN 4
            WHEN -DAYS_BIRTH / 365.0 <= 99 THEN 5
            ELSE 0 END AS AGE_RANGE
FROM apps
