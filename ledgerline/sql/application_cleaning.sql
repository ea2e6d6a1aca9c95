-- Stacked train and test applications after the row cleaning and sentinel rules.
WITH apps AS (
    SELECT SK_ID_CURR, TARGET, CODE_GENDER, AMT_INCOME_TOTAL, DAYS_EMPLOYED, DAYS_LAST_PHONE_CHANGE
    FROM application_train
    UNION ALL
    SELECT SK_ID_CURR, NULL::INTEGER, CODE_GENDER, AMT_INCOME_TOTAL, DAYS_EMPLOYED, DAYS_LAST_PHONE_CHANGE
    FROM application_test
)
SELECT SK_ID_CURR, TARGET, CODE_GENDER, AMT_INCOME_TOTAL,
       NULLIF(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED,
       NULLIF(DAYS_LAST_PHONE_CHANGE, 0) AS DAYS_LAST_PHONE_CHANGE
FROM apps
WHERE (CODE_GENDER IS NULL OR CODE_GENDER <> 'XNA') AND AMT_INCOME_TOTAL < 20000000
