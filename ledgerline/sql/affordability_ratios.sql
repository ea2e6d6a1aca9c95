-- Affordability and time ratios of the cleaned applications.
WITH apps AS (
    SELECT SK_ID_CURR, CODE_GENDER, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE,
           DAYS_BIRTH, DAYS_EMPLOYED, DAYS_ID_PUBLISH, OWN_CAR_AGE FROM application_train
    UNION ALL
    SELECT SK_ID_CURR, CODE_GENDER, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE,
           DAYS_BIRTH, DAYS_EMPLOYED, DAYS_ID_PUBLISH, OWN_CAR_AGE FROM application_test
), clean AS (
    SELECT * REPLACE (NULLIF(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED) FROM apps
    WHERE (CODE_GENDER IS NULL OR CODE_GENDER <> 'XNA') AND AMT_INCOME_TOTAL < 20000000
)
SELECT SK_ID_CURR,
       AMT_CREDIT / NULLIF(AMT_ANNUITY, 0) AS CREDIT_TO_ANNUITY_RATIO,
       AMT_CREDIT / NULLIF(AMT_GOODS_PRICE, 0) AS CREDIT_TO_GOODS_RATIO,
       AMT_ANNUITY / NULLIF(AMT_INCOME_TOTAL, 0) AS ANNUITY_TO_INCOME_RATIO,
       AMT_CREDIT / NULLIF(AMT_INCOME_TOTAL, 0) AS CREDIT_TO_INCOME_RATIO,
       AMT_INCOME_TOTAL / NULLIF(DAYS_EMPLOYED, 0) AS INCOME_TO_EMPLOYED_RATIO,
       AMT_INCOME_TOTAL / NULLIF(DAYS_BIRTH, 0) AS INCOME_TO_BIRTH_RATIO,
       DAYS_EMPLOYED / NULLIF(DAYS_BIRTH, 0) AS EMPLOYED_TO_BIRTH_RATIO,
       DAYS_ID_PUBLISH / NULLIF(DAYS_BIRTH, 0) AS ID_TO_BIRTH_RATIO,
       OWN_CAR_AGE / NULLIF(DAYS_BIRTH, 0) AS CAR_TO_BIRTH_RATIO,
       OWN_CAR_AGE / NULLIF(DAYS_EMPLOYED, 0) AS CAR_TO_EMPLOYED_RATIO
FROM clean
