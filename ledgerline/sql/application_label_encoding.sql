-- Codes of every string column in order of first appearance (train rows, then test rows, by id); NULL is -1.
WITH apps AS (
    SELECT 0 AS src, SK_ID_CURR, CODE_GENDER AS g, AMT_INCOME_TOTAL AS inc, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, EMERGENCYSTATE_MODE, FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE FROM application_train
    UNION ALL SELECT 1, SK_ID_CURR, CODE_GENDER, AMT_INCOME_TOTAL, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, EMERGENCYSTATE_MODE, FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE FROM application_test
), clean AS (SELECT * FROM apps WHERE (g IS NULL OR g <> 'XNA') AND inc < 20000000)
, v_NAME_CONTRACT_TYPE AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT NAME_CONTRACT_TYPE AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE NAME_CONTRACT_TYPE IS NOT NULL GROUP BY NAME_CONTRACT_TYPE))
, v_CODE_GENDER AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT CODE_GENDER AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE CODE_GENDER IS NOT NULL GROUP BY CODE_GENDER))
, v_FLAG_OWN_CAR AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT FLAG_OWN_CAR AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY FLAG_OWN_CAR))
, v_FLAG_OWN_REALTY AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT FLAG_OWN_REALTY AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE FLAG_OWN_REALTY IS NOT NULL GROUP BY FLAG_OWN_REALTY))
, v_NAME_TYPE_SUITE AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT NAME_TYPE_SUITE AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE NAME_TYPE_SUITE IS NOT NULL GROUP BY NAME_TYPE_SUITE))
, v_NAME_INCOME_TYPE AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT NAME_INCOME_TYPE AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE NAME_INCOME_TYPE IS NOT NULL GROUP BY NAME_INCOME_TYPE))
, v_NAME_EDUCATION_TYPE AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT NAME_EDUCATION_TYPE AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE NAME_EDUCATION_TYPE IS NOT NULL GROUP BY NAME_EDUCATION_TYPE))
, v_NAME_FAMILY_STATUS AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT NAME_FAMILY_STATUS AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE NAME_FAMILY_STATUS IS NOT NULL GROUP BY NAME_FAMILY_STATUS))
, v_NAME_HOUSING_TYPE AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT NAME_HOUSING_TYPE AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE NAME_HOUSING_TYPE IS NOT NULL GROUP BY NAME_HOUSING_TYPE))
, v_OCCUPATION_TYPE AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT OCCUPATION_TYPE AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE OCCUPATION_TYPE IS NOT NULL GROUP BY OCCUPATION_TYPE))
, v_WEEKDAY_APPR_PROCESS_START AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT WEEKDAY_APPR_PROCESS_START AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL GROUP BY WEEKDAY_APPR_PROCESS_START))
, v_ORGANIZATION_TYPE AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT ORGANIZATION_TYPE AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY ORGANIZATION_TYPE))
, v_EMERGENCYSTATE_MODE AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT EMERGENCYSTATE_MODE AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE EMERGENCYSTATE_MODE IS NOT NULL GROUP BY EMERGENCYSTATE_MODE))
, v_FONDKAPREMONT_MODE AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT FONDKAPREMONT_MODE AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE FONDKAPREMONT_MODE IS NOT NULL GROUP BY FONDKAPREMONT_MODE))
, v_HOUSETYPE_MODE AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT HOUSETYPE_MODE AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE HOUSETYPE_MODE IS NOT NULL GROUP BY HOUSETYPE_MODE))
, v_WALLSMATERIAL_MODE AS (SELECT v, ROW_NUMBER() OVER (ORDER BY src, id) - 1 AS code FROM (
    SELECT WALLSMATERIAL_MODE AS v, arg_min(src, [src, SK_ID_CURR]) AS src, arg_min(SK_ID_CURR, [src, SK_ID_CURR]) AS id FROM clean WHERE WALLSMATERIAL_MODE IS NOT NULL GROUP BY WALLSMATERIAL_MODE))
SELECT clean.SK_ID_CURR,
    COALESCE(v_NAME_CONTRACT_TYPE.code, -1) AS NAME_CONTRACT_TYPE,
    COALESCE(v_CODE_GENDER.code, -1) AS CODE_GENDER,
    COALESCE(v_FLAG_OWN_CAR.code, -1) AS FLAG_OWN_CAR,
    COALESCE(v_FLAG_OWN_REALTY.code, -1) AS FLAG_OWN_REALTY,
    COALESCE(v_NAME_TYPE_SUITE.code, -1) AS NAME_TYPE_SUITE,
    COALESCE(v_NAME_INCOME_TYPE.code, -1) AS NAME_INCOME_TYPE,
    COALESCE(v_NAME_EDUCATION_TYPE.code, -1) AS NAME_EDUCATION_TYPE,
    COALESCE(v_NAME_FAMILY_STATUS.code, -1) AS NAME_FAMILY_STATUS,
    COALESCE(v_NAME_HOUSING_TYPE.code, -1) AS NAME_HOUSING_TYPE,
    COALESCE(v_OCCUPATION_TYPE.code, -1) AS OCCUPATION_TYPE,
    COALESCE(v_WEEKDAY_APPR_PROCESS_START.code, -1) AS WEEKDAY_APPR_PROCESS_START,
    COALESCE(v_ORGANIZATION_TYPE.code, -1) AS ORGANIZATION_TYPE,
    COALESCE(v_EMERGENCYSTATE_MODE.code, -1) AS EMERGENCYSTATE_MODE,
    COALESCE(v_FONDKAPREMONT_MODE.code, -1) AS FONDKAPREMONT_MODE,
    COALESCE(v_HOUSETYPE_MODE.code, -1) AS HOUSETYPE_MODE,
    COALESCE(v_WALLSMATERIAL_MODE.code, -1) AS WALLSMATERIAL_MODE
FROM clean
LEFT JOIN v_NAME_CONTRACT_TYPE ON v_NAME_CONTRACT_TYPE.v = clean.NAME_CONTRACT_TYPE
LEFT JOIN v_CODE_GENDER ON v_CODE_GENDER.v = clean.CODE_GENDER
LEFT JOIN v_FLAG_OWN_CAR ON v_FLAG_OWN_CAR.v = clean.FLAG_OWN_CAR
LEFT JOIN v_FLAG_OWN_REALTY ON v_FLAG_OWN_REALTY.v = clean.FLAG_OWN_REALTY
LEFT JOIN v_NAME_TYPE_SUITE ON v_NAME_TYPE_SUITE.v = clean.NAME_TYPE_SUITE
LEFT JOIN v_NAME_INCOME_TYPE ON v_NAME_INCOME_TYPE.v = clean.NAME_INCOME_TYPE
LEFT JOIN v_NAME_EDUCATION_TYPE ON v_NAME_EDUCATION_TYPE.v = clean.NAME_EDUCATION_TYPE
LEFT JOIN v_NAME_FAMILY_STATUS ON v_NAME_FAMILY_STATUS.v = clean.NAME_FAMILY_STATUS
LEFT JOIN v_NAME_HOUSING_TYPE ON v_NAME_HOUSING_TYPE.v = clean.NAME_HOUSING_TYPE
LEFT JOIN v_OCCUPATION_TYPE ON v_OCCUPATION_TYPE.v = clean.OCCUPATION_TYPE
LEFT JOIN v_WEEKDAY_APPR_PROCESS_START ON v_WEEKDAY_APPR_PROCESS_START.v = clean.WEEKDAY_APPR_PROCESS_START
LEFT JOIN v_ORGANIZATION_TYPE ON v_ORGANIZATION_TYPE.v = clean.ORGANIZATION_TYPE
LEFT JOIN v_EMERGENCYSTATE_MODE ON v_EMERGENCYSTATE_MODE.v = clean.EMERGENCYSTATE_MODE
LEFT JOIN v_FONDKAPREMONT_MODE ON v_FONDKAPREMONT_MODE.v = clean.FONDKAPREMONT_MODE
LEFT JOIN v_HOUSETYPE_MODE ON v_HOUSETYPE_MODE.v = clean.HOUSETYPE_MODE
LEFT JOIN v_WALLSMATERIAL_MODE ON v_WALLSMATERIAL_MODE.v = clean.WALLSMATERIAL_MODE
