-- Range of every numeric column of the labelled applications and the narrowest type holding it.
WITH r AS (
    SELECT 'SK_ID_CURR' AS column_name, MIN(SK_ID_CURR)::DOUBLE AS min_value, MAX(SK_ID_CURR)::DOUBLE AS max_value, 'bigint' AS declared FROM application_train
    UNION ALL SELECT 'TARGET' AS column_name, MIN(TARGET)::DOUBLE AS min_value, MAX(TARGET)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'CNT_CHILDREN' AS column_name, MIN(CNT_CHILDREN)::DOUBLE AS min_value, MAX(CNT_CHILDREN)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'AMT_INCOME_TOTAL' AS column_name, MIN(AMT_INCOME_TOTAL)::DOUBLE AS min_value, MAX(AMT_INCOME_TOTAL)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'AMT_CREDIT' AS column_name, MIN(AMT_CREDIT)::DOUBLE AS min_value, MAX(AMT_CREDIT)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'AMT_ANNUITY' AS column_name, MIN(AMT_ANNUITY)::DOUBLE AS min_value, MAX(AMT_ANNUITY)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'AMT_GOODS_PRICE' AS column_name, MIN(AMT_GOODS_PRICE)::DOUBLE AS min_value, MAX(AMT_GOODS_PRICE)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'REGION_POPULATION_RELATIVE' AS column_name, MIN(REGION_POPULATION_RELATIVE)::DOUBLE AS min_value, MAX(REGION_POPULATION_RELATIVE)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'DAYS_BIRTH' AS column_name, MIN(DAYS_BIRTH)::DOUBLE AS min_value, MAX(DAYS_BIRTH)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'DAYS_EMPLOYED' AS column_name, MIN(DAYS_EMPLOYED)::DOUBLE AS min_value, MAX(DAYS_EMPLOYED)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'DAYS_REGISTRATION' AS column_name, MIN(DAYS_REGISTRATION)::DOUBLE AS min_value, MAX(DAYS_REGISTRATION)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'DAYS_ID_PUBLISH' AS column_name, MIN(DAYS_ID_PUBLISH)::DOUBLE AS min_value, MAX(DAYS_ID_PUBLISH)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'OWN_CAR_AGE' AS column_name, MIN(OWN_CAR_AGE)::DOUBLE AS min_value, MAX(OWN_CAR_AGE)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_MOBIL' AS column_name, MIN(FLAG_MOBIL)::DOUBLE AS min_value, MAX(FLAG_MOBIL)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_EMP_PHONE' AS column_name, MIN(FLAG_EMP_PHONE)::DOUBLE AS min_value, MAX(FLAG_EMP_PHONE)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_CONT_MOBILE' AS column_name, MIN(FLAG_CONT_MOBILE)::DOUBLE AS min_value, MAX(FLAG_CONT_MOBILE)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_PHONE' AS column_name, MIN(FLAG_PHONE)::DOUBLE AS min_value, MAX(FLAG_PHONE)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_EMAIL' AS column_name, MIN(FLAG_EMAIL)::DOUBLE AS min_value, MAX(FLAG_EMAIL)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'CNT_FAM_MEMBERS' AS column_name, MIN(CNT_FAM_MEMBERS)::DOUBLE AS min_value, MAX(CNT_FAM_MEMBERS)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'REGION_RATING_CLIENT' AS column_name, MIN(REGION_RATING_CLIENT)::DOUBLE AS min_value, MAX(REGION_RATING_CLIENT)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'HOUR_APPR_PROCESS_START' AS column_name, MIN(HOUR_APPR_PROCESS_START)::DOUBLE AS min_value, MAX(HOUR_APPR_PROCESS_START)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'LIVE_REGION_NOT_WORK_REGION' AS column_name, MIN(LIVE_REGION_NOT_WORK_REGION)::DOUBLE AS min_value, MAX(LIVE_REGION_NOT_WORK_REGION)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'EXT_SOURCE_1' AS column_name, MIN(EXT_SOURCE_1)::DOUBLE AS min_value, MAX(EXT_SOURCE_1)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'EXT_SOURCE_2' AS column_name, MIN(EXT_SOURCE_2)::DOUBLE AS min_value, MAX(EXT_SOURCE_2)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'EXT_SOURCE_3' AS column_name, MIN(EXT_SOURCE_3)::DOUBLE AS min_value, MAX(EXT_SOURCE_3)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'COMMONAREA_MODE' AS column_name, MIN(COMMONAREA_MODE)::DOUBLE AS min_value, MAX(COMMONAREA_MODE)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'FLOORSMAX_MODE' AS column_name, MIN(FLOORSMAX_MODE)::DOUBLE AS min_value, MAX(FLOORSMAX_MODE)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'FLOORSMIN_MODE' AS column_name, MIN(FLOORSMIN_MODE)::DOUBLE AS min_value, MAX(FLOORSMIN_MODE)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'LIVINGAPARTMENTS_MODE' AS column_name, MIN(LIVINGAPARTMENTS_MODE)::DOUBLE AS min_value, MAX(LIVINGAPARTMENTS_MODE)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'LIVINGAREA_MODE' AS column_name, MIN(LIVINGAREA_MODE)::DOUBLE AS min_value, MAX(LIVINGAREA_MODE)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'NONLIVINGAPARTMENTS_MODE' AS column_name, MIN(NONLIVINGAPARTMENTS_MODE)::DOUBLE AS min_value, MAX(NONLIVINGAPARTMENTS_MODE)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'NONLIVINGAREA_MODE' AS column_name, MIN(NONLIVINGAREA_MODE)::DOUBLE AS min_value, MAX(NONLIVINGAREA_MODE)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'ELEVATORS_MEDI' AS column_name, MIN(ELEVATORS_MEDI)::DOUBLE AS min_value, MAX(ELEVATORS_MEDI)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, MIN(DAYS_LAST_PHONE_CHANGE)::DOUBLE AS min_value, MAX(DAYS_LAST_PHONE_CHANGE)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_2' AS column_name, MIN(FLAG_DOCUMENT_2)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_2)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_3' AS column_name, MIN(FLAG_DOCUMENT_3)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_3)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_4' AS column_name, MIN(FLAG_DOCUMENT_4)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_4)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_5' AS column_name, MIN(FLAG_DOCUMENT_5)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_5)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_6' AS column_name, MIN(FLAG_DOCUMENT_6)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_6)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_7' AS column_name, MIN(FLAG_DOCUMENT_7)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_7)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_8' AS column_name, MIN(FLAG_DOCUMENT_8)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_8)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_9' AS column_name, MIN(FLAG_DOCUMENT_9)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_9)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_10' AS column_name, MIN(FLAG_DOCUMENT_10)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_10)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_11' AS column_name, MIN(FLAG_DOCUMENT_11)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_11)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_12' AS column_name, MIN(FLAG_DOCUMENT_12)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_12)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_13' AS column_name, MIN(FLAG_DOCUMENT_13)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_13)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_14' AS column_name, MIN(FLAG_DOCUMENT_14)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_14)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_15' AS column_name, MIN(FLAG_DOCUMENT_15)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_15)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_16' AS column_name, MIN(FLAG_DOCUMENT_16)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_16)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_17' AS column_name, MIN(FLAG_DOCUMENT_17)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_17)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_18' AS column_name, MIN(FLAG_DOCUMENT_18)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_18)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_19' AS column_name, MIN(FLAG_DOCUMENT_19)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_19)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_20' AS column_name, MIN(FLAG_DOCUMENT_20)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_20)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'FLAG_DOCUMENT_21' AS column_name, MIN(FLAG_DOCUMENT_21)::DOUBLE AS min_value, MAX(FLAG_DOCUMENT_21)::DOUBLE AS max_value, 'int' AS declared FROM application_train
    UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS column_name, MIN(AMT_REQ_CREDIT_BUREAU_HOUR)::DOUBLE AS min_value, MAX(AMT_REQ_CREDIT_BUREAU_HOUR)::DOUBLE AS max_value, 'double' AS declared FROM application_train
    UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS column_name, MIN(AMT_REQ_CREDIT_BUREAU_WEEK)::DOUBLE AS min_value, MAX(AMT_REQ_CREDIT_BUREAU_WEEK)::DOUBLE AS max_value, 'double' AS declared FROM application_train
)
SELECT column_name, min_value, max_value,
    CASE WHEN min_value IS NULL THEN declared
         WHEN declared IN ('int', 'bigint') THEN
            CASE WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
                 WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
                 WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
                 ELSE 'bigint' END
         WHEN min_value > -3.4028235e38 AND max_value < 3.4028235e38 THEN 'float'
         ELSE 'double' END AS narrow_type
FROM r
