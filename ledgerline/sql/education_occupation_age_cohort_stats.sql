-- Median and sample deviation of five measures within education x occupation x age-band cohorts.
WITH apps AS (
    SELECT SK_ID_CURR, CODE_GENDER, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH,
           NAME_EDUCATION_TYPE, OCCUPATION_TYPE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_train
    UNION ALL
    SELECT SK_ID_CURR, CODE_GENDER, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH,
           NAME_EDUCATION_TYPE, OCCUPATION_TYPE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_test
), clean AS (
    SELECT *,
        CASE WHEN -DAYS_BIRTH / 365.0 <= 27 THEN 1 WHEN -DAYS_BIRTH / 365.0 <= 40 THEN 2
             WHEN -DAYS_BIRTH / 365.0 <= 50 THEN 3 WHEN -DAYS_BIRTH / 365.0 <= 65 THEN 4
             WHEN -DAYS_BIRTH / 365.0 <= 99 THEN 5 ELSE 0 END AS AGE_RANGE,
        list_avg(list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda v: v IS NOT NULL)) AS ext_mean,
        AMT_CREDIT / NULLIF(AMT_ANNUITY, 0) AS cta
    FROM apps WHERE (CODE_GENDER IS NULL OR CODE_GENDER <> 'XNA') AND AMT_INCOME_TOTAL < 20000000
), g AS (
    SELECT NAME_EDUCATION_TYPE, OCCUPATION_TYPE, AGE_RANGE,
        quantile_cont(ext_mean, 0.5) AS a, STDDEV_SAMP(ext_mean) AS b,
        quantile_cont(AMT_INCOME_TOTAL, 0.5) AS c, STDDEV_SAMP(AMT_INCOME_TOTAL) AS d,
        quantile_cont(cta, 0.5) AS e, STDDEV_SAMP(cta) AS f,
        quantile_cont(AMT_CREDIT, 0.5) AS g, STDDEV_SAMP(AMT_CREDIT) AS h,
        quantile_cont(AMT_ANNUITY, 0.5) AS i, STDDEV_SAMP(AMT_ANNUITY) AS j
    FROM clean GROUP BY NAME_EDUCATION_TYPE, OCCUPATION_TYPE, AGE_RANGE
)
SELECT c.SK_ID_CURR, g.a AS GROUP1_EXT_SOURCES_MEDIAN, g.b AS GROUP1_EXT_SOURCES_STD,
       g.c AS GROUP1_INCOME_MEDIAN, g.d AS GROUP1_INCOME_STD,
       g.e AS GROUP1_CREDIT_TO_ANNUITY_MEDIAN, g.f AS GROUP1_CREDIT_TO_ANNUITY_STD,
       g.g AS GROUP1_CREDIT_MEDIAN, g.h AS GROUP1_CREDIT_STD, g.i AS GROUP1_ANNUITY_MEDIAN, g.j AS GROUP1_ANNUITY_STD
FROM clean c LEFT JOIN g ON g.NAME_EDUCATION_TYPE = c.NAME_EDUCATION_TYPE
    AND g.OCCUPATION_TYPE = c.OCCUPATION_TYPE AND g.AGE_RANGE = c.AGE_RANGE
