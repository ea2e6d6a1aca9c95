-- Product, weighted sum and row statistics of the three external scores.
WITH apps AS (
    SELECT SK_ID_CURR, EXT_SOURCE_1 AS s1, EXT_SOURCE_2 AS s2, EXT_SOURCE_3 AS s3 FROM application_train
    UNION ALL SELECT SK_ID_CURR, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_test
), l AS (SELECT *, list_filter([s1, s2, s3], lambda v: v IS NOT NULL) AS xs FROM apps)
SELECT SK_ID_CURR, s1 * s2 * s3 AS EXT_SOURCES_PROD, 2 * s1 + s2 + 3 * s3 AS EXT_SOURCES_WEIGHTED,
       list_min(xs) AS EXT_SOURCES_MIN, list_max(xs) AS EXT_SOURCES_MAX, list_avg(xs) AS EXT_SOURCES_MEAN,
       list_median(xs) AS EXT_SOURCES_NANMEDIAN, list_var_pop(xs) AS EXT_SOURCES_VAR
FROM l
