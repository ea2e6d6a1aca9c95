-- Count and bias-corrected kurtosis of the non-null document flags per application.
WITH apps AS (
    SELECT SK_ID_CURR, [FLAG_DOCUMENT_2, FLAG_DOCUMENT_3, FLAG_DOCUMENT_4, FLAG_DOCUMENT_5,
        FLAG_DOCUMENT_6, FLAG_DOCUMENT_7, FLAG_DOCUMENT_8, FLAG_DOCUMENT_9, FLAG_DOCUMENT_10,
        FLAG_DOCUMENT_11, FLAG_DOCUMENT_12, FLAG_DOCUMENT_13, FLAG_DOCUMENT_14, FLAG_DOCUMENT_15,
        FLAG_DOCUMENT_16, FLAG_DOCUMENT_17, FLAG_DOCUMENT_18, FLAG_DOCUMENT_19, FLAG_DOCUMENT_20,
        FLAG_DOCUMENT_21] AS flags FROM application_train
    UNION ALL
    SELECT SK_ID_CURR, [FLAG_DOCUMENT_2, FLAG_DOCUMENT_3, FLAG_DOCUMENT_4, FLAG_DOCUMENT_5,
        FLAG_DOCUMENT_6, FLAG_DOCUMENT_7, FLAG_DOCUMENT_8, FLAG_DOCUMENT_9, FLAG_DOCUMENT_10,
        FLAG_DOCUMENT_11, FLAG_DOCUMENT_12, FLAG_DOCUMENT_13, FLAG_DOCUMENT_14, FLAG_DOCUMENT_15,
        FLAG_DOCUMENT_16, FLAG_DOCUMENT_17, FLAG_DOCUMENT_18, FLAG_DOCUMENT_19, FLAG_DOCUMENT_20,
        FLAG_DOCUMENT_21] FROM application_test
), present AS (
    SELECT SK_ID_CURR, list_filter(flags, lambda v: v IS NOT NULL) AS l FROM apps
), moments AS (
    SELECT SK_ID_CURR, len(l)::DOUBLE AS n, COALESCE(list_sum(l), 0) AS s, l FROM present
), central AS (
    SELECT SK_ID_CURR, n, s,
           list_sum(list_transform(l, lambda v: pow(v - s / n, 2))) AS m2,
           list_sum(list_transform(l, lambda v: pow(v - s / n, 4))) AS m4
    FROM moments WHERE n > 0
)
SELECT m.SK_ID_CURR, m.s::BIGINT AS DOCUMENT_COUNT,
       CASE WHEN m.n < 4 THEN NULL WHEN c.m2 = 0 THEN 0.0
            ELSE (m.n - 1) / ((m.n - 2) * (m.n - 3)) * (m.n * (m.n + 1) * c.m4 / (c.m2 * c.m2) - 3 * (m.n - 1))
       END AS NEW_DOC_KURT
FROM moments m LEFT JOIN central c USING (SK_ID_CURR)
