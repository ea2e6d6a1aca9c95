-- Share of each applicant's prior applications in each value of eight categorical columns.
WITH long AS (
    SELECT SK_ID_CURR, 'NAME_CONTRACT_STATUS' AS column_name, NAME_CONTRACT_STATUS AS category FROM previous_application
    UNION ALL SELECT SK_ID_CURR, 'NAME_CONTRACT_TYPE', NAME_CONTRACT_TYPE FROM previous_application
    UNION ALL SELECT SK_ID_CURR, 'CHANNEL_TYPE', CHANNEL_TYPE FROM previous_application
    UNION ALL SELECT SK_ID_CURR, 'NAME_TYPE_SUITE', NAME_TYPE_SUITE FROM previous_application
    UNION ALL SELECT SK_ID_CURR, 'NAME_YIELD_GROUP', NAME_YIELD_GROUP FROM previous_application
    UNION ALL SELECT SK_ID_CURR, 'PRODUCT_COMBINATION', PRODUCT_COMBINATION FROM previous_application
    UNION ALL SELECT SK_ID_CURR, 'NAME_PRODUCT_TYPE', NAME_PRODUCT_TYPE FROM previous_application
    UNION ALL SELECT SK_ID_CURR, 'NAME_CLIENT_TYPE', NAME_CLIENT_TYPE FROM previous_application
), totals AS (SELECT SK_ID_CURR, COUNT(*) AS total FROM previous_application GROUP BY SK_ID_CURR)
SELECT l.SK_ID_CURR, l.column_name, l.category, COUNT(*) / ANY_VALUE(t.total) AS share
FROM long l JOIN totals t USING (SK_ID_CURR)
WHERE l.category IS NOT NULL
GROUP BY l.SK_ID_CURR, l.column_name, l.category
