-- Time recipe over the whole history of cards active in the last 12, 24 and 48 months.
WITH rows AS (
    SELECT c.*, AMT_BALANCE / NULLIF(AMT_CREDIT_LIMIT_ACTUAL, 0) AS LIMIT_USE,
           MAX(MONTHS_BALANCE) OVER (PARTITION BY SK_ID_PREV) AS newest
    FROM credit_card_balance c
), w AS (
    SELECT SK_ID_CURR,
        COUNT(*) FILTER (WHERE newest >= -12) AS n12,
        AVG(CNT_DRAWINGS_ATM_CURRENT) FILTER (WHERE newest >= -12) AS a12, MAX(SK_DPD) FILTER (WHERE newest >= -12) AS b12,
        COALESCE(SUM(SK_DPD) FILTER (WHERE newest >= -12), 0) AS c12, AVG(AMT_BALANCE) FILTER (WHERE newest >= -12) AS d12,
        MAX(AMT_BALANCE) FILTER (WHERE newest >= -12) AS e12, MAX(LIMIT_USE) FILTER (WHERE newest >= -12) AS f12,
        AVG(LIMIT_USE) FILTER (WHERE newest >= -12) AS g12,
        COUNT(*) FILTER (WHERE newest >= -24) AS n24,
        AVG(CNT_DRAWINGS_ATM_CURRENT) FILTER (WHERE newest >= -24) AS a24, MAX(SK_DPD) FILTER (WHERE newest >= -24) AS b24,
        COALESCE(SUM(SK_DPD) FILTER (WHERE newest >= -24), 0) AS c24, AVG(AMT_BALANCE) FILTER (WHERE newest >= -24) AS d24,
        MAX(AMT_BALANCE) FILTER (WHERE newest >= -24) AS e24, MAX(LIMIT_USE) FILTER (WHERE newest >= -24) AS f24,
        AVG(LIMIT_USE) FILTER (WHERE newest >= -24) AS g24,
        COUNT(*) FILTER (WHERE newest >= -48) AS n48,
        AVG(CNT_DRAWINGS_ATM_CURRENT) FILTER (WHERE newest >= -48) AS a48, MAX(SK_DPD) FILTER (WHERE newest >= -48) AS b48,
        COALESCE(SUM(SK_DPD) FILTER (WHERE newest >= -48), 0) AS c48, AVG(AMT_BALANCE) FILTER (WHERE newest >= -48) AS d48,
        MAX(AMT_BALANCE) FILTER (WHERE newest >= -48) AS e48, MAX(LIMIT_USE) FILTER (WHERE newest >= -48) AS f48,
        AVG(LIMIT_USE) FILTER (WHERE newest >= -48) AS g48
    FROM rows GROUP BY SK_ID_CURR
)
SELECT SK_ID_CURR,
    a12 AS CC_12M_CNT_DRAWINGS_ATM_CURRENT_MEAN, b12 AS CC_12M_SK_DPD_MAX, CASE WHEN n12 > 0 THEN c12 END AS CC_12M_SK_DPD_SUM,
    d12 AS CC_12M_AMT_BALANCE_MEAN, e12 AS CC_12M_AMT_BALANCE_MAX, f12 AS CC_12M_LIMIT_USE_MAX, g12 AS CC_12M_LIMIT_USE_MEAN,
    a24 AS CC_24M_CNT_DRAWINGS_ATM_CURRENT_MEAN, b24 AS CC_24M_SK_DPD_MAX, CASE WHEN n24 > 0 THEN c24 END AS CC_24M_SK_DPD_SUM,
    d24 AS CC_24M_AMT_BALANCE_MEAN, e24 AS CC_24M_AMT_BALANCE_MAX, f24 AS CC_24M_LIMIT_USE_MAX, g24 AS CC_24M_LIMIT_USE_MEAN,
    a48 AS CC_48M_CNT_DRAWINGS_ATM_CURRENT_MEAN, b48 AS CC_48M_SK_DPD_MAX, CASE WHEN n48 > 0 THEN c48 END AS CC_48M_SK_DPD_SUM,
    d48 AS CC_48M_AMT_BALANCE_MEAN, e48 AS CC_48M_AMT_BALANCE_MAX, f48 AS CC_48M_LIMIT_USE_MAX, g48 AS CC_48M_LIMIT_USE_MEAN
FROM w
