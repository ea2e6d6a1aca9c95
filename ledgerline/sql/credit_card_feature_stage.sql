-- The card block: card recipe, newest-month balances and recipes over recently active cards.
WITH rows_cc AS (
    SELECT *, AMT_BALANCE / NULLIF(AMT_CREDIT_LIMIT_ACTUAL, 0) AS LIMIT_USE,
           AMT_PAYMENT_CURRENT / NULLIF(AMT_INST_MIN_REGULARITY, 0) AS PAYMENT_DIV_MIN,
           CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END AS LATE_PAYMENT
    FROM credit_card_balance
), recipe AS (
    SELECT SK_ID_CURR,
        MIN(MONTHS_BALANCE) AS CC_MONTHS_BALANCE_MIN,
        MAX(AMT_BALANCE) AS CC_AMT_BALANCE_MAX,
        MAX(AMT_CREDIT_LIMIT_ACTUAL) AS CC_AMT_CREDIT_LIMIT_ACTUAL_MAX,
        MAX(AMT_DRAWINGS_ATM_CURRENT) AS CC_AMT_DRAWINGS_ATM_CURRENT_MAX,
        COALESCE(SUM(AMT_DRAWINGS_ATM_CURRENT), 0) AS CC_AMT_DRAWINGS_ATM_CURRENT_SUM,
        MAX(AMT_DRAWINGS_CURRENT) AS CC_AMT_DRAWINGS_CURRENT_MAX,
        COALESCE(SUM(AMT_DRAWINGS_CURRENT), 0) AS CC_AMT_DRAWINGS_CURRENT_SUM,
        MAX(AMT_DRAWINGS_POS_CURRENT) AS CC_AMT_DRAWINGS_POS_CURRENT_MAX,
        COALESCE(SUM(AMT_DRAWINGS_POS_CURRENT), 0) AS CC_AMT_DRAWINGS_POS_CURRENT_SUM,
        MAX(AMT_INST_MIN_REGULARITY) AS CC_AMT_INST_MIN_REGULARITY_MAX,
        AVG(AMT_INST_MIN_REGULARITY) AS CC_AMT_INST_MIN_REGULARITY_MEAN,
        MAX(AMT_PAYMENT_TOTAL_CURRENT) AS CC_AMT_PAYMENT_TOTAL_CURRENT_MAX,
        AVG(AMT_PAYMENT_TOTAL_CURRENT) AS CC_AMT_PAYMENT_TOTAL_CURRENT_MEAN,
        COALESCE(SUM(AMT_PAYMENT_TOTAL_CURRENT), 0) AS CC_AMT_PAYMENT_TOTAL_CURRENT_SUM,
        VAR_SAMP(AMT_PAYMENT_TOTAL_CURRENT) AS CC_AMT_PAYMENT_TOTAL_CURRENT_VAR,
        MAX(AMT_TOTAL_RECEIVABLE) AS CC_AMT_TOTAL_RECEIVABLE_MAX,
        AVG(AMT_TOTAL_RECEIVABLE) AS CC_AMT_TOTAL_RECEIVABLE_MEAN,
        MAX(CNT_DRAWINGS_ATM_CURRENT) AS CC_CNT_DRAWINGS_ATM_CURRENT_MAX,
        AVG(CNT_DRAWINGS_ATM_CURRENT) AS CC_CNT_DRAWINGS_ATM_CURRENT_MEAN,
        COALESCE(SUM(CNT_DRAWINGS_ATM_CURRENT), 0) AS CC_CNT_DRAWINGS_ATM_CURRENT_SUM,
        MAX(CNT_DRAWINGS_CURRENT) AS CC_CNT_DRAWINGS_CURRENT_MAX,
        AVG(CNT_DRAWINGS_CURRENT) AS CC_CNT_DRAWINGS_CURRENT_MEAN,
        COALESCE(SUM(CNT_DRAWINGS_CURRENT), 0) AS CC_CNT_DRAWINGS_CURRENT_SUM,
        AVG(CNT_DRAWINGS_POS_CURRENT) AS CC_CNT_DRAWINGS_POS_CURRENT_MEAN,
        AVG(SK_DPD) AS CC_SK_DPD_MEAN,
        MAX(SK_DPD) AS CC_SK_DPD_MAX,
        COALESCE(SUM(SK_DPD), 0) AS CC_SK_DPD_SUM,
        MAX(SK_DPD_DEF) AS CC_SK_DPD_DEF_MAX,
        COALESCE(SUM(SK_DPD_DEF), 0) AS CC_SK_DPD_DEF_SUM,
        MAX(LIMIT_USE) AS CC_LIMIT_USE_MAX,
        AVG(LIMIT_USE) AS CC_LIMIT_USE_MEAN,
        MIN(PAYMENT_DIV_MIN) AS CC_PAYMENT_DIV_MIN_MIN,
        AVG(PAYMENT_DIV_MIN) AS CC_PAYMENT_DIV_MIN_MEAN,
        MAX(LATE_PAYMENT) AS CC_LATE_PAYMENT_MAX,
        COALESCE(SUM(LATE_PAYMENT), 0) AS CC_LATE_PAYMENT_SUM
    FROM rows_cc GROUP BY SK_ID_CURR
), last_month AS (
WITH newest AS (
    SELECT SK_ID_PREV, SK_ID_CURR, AMT_BALANCE,
           ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE DESC) AS rn
    FROM credit_card_balance WHERE MONTHS_BALANCE IS NOT NULL
), per_applicant AS (
    SELECT SK_ID_CURR, AVG(AMT_BALANCE) AS m, MAX(AMT_BALANCE) AS x FROM newest WHERE rn = 1
    GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR, p.m AS CC_LAST_AMT_BALANCE_MEAN, p.x AS CC_LAST_AMT_BALANCE_MAX
FROM (SELECT DISTINCT SK_ID_CURR FROM credit_card_balance) a LEFT JOIN per_applicant p USING (SK_ID_CURR)
), windows AS (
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
)
SELECT recipe.*, last_month.* EXCLUDE (SK_ID_CURR), windows.* EXCLUDE (SK_ID_CURR)
FROM recipe LEFT JOIN last_month USING (SK_ID_CURR) LEFT JOIN windows USING (SK_ID_CURR)
