-- Mean and maximum balance of each applicant's cards in each card's newest month.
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
