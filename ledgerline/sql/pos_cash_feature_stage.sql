-- The POS block: snapshot recipe and shares, per-loan completion sums, recent-loan lateness.
WITH monthly AS (
SELECT SK_ID_CURR,
       COUNT(DISTINCT SK_ID_PREV) AS POS_SK_ID_PREV_NUNIQUE,
       MIN(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MIN, MAX(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MAX,
       COUNT(*) AS POS_MONTHS_BALANCE_SIZE,
       MAX(SK_DPD) AS POS_SK_DPD_MAX, AVG(SK_DPD) AS POS_SK_DPD_MEAN,
       COALESCE(SUM(SK_DPD), 0) AS POS_SK_DPD_SUM, VAR_SAMP(SK_DPD) AS POS_SK_DPD_VAR,
       MAX(SK_DPD_DEF) AS POS_SK_DPD_DEF_MAX, AVG(SK_DPD_DEF) AS POS_SK_DPD_DEF_MEAN,
       COALESCE(SUM(SK_DPD_DEF), 0) AS POS_SK_DPD_DEF_SUM,
       AVG(CASE WHEN SK_DPD > 0 THEN 1.0 ELSE 0.0 END) AS POS_LATE_PAYMENT_MEAN,
       AVG(CASE WHEN NAME_CONTRACT_STATUS = 'Active' THEN 1.0 ELSE 0.0 END) AS POS_NAME_CONTRACT_STATUS_Active_MEAN,
       AVG(CASE WHEN NAME_CONTRACT_STATUS = 'Completed' THEN 1.0 ELSE 0.0 END) AS POS_NAME_CONTRACT_STATUS_Completed_MEAN,
       AVG(CASE WHEN NAME_CONTRACT_STATUS = 'Signed' THEN 1.0 ELSE 0.0 END) AS POS_NAME_CONTRACT_STATUS_Signed_MEAN,
       AVG(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1.0 ELSE 0.0 END) AS POS_NAME_CONTRACT_STATUS_Approved_MEAN,
       AVG(CASE WHEN NAME_CONTRACT_STATUS = 'Returned to the store' THEN 1.0 ELSE 0.0 END) AS POS_NAME_CONTRACT_STATUS_Returned_to_the_store_MEAN,
       AVG(CASE WHEN NAME_CONTRACT_STATUS = 'Demand' THEN 1.0 ELSE 0.0 END) AS POS_NAME_CONTRACT_STATUS_Demand_MEAN
FROM pos_cash_balance GROUP BY SK_ID_CURR
), completion AS (
WITH ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE ASC NULLS LAST,
               CNT_INSTALMENT_FUTURE DESC NULLS LAST, CNT_INSTALMENT DESC NULLS LAST) AS pos
    FROM pos_cash_balance
), loans AS (
    SELECT SK_ID_PREV, MIN(SK_ID_CURR) AS SK_ID_CURR,
           AVG(CASE WHEN NAME_CONTRACT_STATUS = 'Completed' THEN 1.0 ELSE 0.0 END) AS c,
           arg_min(CNT_INSTALMENT, pos) FILTER (WHERE CNT_INSTALMENT IS NOT NULL) AS first_inst,
           arg_max(CNT_INSTALMENT, pos) FILTER (WHERE CNT_INSTALMENT IS NOT NULL) AS last_inst,
           arg_max(CNT_INSTALMENT_FUTURE, pos) FILTER (WHERE CNT_INSTALMENT_FUTURE IS NOT NULL) AS remaining
    FROM ordered GROUP BY SK_ID_PREV
)
SELECT SK_ID_CURR,
       COALESCE(SUM(c), 0) AS POS_LOAN_COMPLETED_MEAN,
       COALESCE(SUM(CASE WHEN first_inst - last_inst > 0 AND c > 0 THEN 1 ELSE 0 END), 0) AS POS_COMPLETED_BEFORE_MEAN,
       COALESCE(SUM(remaining), 0) AS POS_REMAINING_INSTALMENTS,
       COALESCE(SUM(remaining / NULLIF(last_inst, 0)), 0) AS POS_REMAINING_INSTALMENTS_RATIO
FROM loans GROUP BY SK_ID_CURR
), recent AS (
WITH loans AS (
    SELECT SK_ID_PREV, MIN(SK_ID_CURR) AS SK_ID_CURR, COUNT(*) FILTER (WHERE SK_DPD > 0) AS late
    FROM pos_cash_balance GROUP BY SK_ID_PREV
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_CURR ORDER BY SK_ID_PREV DESC) AS rn FROM loans
)
SELECT SK_ID_CURR, AVG(late) AS LATE_PAYMENT_SUM FROM ranked WHERE rn <= 3 GROUP BY SK_ID_CURR
)
SELECT monthly.*, completion.* EXCLUDE (SK_ID_CURR), recent.LATE_PAYMENT_SUM
FROM monthly LEFT JOIN completion USING (SK_ID_CURR) LEFT JOIN recent USING (SK_ID_CURR)
