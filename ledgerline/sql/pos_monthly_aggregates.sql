-- Snapshot recipe per applicant with lateness and contract-status shares.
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
