-- Recipe over each applicant's refused prior applications.
WITH r AS (
    SELECT *, AMT_APPLICATION - AMT_CREDIT AS diff, AMT_APPLICATION / NULLIF(AMT_CREDIT, 0) AS ratio
    FROM previous_application WHERE NAME_CONTRACT_STATUS = 'Refused'
)
SELECT SK_ID_CURR,
    MAX(AMT_APPLICATION) AS REFUSED_AMT_APPLICATION_MAX, AVG(AMT_APPLICATION) AS REFUSED_AMT_APPLICATION_MEAN,
    MIN(AMT_CREDIT) AS REFUSED_AMT_CREDIT_MIN, MAX(AMT_CREDIT) AS REFUSED_AMT_CREDIT_MAX,
    MIN(DAYS_DECISION) AS REFUSED_DAYS_DECISION_MIN, MAX(DAYS_DECISION) AS REFUSED_DAYS_DECISION_MAX,
    AVG(DAYS_DECISION) AS REFUSED_DAYS_DECISION_MEAN,
    MAX(CNT_PAYMENT) AS REFUSED_CNT_PAYMENT_MAX, AVG(CNT_PAYMENT) AS REFUSED_CNT_PAYMENT_MEAN,
    MIN(diff) AS REFUSED_APPLICATION_CREDIT_DIFF_MIN, MAX(diff) AS REFUSED_APPLICATION_CREDIT_DIFF_MAX,
    AVG(diff) AS REFUSED_APPLICATION_CREDIT_DIFF_MEAN, VAR_SAMP(diff) AS REFUSED_APPLICATION_CREDIT_DIFF_VAR,
    MIN(ratio) AS REFUSED_APPLICATION_CREDIT_RATIO_MIN, AVG(ratio) AS REFUSED_APPLICATION_CREDIT_RATIO_MEAN,
    AVG(CASE WHEN NAME_CONTRACT_TYPE = 'Consumer loans' THEN 1.0 ELSE 0.0 END) AS REFUSED_NAME_CONTRACT_TYPE_Consumer_loans_MEAN,
    AVG(CASE WHEN NAME_CONTRACT_TYPE = 'Cash loans' THEN 1.0 ELSE 0.0 END) AS REFUSED_NAME_CONTRACT_TYPE_Cash_loans_MEAN,
    AVG(CASE WHEN NAME_CONTRACT_TYPE = 'Revolving loans' THEN 1.0 ELSE 0.0 END) AS REFUSED_NAME_CONTRACT_TYPE_Revolving_loans_MEAN
FROM r GROUP BY SK_ID_CURR
