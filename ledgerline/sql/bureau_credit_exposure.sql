-- Outstanding external credit per application: all loans, active loans, last 12 months.
WITH apps AS (
    SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test
), per_applicant AS (
    SELECT SK_ID_CURR,
           COALESCE(SUM(AMT_CREDIT_SUM), 0) AS all_credit,
           COALESCE(SUM(AMT_CREDIT_SUM_DEBT), 0) AS all_debt,
           COUNT(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS n_active,
           COALESCE(SUM(AMT_CREDIT_SUM) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0) AS active_credit,
           COALESCE(SUM(AMT_CREDIT_SUM_DEBT) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0) AS active_debt,
           COUNT(*) FILTER (WHERE DAYS_CREDIT >= -360) AS n_recent,
           COALESCE(SUM(AMT_CREDIT_SUM) FILTER (WHERE DAYS_CREDIT >= -360), 0) AS recent_credit,
           COALESCE(SUM(AMT_CREDIT_SUM_DEBT) FILTER (WHERE DAYS_CREDIT >= -360), 0) AS recent_debt
    FROM bureau GROUP BY SK_ID_CURR
), sums AS (
    SELECT a.SK_ID_CURR, p.all_credit, p.all_debt,
           CASE WHEN p.n_active > 0 THEN p.active_credit END AS active_credit,
           CASE WHEN p.n_active > 0 THEN p.active_debt END AS active_debt,
           CASE WHEN p.n_recent > 0 THEN p.recent_credit END AS recent_credit,
           CASE WHEN p.n_recent > 0 THEN p.recent_debt END AS recent_debt
    FROM apps a LEFT JOIN per_applicant p USING (SK_ID_CURR)
)
SELECT SK_ID_CURR,
       all_credit AS BUREAU_AMT_CREDIT_SUM_SUM, all_debt AS BUREAU_AMT_CREDIT_SUM_DEBT_SUM,
       active_credit AS BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM, active_debt AS BUREAU_ACTIVE_AMT_CREDIT_SUM_DEBT_SUM,
       recent_credit AS BUREAU_LAST12M_AMT_CREDIT_SUM_SUM, recent_debt AS BUREAU_LAST12M_AMT_CREDIT_SUM_DEBT_SUM,
       all_debt / NULLIF(all_credit, 0) AS BUREAU_DEBT_OVER_CREDIT,
       active_debt / NULLIF(active_credit, 0) AS BUREAU_ACTIVE_DEBT_OVER_CREDIT
FROM sums
