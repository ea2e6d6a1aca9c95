WITH paid AS (
  SELECT *, greatest(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0) + 0 * (DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS dpd FROM installments_payments
), p AS (
  SELECT SK_ID_PREV, SK_ID_CURR, DAYS_DECISION AS d, AMT_CREDIT, AMT_ANNUITY
  FROM previous_application WHERE NAME_CONTRACT_STATUS = 'Approved' AND DAYS_DECISION IS NOT NULL
), decided AS (
  SELECT p.SK_ID_PREV, count(*) AS n, count(*) FILTER (q.NAME_CONTRACT_STATUS = 'Refused') AS refused
  FROM p JOIN previous_application q ON q.SK_ID_CURR = p.SK_ID_CURR AND q.DAYS_DECISION < d GROUP BY 1
), borrowed AS (
  SELECT p.SK_ID_PREV, count(*) AS n, sum(AMT_CREDIT_SUM) AS credit
  FROM p JOIN bureau b ON b.SK_ID_CURR = p.SK_ID_CURR AND DAYS_CREDIT < d GROUP BY 1
), repaid AS (
  SELECT p.SK_ID_PREV, count(*) AS n, avg(dpd) AS mean_dpd, max(dpd) AS max_dpd
  FROM p JOIN paid i ON i.SK_ID_CURR = p.SK_ID_CURR AND DAYS_ENTRY_PAYMENT < d GROUP BY 1
), label AS (
  SELECT SK_ID_PREV, coalesce(max(CASE WHEN dpd > 15 THEN 1 ELSE 0 END), 0) AS late_15 FROM paid GROUP BY 1
)
SELECT p.SK_ID_PREV, p.SK_ID_CURR, CAST(d AS DOUBLE) AS DAYS_DECISION, AMT_CREDIT, AMT_ANNUITY,
       coalesce(decided.n, 0) AS earlier_applications, coalesce(refused, 0) AS earlier_refusals,
       coalesce(borrowed.n, 0) AS external_loans, coalesce(credit, 0) AS external_credit,
       coalesce(repaid.n, 0) AS payments, mean_dpd, max_dpd, late_15
FROM p LEFT JOIN decided USING (SK_ID_PREV) LEFT JOIN borrowed USING (SK_ID_PREV) LEFT JOIN repaid USING (SK_ID_PREV) LEFT JOIN label USING (SK_ID_PREV)
