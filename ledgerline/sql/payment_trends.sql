-- Least-squares trend of days past due and overpayment over the newest k payments.
WITH grouped AS (
    SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, COALESCE(SUM(AMT_PAYMENT), 0) AS g
    FROM installments_payments GROUP BY SK_ID_PREV, NUM_INSTALMENT_NUMBER
), base AS (
    SELECT p.*, gr.g AS AMT_PAYMENT_GROUPED,
           CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT <= 0 THEN 0.0 ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS DPD,
           CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT <= 0 THEN 0.0 ELSE DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT END AS DBD,
           AMT_PAYMENT - AMT_INSTALMENT AS PAID_OVER_AMOUNT
    FROM installments_payments p
    LEFT JOIN grouped gr ON gr.SK_ID_PREV = p.SK_ID_PREV AND gr.NUM_INSTALMENT_NUMBER = p.NUM_INSTALMENT_NUMBER
), flags AS (
    SELECT *, AMT_INSTALMENT - AMT_PAYMENT_GROUPED AS PAYMENT_DIFFERENCE,
           AMT_INSTALMENT / NULLIF(AMT_PAYMENT_GROUPED, 0) AS PAYMENT_RATIO,
           CASE WHEN PAID_OVER_AMOUNT > 0 THEN 1 ELSE 0 END AS PAID_OVER,
           CASE WHEN DBD > 0 THEN 1 ELSE 0 END AS LATE_PAYMENT,
           CASE WHEN DPD > 7 THEN 1 ELSE 0 END AS DPD_7,
           CASE WHEN DPD > 15 THEN 1 ELSE 0 END AS DPD_15,
           CASE WHEN DBD > 0 THEN AMT_PAYMENT / NULLIF(AMT_INSTALMENT, 0) ELSE 0.0 END AS LATE_PAYMENT_RATIO
    FROM base
), behaviour AS (
    SELECT *, CASE WHEN LATE_PAYMENT_RATIO > 0.05 THEN 1 ELSE 0 END AS SIGNIFICANT_LATE_PAYMENT FROM flags
), ranked AS (
    SELECT SK_ID_CURR, DPD, PAID_OVER_AMOUNT,
           ROW_NUMBER() OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_INSTALMENT DESC NULLS LAST,
               SK_ID_PREV DESC, DAYS_ENTRY_PAYMENT DESC NULLS LAST, AMT_PAYMENT DESC NULLS LAST,
               AMT_INSTALMENT DESC NULLS LAST, NUM_INSTALMENT_NUMBER DESC NULLS LAST) - 1 AS x
    FROM behaviour
), k AS (SELECT unnest([12, 24, 60, 120]) AS k), fits AS (
    SELECT r.SK_ID_CURR, k.k, COUNT(*) AS n, COUNT(DPD) AS n_dpd, COUNT(PAID_OVER_AMOUNT) AS n_po,
           REGR_SLOPE(DPD, x) AS s_dpd, REGR_SLOPE(PAID_OVER_AMOUNT, x) AS s_po
    FROM ranked r JOIN k ON r.x < k.k GROUP BY r.SK_ID_CURR, k.k
), trend AS (
    SELECT SK_ID_CURR, k,
           CASE WHEN n_dpd < n THEN NULL WHEN n = 1 THEN 0.0 ELSE s_dpd END AS t_dpd,
           CASE WHEN n_po < n THEN NULL WHEN n = 1 THEN 0.0 ELSE s_po END AS t_po
    FROM fits
)
SELECT SK_ID_CURR,
    MAX(t_dpd) FILTER (WHERE k = 12) AS "12_TREND_DPD", MAX(t_po) FILTER (WHERE k = 12) AS "12_TREND_PAID_OVER_AMOUNT",
    MAX(t_dpd) FILTER (WHERE k = 24) AS "24_TREND_DPD", MAX(t_po) FILTER (WHERE k = 24) AS "24_TREND_PAID_OVER_AMOUNT",
    MAX(t_dpd) FILTER (WHERE k = 60) AS "60_TREND_DPD", MAX(t_po) FILTER (WHERE k = 60) AS "60_TREND_PAID_OVER_AMOUNT",
    MAX(t_dpd) FILTER (WHERE k = 120) AS "120_TREND_DPD", MAX(t_po) FILTER (WHERE k = 120) AS "120_TREND_PAID_OVER_AMOUNT"
FROM trend GROUP BY SK_ID_CURR
