-- Recipe over approved, still-open loans with their repayment so far (raw day values).
WITH prev AS (
    SELECT *,
        AMT_APPLICATION - AMT_CREDIT AS APPLICATION_CREDIT_DIFF,
        AMT_APPLICATION / NULLIF(AMT_CREDIT, 0) AS APPLICATION_CREDIT_RATIO,
        AMT_CREDIT / NULLIF(AMT_ANNUITY, 0) AS CREDIT_TO_ANNUITY_RATIO,
        AMT_DOWN_PAYMENT / NULLIF(AMT_CREDIT, 0) AS DOWN_PAYMENT_TO_CREDIT,
        (AMT_ANNUITY * CNT_PAYMENT / NULLIF(AMT_CREDIT, 0) - 1) / NULLIF(CNT_PAYMENT, 0) AS SIMPLE_INTERESTS
    FROM previous_application
), cleared AS (
    SELECT * REPLACE (NULLIF(DAYS_FIRST_DRAWING, 365243) AS DAYS_FIRST_DRAWING,
                      NULLIF(DAYS_FIRST_DUE, 365243) AS DAYS_FIRST_DUE,
                      NULLIF(DAYS_LAST_DUE_1ST_VERSION, 365243) AS DAYS_LAST_DUE_1ST_VERSION,
                      NULLIF(DAYS_LAST_DUE, 365243) AS DAYS_LAST_DUE,
                      NULLIF(DAYS_TERMINATION, 365243) AS DAYS_TERMINATION)
    FROM prev
), paid AS (
    SELECT SK_ID_PREV, COALESCE(SUM(AMT_INSTALMENT), 0) AS due, COALESCE(SUM(AMT_PAYMENT), 0) AS paid
    FROM installments_payments GROUP BY SK_ID_PREV
), open AS (
    SELECT p.*, x.paid AS AMT_PAYMENT, x.due - x.paid AS INSTALMENT_PAYMENT_DIFF,
           p.AMT_CREDIT - x.paid AS REMAINING_DEBT, x.paid / NULLIF(p.AMT_CREDIT, 0) AS REPAYMENT_RATIO
    FROM prev p LEFT JOIN paid x USING (SK_ID_PREV)
    WHERE p.NAME_CONTRACT_STATUS = 'Approved' AND p.DAYS_LAST_DUE = 365243
), agg AS (
    SELECT SK_ID_CURR, COUNT(DISTINCT SK_ID_PREV) AS PREV_ACTIVE_SK_ID_PREV_NUNIQUE,
        AVG(SIMPLE_INTERESTS) AS PREV_ACTIVE_SIMPLE_INTERESTS_MEAN,
        MAX(AMT_ANNUITY) AS PREV_ACTIVE_AMT_ANNUITY_MAX, COALESCE(SUM(AMT_ANNUITY), 0) AS PREV_ACTIVE_AMT_ANNUITY_SUM,
        MAX(AMT_APPLICATION) AS PREV_ACTIVE_AMT_APPLICATION_MAX, AVG(AMT_APPLICATION) AS PREV_ACTIVE_AMT_APPLICATION_MEAN,
        COALESCE(SUM(AMT_CREDIT), 0) AS PREV_ACTIVE_AMT_CREDIT_SUM,
        MAX(AMT_DOWN_PAYMENT) AS PREV_ACTIVE_AMT_DOWN_PAYMENT_MAX, AVG(AMT_DOWN_PAYMENT) AS PREV_ACTIVE_AMT_DOWN_PAYMENT_MEAN,
        MIN(DAYS_DECISION) AS PREV_ACTIVE_DAYS_DECISION_MIN, AVG(DAYS_DECISION) AS PREV_ACTIVE_DAYS_DECISION_MEAN,
        AVG(CNT_PAYMENT) AS PREV_ACTIVE_CNT_PAYMENT_MEAN, COALESCE(SUM(CNT_PAYMENT), 0) AS PREV_ACTIVE_CNT_PAYMENT_SUM,
        MIN(DAYS_LAST_DUE_1ST_VERSION) AS PREV_ACTIVE_DAYS_LAST_DUE_1ST_VERSION_MIN,
        MAX(DAYS_LAST_DUE_1ST_VERSION) AS PREV_ACTIVE_DAYS_LAST_DUE_1ST_VERSION_MAX,
        AVG(DAYS_LAST_DUE_1ST_VERSION) AS PREV_ACTIVE_DAYS_LAST_DUE_1ST_VERSION_MEAN,
        COALESCE(SUM(AMT_PAYMENT), 0) AS PREV_ACTIVE_AMT_PAYMENT_SUM,
        AVG(INSTALMENT_PAYMENT_DIFF) AS PREV_ACTIVE_INSTALMENT_PAYMENT_DIFF_MEAN,
        MAX(INSTALMENT_PAYMENT_DIFF) AS PREV_ACTIVE_INSTALMENT_PAYMENT_DIFF_MAX,
        MAX(REMAINING_DEBT) AS PREV_ACTIVE_REMAINING_DEBT_MAX, AVG(REMAINING_DEBT) AS PREV_ACTIVE_REMAINING_DEBT_MEAN,
        COALESCE(SUM(REMAINING_DEBT), 0) AS PREV_ACTIVE_REMAINING_DEBT_SUM,
        AVG(REPAYMENT_RATIO) AS PREV_ACTIVE_REPAYMENT_RATIO_MEAN
    FROM open GROUP BY SK_ID_CURR
)
SELECT *, PREV_ACTIVE_AMT_PAYMENT_SUM / NULLIF(PREV_ACTIVE_AMT_CREDIT_SUM, 0) AS TOTAL_REPAYMENT_RATIO FROM agg
