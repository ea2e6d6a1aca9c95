-- Mean late-month count over each applicant's three highest loan ids.
WITH loans AS (
    SELECT SK_ID_PREV, MIN(SK_ID_CURR) AS SK_ID_CURR, COUNT(*) FILTER (WHERE SK_DPD > 0) AS late
    FROM pos_cash_balance GROUP BY SK_ID_PREV
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_CURR ORDER BY SK_ID_PREV DESC) AS rn FROM loans
)
SELECT SK_ID_CURR, AVG(late) AS LATE_PAYMENT_SUM FROM ranked WHERE rn <= 3 GROUP BY SK_ID_CURR
