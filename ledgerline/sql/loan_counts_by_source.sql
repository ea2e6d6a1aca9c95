-- Distinct loans per application in each history table (NULL when the table has none).
WITH apps AS (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test),
b AS (SELECT SK_ID_CURR, COUNT(DISTINCT SK_ID_BUREAU) AS n FROM bureau GROUP BY SK_ID_CURR),
p AS (SELECT SK_ID_CURR, COUNT(DISTINCT SK_ID_PREV) AS n FROM previous_application GROUP BY SK_ID_CURR),
s AS (SELECT SK_ID_CURR, COUNT(DISTINCT SK_ID_PREV) AS n FROM pos_cash_balance GROUP BY SK_ID_CURR),
i AS (SELECT SK_ID_CURR, COUNT(DISTINCT SK_ID_PREV) AS n FROM installments_payments GROUP BY SK_ID_CURR),
c AS (SELECT SK_ID_CURR, COUNT(DISTINCT SK_ID_PREV) AS n FROM credit_card_balance GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, b.n AS bureau_loans, p.n AS prior_applications, s.n AS pos_loans,
       i.n AS payment_loans, c.n AS card_loans
FROM apps a LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR) LEFT JOIN s USING (SK_ID_CURR)
LEFT JOIN i USING (SK_ID_CURR) LEFT JOIN c USING (SK_ID_CURR)
