-- Child rows per table link and those whose parent id is missing.
WITH apps AS (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test)
SELECT 'bureau' AS child_table, 'applications' AS parent_table, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps WHERE SK_ID_CURR IS NOT NULL)) AS orphan_rows
FROM bureau
UNION ALL
SELECT 'bureau_balance', 'bureau', COUNT(*),
       COUNT(*) FILTER (WHERE SK_ID_BUREAU IS NULL OR SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau WHERE SK_ID_BUREAU IS NOT NULL))
FROM bureau_balance
UNION ALL
SELECT 'previous_application', 'applications', COUNT(*),
       COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps WHERE SK_ID_CURR IS NOT NULL))
FROM previous_application
UNION ALL
SELECT 'pos_cash_balance', 'previous_application', COUNT(*),
       COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL OR SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL))
FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments', 'previous_application', COUNT(*),
       COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL OR SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL))
FROM installments_payments
UNION ALL
SELECT 'credit_card_balance', 'previous_application', COUNT(*),
       COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL OR SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL))
FROM credit_card_balance
