WITH snap AS (
  SELECT SK_ID_PREV, MONTHS_BALANCE - min(MONTHS_BALANCE) OVER (PARTITION BY SK_ID_PREV) AS k, coalesce(SK_DPD, 0) AS dpd
  FROM pos_cash_balance
  WHERE MONTHS_BALANCE IS NOT NULL AND SK_ID_PREV IN (SELECT SK_ID_PREV FROM previous_application)
), loan AS (
  SELECT SK_ID_PREV, max(k) AS last, min(k) FILTER (dpd > 0) AS late, min(k) FILTER (dpd > 15) AS late_15 FROM snap GROUP BY 1
), own AS (
  SELECT NAME_CONTRACT_TYPE AS c, NAME_YIELD_GROUP AS y, loan.* FROM loan JOIN previous_application USING (SK_ID_PREV)
), reported AS (
  SELECT DISTINCT c, y, k FROM snap JOIN own USING (SK_ID_PREV)
)
SELECT r.c AS NAME_CONTRACT_TYPE, r.y AS NAME_YIELD_GROUP, CAST(r.k AS BIGINT) AS month_on_book,
       count(*) AS loans, count(*) FILTER (late <= r.k) AS late_loans, count(*) FILTER (late_15 <= r.k) AS late_15_loans,
       count(*) FILTER (late <= r.k) / count(*) AS late_share, count(*) FILTER (late_15 <= r.k) / count(*) AS late_15_share
FROM reported r JOIN own o ON r.c IS NOT DISTINCT FROM o.c AND r.y IS NOT DISTINCT FROM o.y AND o.last >= r.k
GROUP BY r.c, r.y, r.k
