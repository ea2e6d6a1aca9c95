WITH reported AS (
  SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE AS m, STATUS AS s FROM bureau_balance WHERE MONTHS_BALANCE IS NOT NULL
), loan AS (
  SELECT DISTINCT SK_ID_BUREAU, CREDIT_TYPE FROM bureau
), moves AS (
  SELECT CREDIT_TYPE, a.s AS from_status, b.s AS to_status, count(*) AS moves
  FROM reported a JOIN reported b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.m = a.m + 1
  LEFT JOIN loan l ON l.SK_ID_BUREAU = a.SK_ID_BUREAU
  GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY CREDIT_TYPE, from_status) AS share FROM moves
