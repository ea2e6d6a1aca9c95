-- Status shares and month range of each bureau loan's monthly history.
SELECT SK_ID_BUREAU,
       AVG(CASE WHEN STATUS = '0' THEN 1.0 ELSE 0.0 END) AS STATUS_0,
       AVG(CASE WHEN STATUS = '1' THEN 1.0 ELSE 0.0 END) AS STATUS_1,
       AVG(CASE WHEN STATUS = '2' THEN 1.0 ELSE 0.0 END) AS STATUS_2,
       AVG(CASE WHEN STATUS = '3' THEN 1.0 ELSE 0.0 END) AS STATUS_3,
       AVG(CASE WHEN STATUS = '4' THEN 1.0 ELSE 0.0 END) AS STATUS_4,
       AVG(CASE WHEN STATUS = '5' THEN 1.0 ELSE 0.0 END) AS STATUS_5,
       AVG(CASE WHEN STATUS = 'C' THEN 1.0 ELSE 0.0 END) AS STATUS_C,
       AVG(CASE WHEN STATUS = 'X' THEN 1.0 ELSE 0.0 END) AS STATUS_X,
       MIN(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN, MAX(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
       AVG(MONTHS_BALANCE) AS MONTHS_BALANCE_MEAN, COUNT(*) AS MONTHS_BALANCE_SIZE
FROM bureau_balance GROUP BY SK_ID_BUREAU
