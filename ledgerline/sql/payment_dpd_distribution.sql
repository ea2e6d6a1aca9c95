-- Distribution of days past due per applicant (population skewness and excess kurtosis).
WITH d AS (
    SELECT SK_ID_CURR, CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT <= 0 THEN 0.0
                            ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS DPD
    FROM installments_payments
), m AS (
    SELECT SK_ID_CURR, AVG(DPD) AS mu, COUNT(DPD) AS n, COUNT(*) AS rows FROM d GROUP BY SK_ID_CURR
), c AS (
    SELECT d.SK_ID_CURR, AVG(pow(DPD - mu, 2)) AS m2, AVG(pow(DPD - mu, 3)) AS m3, AVG(pow(DPD - mu, 4)) AS m4
    FROM d JOIN m USING (SK_ID_CURR) GROUP BY d.SK_ID_CURR
)
SELECT d.SK_ID_CURR, COALESCE(SUM(DPD), 0) AS DPD_sum, AVG(DPD) AS DPD_mean, MAX(DPD) AS DPD_max,
       MIN(DPD) AS DPD_min, STDDEV_SAMP(DPD) AS DPD_std, COUNT(DPD) AS DPD_count,
       CASE WHEN ANY_VALUE(m.n) = ANY_VALUE(m.rows) AND ANY_VALUE(c.m2) > 0
            THEN ANY_VALUE(c.m3) / pow(ANY_VALUE(c.m2), 1.5) END AS DPD_skew,
       CASE WHEN ANY_VALUE(m.n) = ANY_VALUE(m.rows) AND ANY_VALUE(c.m2) > 0
            THEN ANY_VALUE(c.m4) / pow(ANY_VALUE(c.m2), 2) - 3 END AS DPD_kurt,
       CASE WHEN ANY_VALUE(m.n) = ANY_VALUE(m.rows)
            THEN quantile_cont(DPD, 0.75) - quantile_cont(DPD, 0.25) END AS DPD_iqr,
       quantile_cont(DPD, 0.5) AS DPD_median
FROM d JOIN m USING (SK_ID_CURR) JOIN c USING (SK_ID_CURR) GROUP BY d.SK_ID_CURR
