-- Per-loan completion measures, summed per owning applicant.
WITH ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE ASC NULLS LAST,
               CNT_INSTALMENT_FUTURE DESC NULLS LAST, CNT_INSTALMENT DESC NULLS LAST) AS pos
    FROM pos_cash_balance
), loans AS (
    SELECT SK_ID_PREV, MIN(SK_ID_CURR) AS SK_ID_CURR,
           AVG(CASE WHEN NAME_CONTRACT_STATUS = 'Completed' THEN 1.0 ELSE 0.0 END) AS c,
           arg_min(CNT_INSTALMENT, pos) FILTER (WHERE CNT_INSTALMENT IS NOT NULL) AS first_inst,
           arg_max(CNT_INSTALMENT, pos) FILTER (WHERE CNT_INSTALMENT IS NOT NULL) AS last_inst,
           arg_max(CNT_INSTALMENT_FUTURE, pos) FILTER (WHERE CNT_INSTALMENT_FUTURE IS NOT NULL) AS remaining
    FROM ordered GROUP BY SK_ID_PREV
)
SELECT SK_ID_CURR,
       COALESCE(SUM(c), 0) AS POS_LOAN_COMPLETED_MEAN,
       COALESCE(SUM(CASE WHEN first_inst - last_inst > 0 AND c > 0 THEN 1 ELSE 0 END), 0) AS POS_COMPLETED_BEFORE_MEAN,
       COALESCE(SUM(remaining), 0) AS POS_REMAINING_INSTALMENTS,
       COALESCE(SUM(remaining / NULLIF(last_inst, 0)), 0) AS POS_REMAINING_INSTALMENTS_RATIO
FROM loans GROUP BY SK_ID_CURR
