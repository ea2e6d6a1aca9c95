-- Each loan's current snapshot: newest month, then the stated tie-breaks.
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, CNT_INSTALMENT, CNT_INSTALMENT_FUTURE,
       NAME_CONTRACT_STATUS, SK_DPD, SK_DPD_DEF
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE DESC NULLS LAST,
        SK_DPD DESC NULLS LAST, SK_DPD_DEF DESC NULLS LAST, CNT_INSTALMENT_FUTURE DESC NULLS LAST,
        CNT_INSTALMENT DESC NULLS LAST, NAME_CONTRACT_STATUS ASC NULLS LAST, SK_ID_CURR ASC) AS rn
    FROM pos_cash_balance)
WHERE rn = 1
