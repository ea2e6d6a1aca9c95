"""Declared schemas of the eight input tables.

Reading with a declared schema keeps types stable across files and formats:
``STATUS`` stays a string even when a file holds only digits, ids are always
``bigint`` and every money or day column is ``double``.  Columns the features
do not use are declared too, so they pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Document flags FLAG_DOCUMENT_2 ... FLAG_DOCUMENT_21 (0/1 integers).
DOCUMENT_FLAGS = [f"FLAG_DOCUMENT_{i}" for i in range(2, 22)]

_APPLICATION_HEAD = (
    "SK_ID_CURR BIGINT, TARGET INT, NAME_CONTRACT_TYPE STRING, CODE_GENDER STRING, "
    "FLAG_OWN_CAR STRING, FLAG_OWN_REALTY STRING, CNT_CHILDREN INT, AMT_INCOME_TOTAL DOUBLE, "
    "AMT_CREDIT DOUBLE, AMT_ANNUITY DOUBLE, AMT_GOODS_PRICE DOUBLE, NAME_TYPE_SUITE STRING, "
    "NAME_INCOME_TYPE STRING, NAME_EDUCATION_TYPE STRING, NAME_FAMILY_STATUS STRING, "
    "NAME_HOUSING_TYPE STRING, REGION_POPULATION_RELATIVE DOUBLE, DAYS_BIRTH DOUBLE, "
    "DAYS_EMPLOYED DOUBLE, DAYS_REGISTRATION DOUBLE, DAYS_ID_PUBLISH DOUBLE, OWN_CAR_AGE DOUBLE, "
    "FLAG_MOBIL INT, FLAG_EMP_PHONE INT, FLAG_CONT_MOBILE INT, FLAG_PHONE INT, FLAG_EMAIL INT, "
    "OCCUPATION_TYPE STRING, CNT_FAM_MEMBERS DOUBLE, REGION_RATING_CLIENT INT, "
    "WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START INT, "
    "LIVE_REGION_NOT_WORK_REGION INT, ORGANIZATION_TYPE STRING, EXT_SOURCE_1 DOUBLE, "
    "EXT_SOURCE_2 DOUBLE, EXT_SOURCE_3 DOUBLE, COMMONAREA_MODE DOUBLE, FLOORSMAX_MODE DOUBLE, "
    "FLOORSMIN_MODE DOUBLE, LIVINGAPARTMENTS_MODE DOUBLE, LIVINGAREA_MODE DOUBLE, "
    "NONLIVINGAPARTMENTS_MODE DOUBLE, NONLIVINGAREA_MODE DOUBLE, ELEVATORS_MEDI DOUBLE, "
    "EMERGENCYSTATE_MODE STRING, FONDKAPREMONT_MODE STRING, HOUSETYPE_MODE STRING, "
    "WALLSMATERIAL_MODE STRING, DAYS_LAST_PHONE_CHANGE DOUBLE"
)
_APPLICATION_TAIL = "AMT_REQ_CREDIT_BUREAU_HOUR DOUBLE, AMT_REQ_CREDIT_BUREAU_WEEK DOUBLE"

APPLICATION_DDL = ", ".join(
    [_APPLICATION_HEAD] + [f"{c} INT" for c in DOCUMENT_FLAGS] + [_APPLICATION_TAIL])

BUREAU_DDL = (
    "SK_ID_CURR BIGINT, SK_ID_BUREAU BIGINT, CREDIT_ACTIVE STRING, CREDIT_CURRENCY STRING, "
    "DAYS_CREDIT DOUBLE, CREDIT_DAY_OVERDUE INT, DAYS_CREDIT_ENDDATE DOUBLE, "
    "DAYS_ENDDATE_FACT DOUBLE, AMT_CREDIT_MAX_OVERDUE DOUBLE, CNT_CREDIT_PROLONG INT, "
    "AMT_CREDIT_SUM DOUBLE, AMT_CREDIT_SUM_DEBT DOUBLE, AMT_CREDIT_SUM_LIMIT DOUBLE, "
    "AMT_CREDIT_SUM_OVERDUE DOUBLE, CREDIT_TYPE STRING, DAYS_CREDIT_UPDATE DOUBLE, AMT_ANNUITY DOUBLE"
)

BUREAU_BALANCE_DDL = "SK_ID_BUREAU BIGINT, MONTHS_BALANCE INT, STATUS STRING"

PREVIOUS_APPLICATION_DDL = (
    "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NAME_CONTRACT_TYPE STRING, AMT_ANNUITY DOUBLE, "
    "AMT_APPLICATION DOUBLE, AMT_CREDIT DOUBLE, AMT_DOWN_PAYMENT DOUBLE, AMT_GOODS_PRICE DOUBLE, "
    "WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START INT, "
    "FLAG_LAST_APPL_PER_CONTRACT STRING, NFLAG_LAST_APPL_IN_DAY INT, RATE_DOWN_PAYMENT DOUBLE, "
    "NAME_CASH_LOAN_PURPOSE STRING, NAME_CONTRACT_STATUS STRING, DAYS_DECISION DOUBLE, "
    "NAME_PAYMENT_TYPE STRING, CODE_REJECT_REASON STRING, NAME_TYPE_SUITE STRING, "
    "NAME_CLIENT_TYPE STRING, NAME_GOODS_CATEGORY STRING, NAME_PORTFOLIO STRING, "
    "NAME_PRODUCT_TYPE STRING, CHANNEL_TYPE STRING, SELLERPLACE_AREA INT, "
    "NAME_SELLER_INDUSTRY STRING, CNT_PAYMENT DOUBLE, NAME_YIELD_GROUP STRING, "
    "PRODUCT_COMBINATION STRING, DAYS_FIRST_DRAWING DOUBLE, DAYS_FIRST_DUE DOUBLE, "
    "DAYS_LAST_DUE_1ST_VERSION DOUBLE, DAYS_LAST_DUE DOUBLE, DAYS_TERMINATION DOUBLE, "
    "NFLAG_INSURED_ON_APPROVAL DOUBLE"
)

POS_CASH_DDL = (
    "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE INT, CNT_INSTALMENT DOUBLE, "
    "CNT_INSTALMENT_FUTURE DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD INT, SK_DPD_DEF INT"
)

INSTALLMENTS_DDL = (
    "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NUM_INSTALMENT_VERSION DOUBLE, "
    "NUM_INSTALMENT_NUMBER INT, DAYS_INSTALMENT DOUBLE, DAYS_ENTRY_PAYMENT DOUBLE, "
    "AMT_INSTALMENT DOUBLE, AMT_PAYMENT DOUBLE"
)

CREDIT_CARD_DDL = (
    "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE INT, AMT_BALANCE DOUBLE, "
    "AMT_CREDIT_LIMIT_ACTUAL DOUBLE, AMT_DRAWINGS_ATM_CURRENT DOUBLE, AMT_DRAWINGS_CURRENT DOUBLE, "
    "AMT_DRAWINGS_OTHER_CURRENT DOUBLE, AMT_DRAWINGS_POS_CURRENT DOUBLE, "
    "AMT_INST_MIN_REGULARITY DOUBLE, AMT_PAYMENT_CURRENT DOUBLE, AMT_PAYMENT_TOTAL_CURRENT DOUBLE, "
    "AMT_RECEIVABLE_PRINCIPAL DOUBLE, AMT_RECIVABLE DOUBLE, AMT_TOTAL_RECEIVABLE DOUBLE, "
    "CNT_DRAWINGS_ATM_CURRENT DOUBLE, CNT_DRAWINGS_CURRENT INT, CNT_DRAWINGS_OTHER_CURRENT DOUBLE, "
    "CNT_DRAWINGS_POS_CURRENT DOUBLE, CNT_INSTALMENT_MATURE_CUM DOUBLE, "
    "NAME_CONTRACT_STATUS STRING, SK_DPD INT, SK_DPD_DEF INT"
)

# Logical table name -> declared schema (DDL).  The test table, which has no
# label, uses the application schema without TARGET.
TABLE_DDL = {
    "application_train": APPLICATION_DDL,
    "application_test": APPLICATION_DDL.replace("TARGET INT, ", ""),
    "bureau": BUREAU_DDL,
    "bureau_balance": BUREAU_BALANCE_DDL,
    "previous_application": PREVIOUS_APPLICATION_DDL,
    "pos_cash_balance": POS_CASH_DDL,
    "installments_payments": INSTALLMENTS_DDL,
    "credit_card_balance": CREDIT_CARD_DDL,
}


def schema_of(table: str) -> StructType:
    """Declared ``StructType`` of a logical table."""
    return StructType.fromDDL(TABLE_DDL[table])
