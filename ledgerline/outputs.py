"""Output schemas of the library's jobs: column names and types, in order.

Each job selects exactly these columns with these types (see
``operators.shape.conform``), so its result has a stable schema.
"""

OUTPUT_COLUMNS = {
    "affordability_ratios": (
        "SK_ID_CURR bigint, CREDIT_TO_ANNUITY_RATIO double, CREDIT_TO_GOODS_RATIO double, "
        "ANNUITY_TO_INCOME_RATIO double, CREDIT_TO_INCOME_RATIO double, INCOME_TO_EMPLOYED_RATIO "
        "double, INCOME_TO_BIRTH_RATIO double, EMPLOYED_TO_BIRTH_RATIO double, ID_TO_BIRTH_RATIO "
        "double, CAR_TO_BIRTH_RATIO double, CAR_TO_EMPLOYED_RATIO double"
    ),
    "applicant_age_band": (
        "SK_ID_CURR bigint, AGE_RANGE int"
    ),
    "application_cleaning": (
        "SK_ID_CURR bigint, TARGET int, CODE_GENDER string, AMT_INCOME_TOTAL double, "
        "DAYS_EMPLOYED double, DAYS_LAST_PHONE_CHANGE double"
    ),
    "application_column_narrowing": (
        "column_name string, min_value double, max_value double, narrow_type string"
    ),
    "application_label_encoding": (
        "SK_ID_CURR bigint, NAME_CONTRACT_TYPE int, CODE_GENDER int, FLAG_OWN_CAR int, "
        "FLAG_OWN_REALTY int, NAME_TYPE_SUITE int, NAME_INCOME_TYPE int, NAME_EDUCATION_TYPE int, "
        "NAME_FAMILY_STATUS int, NAME_HOUSING_TYPE int, OCCUPATION_TYPE int, "
        "WEEKDAY_APPR_PROCESS_START int, ORGANIZATION_TYPE int, EMERGENCYSTATE_MODE int, "
        "FONDKAPREMONT_MODE int, HOUSETYPE_MODE int, WALLSMATERIAL_MODE int"
    ),
    "approved_application_aggregates": (
        "SK_ID_CURR bigint, APPROVED_SK_ID_PREV_NUNIQUE bigint, APPROVED_AMT_ANNUITY_MIN double, "
        "APPROVED_AMT_ANNUITY_MAX double, APPROVED_AMT_ANNUITY_MEAN double, "
        "APPROVED_AMT_CREDIT_MIN double, APPROVED_AMT_CREDIT_MAX double, APPROVED_AMT_CREDIT_MEAN "
        "double, APPROVED_AMT_DOWN_PAYMENT_MAX double, APPROVED_AMT_GOODS_PRICE_MAX double, "
        "APPROVED_HOUR_APPR_PROCESS_START_MIN int, APPROVED_HOUR_APPR_PROCESS_START_MAX int, "
        "APPROVED_DAYS_DECISION_MIN double, APPROVED_DAYS_DECISION_MEAN double, "
        "APPROVED_CNT_PAYMENT_MAX double, APPROVED_CNT_PAYMENT_MEAN double, "
        "APPROVED_DAYS_TERMINATION_MEAN double, APPROVED_CREDIT_TO_ANNUITY_RATIO_MEAN double, "
        "APPROVED_CREDIT_TO_ANNUITY_RATIO_MAX double, APPROVED_APPLICATION_CREDIT_DIFF_MAX "
        "double, APPROVED_APPLICATION_CREDIT_RATIO_MIN double, "
        "APPROVED_APPLICATION_CREDIT_RATIO_MAX double, APPROVED_APPLICATION_CREDIT_RATIO_MEAN "
        "double, APPROVED_DAYS_FIRST_DRAWING_MAX double, APPROVED_DAYS_FIRST_DRAWING_MEAN double, "
        "APPROVED_DAYS_FIRST_DUE_MIN double, APPROVED_DAYS_FIRST_DUE_MEAN double, "
        "APPROVED_DAYS_LAST_DUE_1ST_VERSION_MIN double, APPROVED_DAYS_LAST_DUE_1ST_VERSION_MAX "
        "double, APPROVED_DAYS_LAST_DUE_1ST_VERSION_MEAN double, APPROVED_DAYS_LAST_DUE_MAX "
        "double, APPROVED_DAYS_LAST_DUE_MEAN double, APPROVED_DAYS_LAST_DUE_DIFF_MIN double, "
        "APPROVED_DAYS_LAST_DUE_DIFF_MAX double, APPROVED_DAYS_LAST_DUE_DIFF_MEAN double, "
        "APPROVED_SIMPLE_INTERESTS_MIN double, APPROVED_SIMPLE_INTERESTS_MAX double, "
        "APPROVED_SIMPLE_INTERESTS_MEAN double"
    ),
    "approximate_cohort_medians": (
        "SK_ID_CURR bigint, GROUP1_EXT_SOURCES_MEDIAN double, GROUP1_INCOME_MEDIAN double, "
        "GROUP1_CREDIT_TO_ANNUITY_MEDIAN double, GROUP1_CREDIT_MEDIAN double, "
        "GROUP1_ANNUITY_MEDIAN double"
    ),
    "bureau_active_loan_aggregates": (
        "SK_ID_CURR bigint, BUREAU_ACTIVE_DAYS_CREDIT_MAX double, BUREAU_ACTIVE_DAYS_CREDIT_MEAN "
        "double, BUREAU_ACTIVE_DAYS_CREDIT_ENDDATE_MIN double, "
        "BUREAU_ACTIVE_DAYS_CREDIT_ENDDATE_MAX double, BUREAU_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MAX "
        "double, BUREAU_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MEAN double, "
        "BUREAU_ACTIVE_AMT_CREDIT_SUM_MAX double, BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM double, "
        "BUREAU_ACTIVE_AMT_CREDIT_SUM_DEBT_MEAN double, BUREAU_ACTIVE_AMT_CREDIT_SUM_DEBT_SUM "
        "double, BUREAU_ACTIVE_AMT_CREDIT_SUM_OVERDUE_MAX double, "
        "BUREAU_ACTIVE_AMT_CREDIT_SUM_OVERDUE_MEAN double, BUREAU_ACTIVE_DAYS_CREDIT_UPDATE_MIN "
        "double, BUREAU_ACTIVE_DAYS_CREDIT_UPDATE_MEAN double, BUREAU_ACTIVE_DEBT_PERCENTAGE_MEAN "
        "double, BUREAU_ACTIVE_DEBT_CREDIT_DIFF_MEAN double, "
        "BUREAU_ACTIVE_CREDIT_TO_ANNUITY_RATIO_MEAN double, "
        "BUREAU_ACTIVE_MONTHS_BALANCE_MEAN_MEAN double, BUREAU_ACTIVE_MONTHS_BALANCE_MEAN_VAR "
        "double, BUREAU_ACTIVE_MONTHS_BALANCE_SIZE_MEAN double, "
        "BUREAU_ACTIVE_MONTHS_BALANCE_SIZE_SUM double"
    ),
    "bureau_balance_loan_summary": (
        "SK_ID_BUREAU bigint, STATUS_0 double, STATUS_1 double, STATUS_2 double, STATUS_3 double, "
        "STATUS_4 double, STATUS_5 double, STATUS_C double, STATUS_X double, MONTHS_BALANCE_MIN "
        "int, MONTHS_BALANCE_MAX int, MONTHS_BALANCE_MEAN double, MONTHS_BALANCE_SIZE bigint"
    ),
    "bureau_closed_loan_aggregates": (
        "SK_ID_CURR bigint, BUREAU_CLOSED_DAYS_CREDIT_MAX double, BUREAU_CLOSED_DAYS_CREDIT_VAR "
        "double, BUREAU_CLOSED_DAYS_CREDIT_ENDDATE_MAX double, "
        "BUREAU_CLOSED_AMT_CREDIT_MAX_OVERDUE_MAX double, "
        "BUREAU_CLOSED_AMT_CREDIT_MAX_OVERDUE_MEAN double, "
        "BUREAU_CLOSED_AMT_CREDIT_SUM_OVERDUE_MEAN double, BUREAU_CLOSED_AMT_CREDIT_SUM_MAX "
        "double, BUREAU_CLOSED_AMT_CREDIT_SUM_MEAN double, BUREAU_CLOSED_AMT_CREDIT_SUM_SUM "
        "double, BUREAU_CLOSED_AMT_CREDIT_SUM_DEBT_MAX double, "
        "BUREAU_CLOSED_AMT_CREDIT_SUM_DEBT_SUM double, BUREAU_CLOSED_DAYS_CREDIT_UPDATE_MAX "
        "double, BUREAU_CLOSED_ENDDATE_DIF_MEAN double, BUREAU_CLOSED_STATUS_12345_MEAN double"
    ),
    "bureau_credit_exposure": (
        "SK_ID_CURR bigint, BUREAU_AMT_CREDIT_SUM_SUM double, BUREAU_AMT_CREDIT_SUM_DEBT_SUM "
        "double, BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM double, BUREAU_ACTIVE_AMT_CREDIT_SUM_DEBT_SUM "
        "double, BUREAU_LAST12M_AMT_CREDIT_SUM_SUM double, BUREAU_LAST12M_AMT_CREDIT_SUM_DEBT_SUM "
        "double, BUREAU_DEBT_OVER_CREDIT double, BUREAU_ACTIVE_DEBT_OVER_CREDIT double"
    ),
    "bureau_credit_type_aggregates": (
        "SK_ID_CURR bigint, BUREAU_CONSUMER_DAYS_CREDIT_MEAN double, "
        "BUREAU_CONSUMER_DAYS_CREDIT_MAX double, BUREAU_CONSUMER_AMT_CREDIT_MAX_OVERDUE_MEAN "
        "double, BUREAU_CONSUMER_AMT_CREDIT_MAX_OVERDUE_MAX double, "
        "BUREAU_CONSUMER_AMT_CREDIT_SUM_MEAN double, BUREAU_CONSUMER_AMT_CREDIT_SUM_MAX double, "
        "BUREAU_CONSUMER_AMT_CREDIT_SUM_DEBT_MEAN double, BUREAU_CONSUMER_AMT_CREDIT_SUM_DEBT_MAX "
        "double, BUREAU_CONSUMER_DEBT_PERCENTAGE_MEAN double, "
        "BUREAU_CONSUMER_DEBT_CREDIT_DIFF_MEAN double, BUREAU_CREDIT_DAYS_CREDIT_MEAN double, "
        "BUREAU_CREDIT_DAYS_CREDIT_MAX double, BUREAU_CREDIT_AMT_CREDIT_MAX_OVERDUE_MEAN double, "
        "BUREAU_CREDIT_AMT_CREDIT_MAX_OVERDUE_MAX double, BUREAU_CREDIT_AMT_CREDIT_SUM_MEAN "
        "double, BUREAU_CREDIT_AMT_CREDIT_SUM_MAX double, BUREAU_CREDIT_AMT_CREDIT_SUM_DEBT_MEAN "
        "double, BUREAU_CREDIT_AMT_CREDIT_SUM_DEBT_MAX double, BUREAU_CREDIT_DEBT_PERCENTAGE_MEAN "
        "double, BUREAU_CREDIT_DEBT_CREDIT_DIFF_MEAN double, BUREAU_MORTGAGE_DAYS_CREDIT_MEAN "
        "double, BUREAU_MORTGAGE_DAYS_CREDIT_MAX double, "
        "BUREAU_MORTGAGE_AMT_CREDIT_MAX_OVERDUE_MEAN double, "
        "BUREAU_MORTGAGE_AMT_CREDIT_MAX_OVERDUE_MAX double, BUREAU_MORTGAGE_AMT_CREDIT_SUM_MEAN "
        "double, BUREAU_MORTGAGE_AMT_CREDIT_SUM_MAX double, "
        "BUREAU_MORTGAGE_AMT_CREDIT_SUM_DEBT_MEAN double, BUREAU_MORTGAGE_AMT_CREDIT_SUM_DEBT_MAX "
        "double, BUREAU_MORTGAGE_DEBT_PERCENTAGE_MEAN double, "
        "BUREAU_MORTGAGE_DEBT_CREDIT_DIFF_MEAN double, BUREAU_CAR_DAYS_CREDIT_MEAN double, "
        "BUREAU_CAR_DAYS_CREDIT_MAX double, BUREAU_CAR_AMT_CREDIT_MAX_OVERDUE_MEAN double, "
        "BUREAU_CAR_AMT_CREDIT_MAX_OVERDUE_MAX double, BUREAU_CAR_AMT_CREDIT_SUM_MEAN double, "
        "BUREAU_CAR_AMT_CREDIT_SUM_MAX double, BUREAU_CAR_AMT_CREDIT_SUM_DEBT_MEAN double, "
        "BUREAU_CAR_AMT_CREDIT_SUM_DEBT_MAX double, BUREAU_CAR_DEBT_PERCENTAGE_MEAN double, "
        "BUREAU_CAR_DEBT_CREDIT_DIFF_MEAN double, BUREAU_MICROLOAN_DAYS_CREDIT_MEAN double, "
        "BUREAU_MICROLOAN_DAYS_CREDIT_MAX double, BUREAU_MICROLOAN_AMT_CREDIT_MAX_OVERDUE_MEAN "
        "double, BUREAU_MICROLOAN_AMT_CREDIT_MAX_OVERDUE_MAX double, "
        "BUREAU_MICROLOAN_AMT_CREDIT_SUM_MEAN double, BUREAU_MICROLOAN_AMT_CREDIT_SUM_MAX double, "
        "BUREAU_MICROLOAN_AMT_CREDIT_SUM_DEBT_MEAN double, "
        "BUREAU_MICROLOAN_AMT_CREDIT_SUM_DEBT_MAX double, BUREAU_MICROLOAN_DEBT_PERCENTAGE_MEAN "
        "double, BUREAU_MICROLOAN_DEBT_CREDIT_DIFF_MEAN double"
    ),
    "bureau_last_loan_max_overdue": (
        "SK_ID_CURR bigint, AMT_CREDIT_MAX_OVERDUE double"
    ),
    "bureau_loan_length_peers": (
        "MONTHS_BALANCE_SIZE bigint, LL_AMT_CREDIT_MAX_OVERDUE double, LL_AMT_CREDIT_SUM_OVERDUE "
        "double, LL_AMT_CREDIT_SUM double, LL_AMT_CREDIT_SUM_DEBT double, LL_DEBT_PERCENTAGE "
        "double, LL_DEBT_CREDIT_DIFF double, LL_STATUS_0 double, LL_STATUS_12345 double"
    ),
    "bureau_loan_measures": (
        "SK_ID_BUREAU bigint, SK_ID_CURR bigint, CREDIT_DURATION double, ENDDATE_DIF double, "
        "DEBT_PERCENTAGE double, DEBT_CREDIT_DIFF double, CREDIT_TO_ANNUITY_RATIO double, "
        "MONTHS_BALANCE_SIZE bigint, MONTHS_BALANCE_MEAN double, STATUS_0 double, STATUS_12345 "
        "double"
    ),
    "bureau_overall_aggregates": (
        "SK_ID_CURR bigint, BUREAU_SK_ID_BUREAU_NUNIQUE bigint, BUREAU_DAYS_CREDIT_MIN double, "
        "BUREAU_DAYS_CREDIT_MAX double, BUREAU_DAYS_CREDIT_MEAN double, "
        "BUREAU_DAYS_CREDIT_ENDDATE_MIN double, BUREAU_DAYS_CREDIT_ENDDATE_MAX double, "
        "BUREAU_AMT_CREDIT_MAX_OVERDUE_MAX double, BUREAU_AMT_CREDIT_MAX_OVERDUE_MEAN double, "
        "BUREAU_AMT_CREDIT_SUM_MAX double, BUREAU_AMT_CREDIT_SUM_MEAN double, "
        "BUREAU_AMT_CREDIT_SUM_SUM double, BUREAU_AMT_CREDIT_SUM_DEBT_MAX double, "
        "BUREAU_AMT_CREDIT_SUM_DEBT_MEAN double, BUREAU_AMT_CREDIT_SUM_DEBT_SUM double, "
        "BUREAU_AMT_CREDIT_SUM_OVERDUE_MAX double, BUREAU_AMT_CREDIT_SUM_OVERDUE_MEAN double, "
        "BUREAU_AMT_CREDIT_SUM_OVERDUE_SUM double, BUREAU_AMT_ANNUITY_MEAN double, "
        "BUREAU_DEBT_CREDIT_DIFF_MEAN double, BUREAU_DEBT_CREDIT_DIFF_SUM double, "
        "BUREAU_MONTHS_BALANCE_MEAN_MEAN double, BUREAU_MONTHS_BALANCE_MEAN_VAR double, "
        "BUREAU_MONTHS_BALANCE_SIZE_MEAN double, BUREAU_MONTHS_BALANCE_SIZE_SUM double, "
        "BUREAU_STATUS_0_MEAN double, BUREAU_STATUS_1_MEAN double, BUREAU_STATUS_12345_MEAN "
        "double, BUREAU_STATUS_C_MEAN double, BUREAU_STATUS_X_MEAN double, "
        "BUREAU_CREDIT_ACTIVE_Active_MEAN double, BUREAU_CREDIT_ACTIVE_Closed_MEAN double, "
        "BUREAU_CREDIT_ACTIVE_Sold_MEAN double, BUREAU_CREDIT_TYPE_Consumer_credit_MEAN double, "
        "BUREAU_CREDIT_TYPE_Credit_card_MEAN double, BUREAU_CREDIT_TYPE_Car_loan_MEAN double, "
        "BUREAU_CREDIT_TYPE_Mortgage_MEAN double, BUREAU_CREDIT_TYPE_Microloan_MEAN double, "
        "BUREAU_LL_AMT_CREDIT_SUM_OVERDUE_MEAN double, BUREAU_LL_DEBT_CREDIT_DIFF_MEAN double, "
        "BUREAU_LL_STATUS_12345_MEAN double"
    ),
    "bureau_recent_window_aggregates": (
        "SK_ID_CURR bigint, BUREAU_LAST6M_AMT_CREDIT_MAX_OVERDUE_MAX double, "
        "BUREAU_LAST6M_AMT_CREDIT_MAX_OVERDUE_MEAN double, "
        "BUREAU_LAST6M_AMT_CREDIT_SUM_OVERDUE_MEAN double, BUREAU_LAST6M_AMT_CREDIT_SUM_MAX "
        "double, BUREAU_LAST6M_AMT_CREDIT_SUM_SUM double, BUREAU_LAST6M_AMT_CREDIT_SUM_DEBT_MEAN "
        "double, BUREAU_LAST6M_AMT_CREDIT_SUM_DEBT_SUM double, BUREAU_LAST6M_DEBT_PERCENTAGE_MEAN "
        "double, BUREAU_LAST6M_DEBT_CREDIT_DIFF_MEAN double, BUREAU_LAST6M_STATUS_0_MEAN double, "
        "BUREAU_LAST6M_STATUS_12345_MEAN double, BUREAU_LAST12M_AMT_CREDIT_MAX_OVERDUE_MAX "
        "double, BUREAU_LAST12M_AMT_CREDIT_MAX_OVERDUE_MEAN double, "
        "BUREAU_LAST12M_AMT_CREDIT_SUM_OVERDUE_MEAN double, BUREAU_LAST12M_AMT_CREDIT_SUM_MAX "
        "double, BUREAU_LAST12M_AMT_CREDIT_SUM_SUM double, "
        "BUREAU_LAST12M_AMT_CREDIT_SUM_DEBT_MEAN double, BUREAU_LAST12M_AMT_CREDIT_SUM_DEBT_SUM "
        "double, BUREAU_LAST12M_DEBT_PERCENTAGE_MEAN double, BUREAU_LAST12M_DEBT_CREDIT_DIFF_MEAN "
        "double, BUREAU_LAST12M_STATUS_0_MEAN double, BUREAU_LAST12M_STATUS_12345_MEAN double, "
        "BUREAU_LAST24M_AMT_CREDIT_MAX_OVERDUE_MAX double, "
        "BUREAU_LAST24M_AMT_CREDIT_MAX_OVERDUE_MEAN double, "
        "BUREAU_LAST24M_AMT_CREDIT_SUM_OVERDUE_MEAN double, BUREAU_LAST24M_AMT_CREDIT_SUM_MAX "
        "double, BUREAU_LAST24M_AMT_CREDIT_SUM_SUM double, "
        "BUREAU_LAST24M_AMT_CREDIT_SUM_DEBT_MEAN double, BUREAU_LAST24M_AMT_CREDIT_SUM_DEBT_SUM "
        "double, BUREAU_LAST24M_DEBT_PERCENTAGE_MEAN double, BUREAU_LAST24M_DEBT_CREDIT_DIFF_MEAN "
        "double, BUREAU_LAST24M_STATUS_0_MEAN double, BUREAU_LAST24M_STATUS_12345_MEAN double, "
        "BUREAU_LAST36M_AMT_CREDIT_MAX_OVERDUE_MAX double, "
        "BUREAU_LAST36M_AMT_CREDIT_MAX_OVERDUE_MEAN double, "
        "BUREAU_LAST36M_AMT_CREDIT_SUM_OVERDUE_MEAN double, BUREAU_LAST36M_AMT_CREDIT_SUM_MAX "
        "double, BUREAU_LAST36M_AMT_CREDIT_SUM_SUM double, "
        "BUREAU_LAST36M_AMT_CREDIT_SUM_DEBT_MEAN double, BUREAU_LAST36M_AMT_CREDIT_SUM_DEBT_SUM "
        "double, BUREAU_LAST36M_DEBT_PERCENTAGE_MEAN double, BUREAU_LAST36M_DEBT_CREDIT_DIFF_MEAN "
        "double, BUREAU_LAST36M_STATUS_0_MEAN double, BUREAU_LAST36M_STATUS_12345_MEAN double"
    ),
    "credit_annuity_ratio_peer_stats": (
        "SK_ID_CURR bigint, CTAR_EXT_SOURCE_1_MEAN double, CTAR_EXT_SOURCE_1_MEDIAN double, "
        "CTAR_EXT_SOURCE_1_STD double, CTAR_EXT_SOURCE_2_MEAN double, CTAR_EXT_SOURCE_2_MEDIAN "
        "double, CTAR_EXT_SOURCE_2_STD double, CTAR_EXT_SOURCE_3_MEAN double, "
        "CTAR_EXT_SOURCE_3_MEDIAN double, CTAR_EXT_SOURCE_3_STD double, "
        "CTAR_BUREAU_ACTIVE_DAYS_CREDIT_MEAN_MEAN double, "
        "CTAR_BUREAU_ACTIVE_DAYS_CREDIT_MEAN_MEDIAN double, "
        "CTAR_BUREAU_ACTIVE_DAYS_CREDIT_MEAN_STD double, CTAR_APPROVED_CNT_PAYMENT_MEAN_MEAN "
        "double, CTAR_APPROVED_CNT_PAYMENT_MEAN_MEDIAN double, CTAR_APPROVED_CNT_PAYMENT_MEAN_STD "
        "double, CTAR_EXT_SOURCES_PROD_MEAN double, CTAR_EXT_SOURCES_PROD_MEDIAN double, "
        "CTAR_EXT_SOURCES_PROD_STD double, CTAR_CREDIT_TO_GOODS_RATIO_MEAN double, "
        "CTAR_CREDIT_TO_GOODS_RATIO_MEDIAN double, CTAR_CREDIT_TO_GOODS_RATIO_STD double, "
        "CTAR_INS_DAYS_ENTRY_PAYMENT_MAX_MEAN double, CTAR_INS_DAYS_ENTRY_PAYMENT_MAX_MEDIAN "
        "double, CTAR_INS_DAYS_ENTRY_PAYMENT_MAX_STD double, CTAR_EMPLOYED_TO_BIRTH_RATIO_MEAN "
        "double, CTAR_EMPLOYED_TO_BIRTH_RATIO_MEDIAN double, CTAR_EMPLOYED_TO_BIRTH_RATIO_STD "
        "double, CTAR_EXT_SOURCES_MEAN_MEAN double, CTAR_EXT_SOURCES_MEAN_MEDIAN double, "
        "CTAR_EXT_SOURCES_MEAN_STD double, CTAR_DAYS_REGISTRATION_MEAN double, "
        "CTAR_DAYS_REGISTRATION_MEDIAN double, CTAR_DAYS_REGISTRATION_STD double, "
        "CTAR_DAYS_EMPLOYED_MEAN double, CTAR_DAYS_EMPLOYED_MEDIAN double, CTAR_DAYS_EMPLOYED_STD "
        "double, CTAR_DAYS_BIRTH_MEAN double, CTAR_DAYS_BIRTH_MEDIAN double, CTAR_DAYS_BIRTH_STD "
        "double"
    ),
    "credit_card_feature_stage": (
        "SK_ID_CURR bigint, CC_MONTHS_BALANCE_MIN int, CC_AMT_BALANCE_MAX double, "
        "CC_AMT_CREDIT_LIMIT_ACTUAL_MAX double, CC_AMT_DRAWINGS_ATM_CURRENT_MAX double, "
        "CC_AMT_DRAWINGS_ATM_CURRENT_SUM double, CC_AMT_DRAWINGS_CURRENT_MAX double, "
        "CC_AMT_DRAWINGS_CURRENT_SUM double, CC_AMT_DRAWINGS_POS_CURRENT_MAX double, "
        "CC_AMT_DRAWINGS_POS_CURRENT_SUM double, CC_AMT_INST_MIN_REGULARITY_MAX double, "
        "CC_AMT_INST_MIN_REGULARITY_MEAN double, CC_AMT_PAYMENT_TOTAL_CURRENT_MAX double, "
        "CC_AMT_PAYMENT_TOTAL_CURRENT_MEAN double, CC_AMT_PAYMENT_TOTAL_CURRENT_SUM double, "
        "CC_AMT_PAYMENT_TOTAL_CURRENT_VAR double, CC_AMT_TOTAL_RECEIVABLE_MAX double, "
        "CC_AMT_TOTAL_RECEIVABLE_MEAN double, CC_CNT_DRAWINGS_ATM_CURRENT_MAX double, "
        "CC_CNT_DRAWINGS_ATM_CURRENT_MEAN double, CC_CNT_DRAWINGS_ATM_CURRENT_SUM double, "
        "CC_CNT_DRAWINGS_CURRENT_MAX int, CC_CNT_DRAWINGS_CURRENT_MEAN double, "
        "CC_CNT_DRAWINGS_CURRENT_SUM bigint, CC_CNT_DRAWINGS_POS_CURRENT_MEAN double, "
        "CC_SK_DPD_MEAN double, CC_SK_DPD_MAX int, CC_SK_DPD_SUM bigint, CC_SK_DPD_DEF_MAX int, "
        "CC_SK_DPD_DEF_SUM bigint, CC_LIMIT_USE_MAX double, CC_LIMIT_USE_MEAN double, "
        "CC_PAYMENT_DIV_MIN_MIN double, CC_PAYMENT_DIV_MIN_MEAN double, CC_LATE_PAYMENT_MAX int, "
        "CC_LATE_PAYMENT_SUM bigint, CC_LAST_AMT_BALANCE_MEAN double, CC_LAST_AMT_BALANCE_MAX "
        "double, CC_12M_CNT_DRAWINGS_ATM_CURRENT_MEAN double, CC_12M_SK_DPD_MAX int, "
        "CC_12M_SK_DPD_SUM bigint, CC_12M_AMT_BALANCE_MEAN double, CC_12M_AMT_BALANCE_MAX double, "
        "CC_12M_LIMIT_USE_MAX double, CC_12M_LIMIT_USE_MEAN double, "
        "CC_24M_CNT_DRAWINGS_ATM_CURRENT_MEAN double, CC_24M_SK_DPD_MAX int, CC_24M_SK_DPD_SUM "
        "bigint, CC_24M_AMT_BALANCE_MEAN double, CC_24M_AMT_BALANCE_MAX double, "
        "CC_24M_LIMIT_USE_MAX double, CC_24M_LIMIT_USE_MEAN double, "
        "CC_48M_CNT_DRAWINGS_ATM_CURRENT_MEAN double, CC_48M_SK_DPD_MAX int, CC_48M_SK_DPD_SUM "
        "bigint, CC_48M_AMT_BALANCE_MEAN double, CC_48M_AMT_BALANCE_MAX double, "
        "CC_48M_LIMIT_USE_MAX double, CC_48M_LIMIT_USE_MEAN double"
    ),
    "credit_card_last_month_balance": (
        "SK_ID_CURR bigint, CC_LAST_AMT_BALANCE_MEAN double, CC_LAST_AMT_BALANCE_MAX double"
    ),
    "credit_card_recent_card_windows": (
        "SK_ID_CURR bigint, CC_12M_CNT_DRAWINGS_ATM_CURRENT_MEAN double, CC_12M_SK_DPD_MAX int, "
        "CC_12M_SK_DPD_SUM bigint, CC_12M_AMT_BALANCE_MEAN double, CC_12M_AMT_BALANCE_MAX double, "
        "CC_12M_LIMIT_USE_MAX double, CC_12M_LIMIT_USE_MEAN double, "
        "CC_24M_CNT_DRAWINGS_ATM_CURRENT_MEAN double, CC_24M_SK_DPD_MAX int, CC_24M_SK_DPD_SUM "
        "bigint, CC_24M_AMT_BALANCE_MEAN double, CC_24M_AMT_BALANCE_MAX double, "
        "CC_24M_LIMIT_USE_MAX double, CC_24M_LIMIT_USE_MEAN double, "
        "CC_48M_CNT_DRAWINGS_ATM_CURRENT_MEAN double, CC_48M_SK_DPD_MAX int, CC_48M_SK_DPD_SUM "
        "bigint, CC_48M_AMT_BALANCE_MEAN double, CC_48M_AMT_BALANCE_MAX double, "
        "CC_48M_LIMIT_USE_MAX double, CC_48M_LIMIT_USE_MEAN double"
    ),
    "credit_card_utilisation": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, LIMIT_USE double, "
        "PAYMENT_DIV_MIN double, DRAWING_LIMIT_RATIO double, LATE_PAYMENT int, AMT_RECEIVABLE "
        "double"
    ),
    "credit_term_band": (
        "SK_ID_CURR bigint, CREDIT_TO_ANNUITY_RATIO double, CREDIT_TO_ANNUITY_GROUP int"
    ),
    "document_flag_profile": (
        "SK_ID_CURR bigint, DOCUMENT_COUNT bigint, NEW_DOC_KURT double"
    ),
    "education_occupation_age_cohort_stats": (
        "SK_ID_CURR bigint, GROUP1_EXT_SOURCES_MEDIAN double, GROUP1_EXT_SOURCES_STD double, "
        "GROUP1_INCOME_MEDIAN double, GROUP1_INCOME_STD double, GROUP1_CREDIT_TO_ANNUITY_MEDIAN "
        "double, GROUP1_CREDIT_TO_ANNUITY_STD double, GROUP1_CREDIT_MEDIAN double, "
        "GROUP1_CREDIT_STD double, GROUP1_ANNUITY_MEDIAN double, GROUP1_ANNUITY_STD double"
    ),
    "external_score_auc": (
        "score_column string, rows bigint, positives bigint, auc double"
    ),
    "external_score_profile": (
        "SK_ID_CURR bigint, EXT_SOURCES_PROD double, EXT_SOURCES_WEIGHTED double, EXT_SOURCES_MIN "
        "double, EXT_SOURCES_MAX double, EXT_SOURCES_MEAN double, EXT_SOURCES_NANMEDIAN double, "
        "EXT_SOURCES_VAR double"
    ),
    "fold_assignment": (
        "SK_ID_CURR bigint, fold int"
    ),
    "fold_auc_report": (
        "fold int, rows bigint, positives bigint, auc double"
    ),
    "fold_feature_importance": (
        "feature string, gain double, split double"
    ),
    "fold_mean_auc_objective": (
        "round int, auc_mean double, auc_std double"
    ),
    "history_to_current_ratios": (
        "SK_ID_CURR bigint, BUREAU_INCOME_CREDIT_RATIO double, "
        "BUREAU_ACTIVE_CREDIT_TO_INCOME_RATIO double, CURRENT_TO_APPROVED_CREDIT_MIN_RATIO "
        "double, CURRENT_TO_APPROVED_CREDIT_MAX_RATIO double, "
        "CURRENT_TO_APPROVED_CREDIT_MEAN_RATIO double, CURRENT_TO_APPROVED_ANNUITY_MAX_RATIO "
        "double, CURRENT_TO_APPROVED_ANNUITY_MEAN_RATIO double, PAYMENT_MIN_TO_ANNUITY_RATIO "
        "double, PAYMENT_MAX_TO_ANNUITY_RATIO double, PAYMENT_MEAN_TO_ANNUITY_RATIO double, "
        "CURRENT_TO_BUREAU_ANNUITY_MEAN_RATIO double, CTA_CREDIT_TO_ANNUITY_MAX_RATIO double, "
        "CTA_CREDIT_TO_ANNUITY_MEAN_RATIO double, DAYS_DECISION_MEAN_TO_BIRTH double, "
        "DAYS_CREDIT_MEAN_TO_BIRTH double, DAYS_DECISION_MEAN_TO_EMPLOYED double, "
        "DAYS_CREDIT_MEAN_TO_EMPLOYED double, HOUR_APPR_RATIO double, HOUR_APPR_DIFFERENCE double"
    ),
    "hyperparameter_trial_log": (
        "score double, runtime bigint, boosting_type string, num_leaves int, max_depth int, "
        "learning_rate double, subsample_for_bin int, min_child_samples int, reg_alpha double, "
        "reg_lambda double, colsample_bytree double, is_unbalance boolean, min_split_gain double, "
        "subsample double"
    ),
    "instalment_overall_aggregates": (
        "SK_ID_CURR bigint, INS_SK_ID_PREV_SIZE bigint, INS_SK_ID_PREV_NUNIQUE bigint, "
        "INS_DAYS_ENTRY_PAYMENT_MIN double, INS_DAYS_ENTRY_PAYMENT_MAX double, "
        "INS_DAYS_ENTRY_PAYMENT_MEAN double, INS_AMT_INSTALMENT_MIN double, "
        "INS_AMT_INSTALMENT_MAX double, INS_AMT_INSTALMENT_MEAN double, INS_AMT_INSTALMENT_SUM "
        "double, INS_AMT_PAYMENT_MIN double, INS_AMT_PAYMENT_MAX double, INS_AMT_PAYMENT_MEAN "
        "double, INS_AMT_PAYMENT_SUM double, INS_DPD_MAX double, INS_DPD_MEAN double, INS_DPD_VAR "
        "double, INS_DBD_MAX double, INS_DBD_MEAN double, INS_DBD_VAR double, "
        "INS_PAYMENT_DIFFERENCE_MEAN double, INS_PAYMENT_RATIO_MEAN double, INS_LATE_PAYMENT_MEAN "
        "double, INS_LATE_PAYMENT_SUM bigint, INS_SIGNIFICANT_LATE_PAYMENT_MEAN double, "
        "INS_SIGNIFICANT_LATE_PAYMENT_SUM bigint, INS_LATE_PAYMENT_RATIO_MEAN double, "
        "INS_DPD_7_MEAN double, INS_DPD_15_MEAN double, INS_PAID_OVER_MEAN double"
    ),
    "instalment_payment_behaviour": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, "
        "DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double, "
        "AMT_PAYMENT_GROUPED double, PAYMENT_DIFFERENCE double, PAYMENT_RATIO double, "
        "PAID_OVER_AMOUNT double, PAID_OVER int, DPD double, DBD double, LATE_PAYMENT int, "
        "LATE_PAYMENT_RATIO double, SIGNIFICANT_LATE_PAYMENT int, DPD_7 int, DPD_15 int"
    ),
    "instalment_recent_loan_windows": (
        "SK_ID_CURR bigint, INS_18M_SK_ID_PREV_SIZE bigint, INS_18M_DAYS_ENTRY_PAYMENT_MIN "
        "double, INS_18M_DAYS_ENTRY_PAYMENT_MAX double, INS_18M_DAYS_ENTRY_PAYMENT_MEAN double, "
        "INS_18M_AMT_INSTALMENT_MIN double, INS_18M_AMT_INSTALMENT_MAX double, "
        "INS_18M_AMT_INSTALMENT_MEAN double, INS_18M_AMT_INSTALMENT_SUM double, "
        "INS_18M_AMT_PAYMENT_MIN double, INS_18M_AMT_PAYMENT_MAX double, INS_18M_AMT_PAYMENT_MEAN "
        "double, INS_18M_AMT_PAYMENT_SUM double, INS_18M_DPD_MAX double, INS_18M_DPD_MEAN double, "
        "INS_18M_DPD_VAR double, INS_18M_DBD_MAX double, INS_18M_DBD_MEAN double, INS_18M_DBD_VAR "
        "double, INS_18M_PAYMENT_DIFFERENCE_MEAN double, INS_18M_PAYMENT_RATIO_MEAN double, "
        "INS_18M_LATE_PAYMENT_MEAN double, INS_18M_SIGNIFICANT_LATE_PAYMENT_MEAN double, "
        "INS_18M_LATE_PAYMENT_RATIO_MEAN double, INS_18M_DPD_7_MEAN double, INS_18M_DPD_15_MEAN "
        "double, INS_36M_SK_ID_PREV_SIZE bigint, INS_36M_DAYS_ENTRY_PAYMENT_MIN double, "
        "INS_36M_DAYS_ENTRY_PAYMENT_MAX double, INS_36M_DAYS_ENTRY_PAYMENT_MEAN double, "
        "INS_36M_AMT_INSTALMENT_MIN double, INS_36M_AMT_INSTALMENT_MAX double, "
        "INS_36M_AMT_INSTALMENT_MEAN double, INS_36M_AMT_INSTALMENT_SUM double, "
        "INS_36M_AMT_PAYMENT_MIN double, INS_36M_AMT_PAYMENT_MAX double, INS_36M_AMT_PAYMENT_MEAN "
        "double, INS_36M_AMT_PAYMENT_SUM double, INS_36M_DPD_MAX double, INS_36M_DPD_MEAN double, "
        "INS_36M_DPD_VAR double, INS_36M_DBD_MAX double, INS_36M_DBD_MEAN double, INS_36M_DBD_VAR "
        "double, INS_36M_PAYMENT_DIFFERENCE_MEAN double, INS_36M_PAYMENT_RATIO_MEAN double, "
        "INS_36M_LATE_PAYMENT_MEAN double, INS_36M_SIGNIFICANT_LATE_PAYMENT_MEAN double, "
        "INS_36M_LATE_PAYMENT_RATIO_MEAN double, INS_36M_DPD_7_MEAN double, INS_36M_DPD_15_MEAN "
        "double"
    ),
    "kfold_out_of_fold_predictions": (
        "SK_ID_CURR bigint, PREDICTIONS double, TARGET int"
    ),
    "last_loan_payment_profile": (
        "SK_ID_CURR bigint, LAST_LOAN_DPD_sum double, LAST_LOAN_DPD_mean double, "
        "LAST_LOAN_DPD_max double, LAST_LOAN_DPD_std double, LAST_LOAN_LATE_PAYMENT_count bigint, "
        "LAST_LOAN_LATE_PAYMENT_mean double, LAST_LOAN_PAID_OVER_AMOUNT_sum double, "
        "LAST_LOAN_PAID_OVER_AMOUNT_mean double, LAST_LOAN_PAID_OVER_AMOUNT_max double, "
        "LAST_LOAN_PAID_OVER_AMOUNT_min double, LAST_LOAN_PAID_OVER_AMOUNT_std double, "
        "LAST_LOAN_PAID_OVER_count bigint, LAST_LOAN_PAID_OVER_mean double"
    ),
    "late_paid_previous_aggregates": (
        "SK_ID_CURR bigint, PREV_LATE_DAYS_DECISION_MIN double, PREV_LATE_DAYS_DECISION_MAX "
        "double, PREV_LATE_DAYS_DECISION_MEAN double, PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MIN "
        "double, PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MAX double, "
        "PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MEAN double, PREV_LATE_APPLICATION_CREDIT_DIFF_MIN "
        "double, PREV_LATE_NAME_CONTRACT_TYPE_Consumer_loans_MEAN double, "
        "PREV_LATE_NAME_CONTRACT_TYPE_Cash_loans_MEAN double, "
        "PREV_LATE_NAME_CONTRACT_TYPE_Revolving_loans_MEAN double"
    ),
    "learning_curve_by_round": (
        "fold int, round int, train_auc double, valid_auc double"
    ),
    "loan_counts_by_source": (
        "SK_ID_CURR bigint, bureau_loans bigint, prior_applications bigint, pos_loans bigint, "
        "payment_loans bigint, card_loans bigint"
    ),
    "open_loan_applicant_totals": (
        "SK_ID_CURR bigint, PREV_ACTIVE_SK_ID_PREV_NUNIQUE bigint, "
        "PREV_ACTIVE_SIMPLE_INTERESTS_MEAN double, PREV_ACTIVE_AMT_ANNUITY_MAX double, "
        "PREV_ACTIVE_AMT_ANNUITY_SUM double, PREV_ACTIVE_AMT_APPLICATION_MAX double, "
        "PREV_ACTIVE_AMT_APPLICATION_MEAN double, PREV_ACTIVE_AMT_CREDIT_SUM double, "
        "PREV_ACTIVE_AMT_DOWN_PAYMENT_MAX double, PREV_ACTIVE_AMT_DOWN_PAYMENT_MEAN double, "
        "PREV_ACTIVE_DAYS_DECISION_MIN double, PREV_ACTIVE_DAYS_DECISION_MEAN double, "
        "PREV_ACTIVE_CNT_PAYMENT_MEAN double, PREV_ACTIVE_CNT_PAYMENT_SUM double, "
        "PREV_ACTIVE_DAYS_LAST_DUE_1ST_VERSION_MIN double, "
        "PREV_ACTIVE_DAYS_LAST_DUE_1ST_VERSION_MAX double, "
        "PREV_ACTIVE_DAYS_LAST_DUE_1ST_VERSION_MEAN double, PREV_ACTIVE_AMT_PAYMENT_SUM double, "
        "PREV_ACTIVE_INSTALMENT_PAYMENT_DIFF_MEAN double, PREV_ACTIVE_INSTALMENT_PAYMENT_DIFF_MAX "
        "double, PREV_ACTIVE_REMAINING_DEBT_MAX double, PREV_ACTIVE_REMAINING_DEBT_MEAN double, "
        "PREV_ACTIVE_REMAINING_DEBT_SUM double, PREV_ACTIVE_REPAYMENT_RATIO_MEAN double, "
        "TOTAL_REPAYMENT_RATIO double"
    ),
    "open_loan_repayment": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, AMT_CREDIT double, AMT_INSTALMENT double, "
        "AMT_PAYMENT double, INSTALMENT_PAYMENT_DIFF double, REMAINING_DEBT double, "
        "REPAYMENT_RATIO double"
    ),
    "orphan_child_rows": (
        "child_table string, parent_table string, rows bigint, orphan_rows bigint"
    ),
    "payment_dpd_distribution": (
        "SK_ID_CURR bigint, DPD_sum double, DPD_mean double, DPD_max double, DPD_min double, "
        "DPD_std double, DPD_count bigint, DPD_skew double, DPD_kurt double, DPD_iqr double, "
        "DPD_median double"
    ),
    "payment_totals_stream": (
        "SK_ID_CURR bigint, payment_rows bigint, instalment_total double, payment_total double, "
        "late_rows bigint, last_payment_day double"
    ),
    "payment_trends": (
        "SK_ID_CURR bigint, 12_TREND_DPD double, 12_TREND_PAID_OVER_AMOUNT double, 24_TREND_DPD "
        "double, 24_TREND_PAID_OVER_AMOUNT double, 60_TREND_DPD double, 60_TREND_PAID_OVER_AMOUNT "
        "double, 120_TREND_DPD double, 120_TREND_PAID_OVER_AMOUNT double"
    ),
    "pos_cash_feature_stage": (
        "SK_ID_CURR bigint, POS_SK_ID_PREV_NUNIQUE bigint, POS_MONTHS_BALANCE_MIN int, "
        "POS_MONTHS_BALANCE_MAX int, POS_MONTHS_BALANCE_SIZE bigint, POS_SK_DPD_MAX int, "
        "POS_SK_DPD_MEAN double, POS_SK_DPD_SUM bigint, POS_SK_DPD_VAR double, POS_SK_DPD_DEF_MAX "
        "int, POS_SK_DPD_DEF_MEAN double, POS_SK_DPD_DEF_SUM bigint, POS_LATE_PAYMENT_MEAN "
        "double, POS_NAME_CONTRACT_STATUS_Active_MEAN double, "
        "POS_NAME_CONTRACT_STATUS_Completed_MEAN double, POS_NAME_CONTRACT_STATUS_Signed_MEAN "
        "double, POS_NAME_CONTRACT_STATUS_Approved_MEAN double, "
        "POS_NAME_CONTRACT_STATUS_Returned_to_the_store_MEAN double, "
        "POS_NAME_CONTRACT_STATUS_Demand_MEAN double, POS_LOAN_COMPLETED_MEAN double, "
        "POS_COMPLETED_BEFORE_MEAN bigint, POS_REMAINING_INSTALMENTS double, "
        "POS_REMAINING_INSTALMENTS_RATIO double, LATE_PAYMENT_SUM double"
    ),
    "pos_latest_status_stream": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD int, SK_DPD_DEF int"
    ),
    "pos_loan_completion": (
        "SK_ID_CURR bigint, POS_LOAN_COMPLETED_MEAN double, POS_COMPLETED_BEFORE_MEAN bigint, "
        "POS_REMAINING_INSTALMENTS double, POS_REMAINING_INSTALMENTS_RATIO double"
    ),
    "pos_monthly_aggregates": (
        "SK_ID_CURR bigint, POS_SK_ID_PREV_NUNIQUE bigint, POS_MONTHS_BALANCE_MIN int, "
        "POS_MONTHS_BALANCE_MAX int, POS_MONTHS_BALANCE_SIZE bigint, POS_SK_DPD_MAX int, "
        "POS_SK_DPD_MEAN double, POS_SK_DPD_SUM bigint, POS_SK_DPD_VAR double, POS_SK_DPD_DEF_MAX "
        "int, POS_SK_DPD_DEF_MEAN double, POS_SK_DPD_DEF_SUM bigint, POS_LATE_PAYMENT_MEAN "
        "double, POS_NAME_CONTRACT_STATUS_Active_MEAN double, "
        "POS_NAME_CONTRACT_STATUS_Completed_MEAN double, POS_NAME_CONTRACT_STATUS_Signed_MEAN "
        "double, POS_NAME_CONTRACT_STATUS_Approved_MEAN double, "
        "POS_NAME_CONTRACT_STATUS_Returned_to_the_store_MEAN double, "
        "POS_NAME_CONTRACT_STATUS_Demand_MEAN double"
    ),
    "pos_recent_loan_lateness": (
        "SK_ID_CURR bigint, LATE_PAYMENT_SUM double"
    ),
    "previous_application_terms": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, DAYS_FIRST_DRAWING double, DAYS_FIRST_DUE double, "
        "DAYS_LAST_DUE_1ST_VERSION double, DAYS_LAST_DUE double, DAYS_TERMINATION double, "
        "APPLICATION_CREDIT_DIFF double, APPLICATION_CREDIT_RATIO double, CREDIT_TO_ANNUITY_RATIO "
        "double, DOWN_PAYMENT_TO_CREDIT double, SIMPLE_INTERESTS double, DAYS_LAST_DUE_DIFF "
        "double"
    ),
    "previous_category_shares": (
        "SK_ID_CURR bigint, column_name string, category string, share double"
    ),
    "previous_contract_type_aggregates": (
        "SK_ID_CURR bigint, PREV_Consumer_AMT_CREDIT_SUM double, PREV_Consumer_AMT_ANNUITY_MEAN "
        "double, PREV_Consumer_AMT_ANNUITY_MAX double, PREV_Consumer_SIMPLE_INTERESTS_MIN double, "
        "PREV_Consumer_SIMPLE_INTERESTS_MEAN double, PREV_Consumer_SIMPLE_INTERESTS_MAX double, "
        "PREV_Consumer_SIMPLE_INTERESTS_VAR double, PREV_Consumer_APPLICATION_CREDIT_DIFF_MIN "
        "double, PREV_Consumer_APPLICATION_CREDIT_DIFF_VAR double, "
        "PREV_Consumer_APPLICATION_CREDIT_RATIO_MIN double, "
        "PREV_Consumer_APPLICATION_CREDIT_RATIO_MAX double, "
        "PREV_Consumer_APPLICATION_CREDIT_RATIO_MEAN double, PREV_Consumer_DAYS_DECISION_MAX "
        "double, PREV_Consumer_DAYS_LAST_DUE_1ST_VERSION_MAX double, "
        "PREV_Consumer_DAYS_LAST_DUE_1ST_VERSION_MEAN double, PREV_Consumer_CNT_PAYMENT_MEAN "
        "double, PREV_Cash_AMT_CREDIT_SUM double, PREV_Cash_AMT_ANNUITY_MEAN double, "
        "PREV_Cash_AMT_ANNUITY_MAX double, PREV_Cash_SIMPLE_INTERESTS_MIN double, "
        "PREV_Cash_SIMPLE_INTERESTS_MEAN double, PREV_Cash_SIMPLE_INTERESTS_MAX double, "
        "PREV_Cash_SIMPLE_INTERESTS_VAR double, PREV_Cash_APPLICATION_CREDIT_DIFF_MIN double, "
        "PREV_Cash_APPLICATION_CREDIT_DIFF_VAR double, PREV_Cash_APPLICATION_CREDIT_RATIO_MIN "
        "double, PREV_Cash_APPLICATION_CREDIT_RATIO_MAX double, "
        "PREV_Cash_APPLICATION_CREDIT_RATIO_MEAN double, PREV_Cash_DAYS_DECISION_MAX double, "
        "PREV_Cash_DAYS_LAST_DUE_1ST_VERSION_MAX double, PREV_Cash_DAYS_LAST_DUE_1ST_VERSION_MEAN "
        "double, PREV_Cash_CNT_PAYMENT_MEAN double"
    ),
    "previous_overall_aggregates": (
        "SK_ID_CURR bigint, PREV_SK_ID_PREV_NUNIQUE bigint, PREV_AMT_ANNUITY_MIN double, "
        "PREV_AMT_ANNUITY_MAX double, PREV_AMT_ANNUITY_MEAN double, PREV_AMT_DOWN_PAYMENT_MAX "
        "double, PREV_AMT_DOWN_PAYMENT_MEAN double, PREV_HOUR_APPR_PROCESS_START_MIN int, "
        "PREV_HOUR_APPR_PROCESS_START_MAX int, PREV_HOUR_APPR_PROCESS_START_MEAN double, "
        "PREV_RATE_DOWN_PAYMENT_MAX double, PREV_RATE_DOWN_PAYMENT_MEAN double, "
        "PREV_DAYS_DECISION_MIN double, PREV_DAYS_DECISION_MAX double, PREV_DAYS_DECISION_MEAN "
        "double, PREV_CNT_PAYMENT_MAX double, PREV_CNT_PAYMENT_MEAN double, "
        "PREV_DAYS_TERMINATION_MAX double, PREV_CREDIT_TO_ANNUITY_RATIO_MEAN double, "
        "PREV_CREDIT_TO_ANNUITY_RATIO_MAX double, PREV_APPLICATION_CREDIT_DIFF_MIN double, "
        "PREV_APPLICATION_CREDIT_DIFF_MAX double, PREV_APPLICATION_CREDIT_DIFF_MEAN double, "
        "PREV_APPLICATION_CREDIT_RATIO_MIN double, PREV_APPLICATION_CREDIT_RATIO_MAX double, "
        "PREV_APPLICATION_CREDIT_RATIO_MEAN double, PREV_APPLICATION_CREDIT_RATIO_VAR double, "
        "PREV_DOWN_PAYMENT_TO_CREDIT_MEAN double"
    ),
    "previous_recent_decision_windows": (
        "SK_ID_CURR bigint, PREV_LAST6M_AMT_CREDIT_SUM double, PREV_LAST6M_AMT_ANNUITY_MEAN "
        "double, PREV_LAST6M_AMT_ANNUITY_MAX double, PREV_LAST6M_SIMPLE_INTERESTS_MEAN double, "
        "PREV_LAST6M_SIMPLE_INTERESTS_MAX double, PREV_LAST6M_DAYS_DECISION_MIN double, "
        "PREV_LAST6M_DAYS_DECISION_MEAN double, PREV_LAST6M_DAYS_LAST_DUE_1ST_VERSION_MIN double, "
        "PREV_LAST6M_DAYS_LAST_DUE_1ST_VERSION_MAX double, "
        "PREV_LAST6M_DAYS_LAST_DUE_1ST_VERSION_MEAN double, "
        "PREV_LAST6M_APPLICATION_CREDIT_DIFF_MIN double, PREV_LAST6M_APPLICATION_CREDIT_RATIO_MIN "
        "double, PREV_LAST6M_APPLICATION_CREDIT_RATIO_MAX double, "
        "PREV_LAST6M_APPLICATION_CREDIT_RATIO_MEAN double, "
        "PREV_LAST6M_NAME_CONTRACT_TYPE_Consumer_loans_MEAN double, "
        "PREV_LAST6M_NAME_CONTRACT_TYPE_Cash_loans_MEAN double, "
        "PREV_LAST6M_NAME_CONTRACT_TYPE_Revolving_loans_MEAN double, PREV_LAST12M_AMT_CREDIT_SUM "
        "double, PREV_LAST12M_AMT_ANNUITY_MEAN double, PREV_LAST12M_AMT_ANNUITY_MAX double, "
        "PREV_LAST12M_SIMPLE_INTERESTS_MEAN double, PREV_LAST12M_SIMPLE_INTERESTS_MAX double, "
        "PREV_LAST12M_DAYS_DECISION_MIN double, PREV_LAST12M_DAYS_DECISION_MEAN double, "
        "PREV_LAST12M_DAYS_LAST_DUE_1ST_VERSION_MIN double, "
        "PREV_LAST12M_DAYS_LAST_DUE_1ST_VERSION_MAX double, "
        "PREV_LAST12M_DAYS_LAST_DUE_1ST_VERSION_MEAN double, "
        "PREV_LAST12M_APPLICATION_CREDIT_DIFF_MIN double, "
        "PREV_LAST12M_APPLICATION_CREDIT_RATIO_MIN double, "
        "PREV_LAST12M_APPLICATION_CREDIT_RATIO_MAX double, "
        "PREV_LAST12M_APPLICATION_CREDIT_RATIO_MEAN double, "
        "PREV_LAST12M_NAME_CONTRACT_TYPE_Consumer_loans_MEAN double, "
        "PREV_LAST12M_NAME_CONTRACT_TYPE_Cash_loans_MEAN double, "
        "PREV_LAST12M_NAME_CONTRACT_TYPE_Revolving_loans_MEAN double, PREV_LAST24M_AMT_CREDIT_SUM "
        "double, PREV_LAST24M_AMT_ANNUITY_MEAN double, PREV_LAST24M_AMT_ANNUITY_MAX double, "
        "PREV_LAST24M_SIMPLE_INTERESTS_MEAN double, PREV_LAST24M_SIMPLE_INTERESTS_MAX double, "
        "PREV_LAST24M_DAYS_DECISION_MIN double, PREV_LAST24M_DAYS_DECISION_MEAN double, "
        "PREV_LAST24M_DAYS_LAST_DUE_1ST_VERSION_MIN double, "
        "PREV_LAST24M_DAYS_LAST_DUE_1ST_VERSION_MAX double, "
        "PREV_LAST24M_DAYS_LAST_DUE_1ST_VERSION_MEAN double, "
        "PREV_LAST24M_APPLICATION_CREDIT_DIFF_MIN double, "
        "PREV_LAST24M_APPLICATION_CREDIT_RATIO_MIN double, "
        "PREV_LAST24M_APPLICATION_CREDIT_RATIO_MAX double, "
        "PREV_LAST24M_APPLICATION_CREDIT_RATIO_MEAN double, "
        "PREV_LAST24M_NAME_CONTRACT_TYPE_Consumer_loans_MEAN double, "
        "PREV_LAST24M_NAME_CONTRACT_TYPE_Cash_loans_MEAN double, "
        "PREV_LAST24M_NAME_CONTRACT_TYPE_Revolving_loans_MEAN double"
    ),
    "refused_application_aggregates": (
        "SK_ID_CURR bigint, REFUSED_AMT_APPLICATION_MAX double, REFUSED_AMT_APPLICATION_MEAN "
        "double, REFUSED_AMT_CREDIT_MIN double, REFUSED_AMT_CREDIT_MAX double, "
        "REFUSED_DAYS_DECISION_MIN double, REFUSED_DAYS_DECISION_MAX double, "
        "REFUSED_DAYS_DECISION_MEAN double, REFUSED_CNT_PAYMENT_MAX double, "
        "REFUSED_CNT_PAYMENT_MEAN double, REFUSED_APPLICATION_CREDIT_DIFF_MIN double, "
        "REFUSED_APPLICATION_CREDIT_DIFF_MAX double, REFUSED_APPLICATION_CREDIT_DIFF_MEAN double, "
        "REFUSED_APPLICATION_CREDIT_DIFF_VAR double, REFUSED_APPLICATION_CREDIT_RATIO_MIN double, "
        "REFUSED_APPLICATION_CREDIT_RATIO_MEAN double, "
        "REFUSED_NAME_CONTRACT_TYPE_Consumer_loans_MEAN double, "
        "REFUSED_NAME_CONTRACT_TYPE_Cash_loans_MEAN double, "
        "REFUSED_NAME_CONTRACT_TYPE_Revolving_loans_MEAN double"
    ),
    "stratified_fold_assignment": (
        "SK_ID_CURR bigint, fold int"
    ),
    "term_income_education_cohort_stats": (
        "SK_ID_CURR bigint, GROUP2_EXT_SOURCES_MEDIAN double, GROUP2_EXT_SOURCES_STD double, "
        "GROUP2_INCOME_MEDIAN double, GROUP2_INCOME_STD double, GROUP2_CREDIT_TO_ANNUITY_MEDIAN "
        "double, GROUP2_CREDIT_TO_ANNUITY_STD double, GROUP2_CREDIT_MEDIAN double, "
        "GROUP2_CREDIT_STD double, GROUP2_ANNUITY_MEDIAN double, GROUP2_ANNUITY_STD double"
    ),
    "test_application_scores": (
        "SK_ID_CURR bigint, TARGET double"
    ),
    "leak_free_out_of_fold_predictions": (
        "SK_ID_CURR bigint, fold int, PREDICTIONS double, TARGET int"
    ),
    "new_application_scoring_stream": (
        "SK_ID_CURR bigint, score double"
    ),
    "score_band_report": (
        "band int, rows bigint, defaults bigint, default_rate double, min_score double, max_score double, "
        "mean_score double, default_capture double, repaid_capture double, separation double"
    ),
    "feature_drift_report": (
        "feature string, base_missing double, new_missing double, psi double"
    ),
    "delinquency_curve_by_product": (
        "NAME_CONTRACT_TYPE string, NAME_YIELD_GROUP string, month_on_book bigint, loans bigint, late_loans bigint, "
        "late_15_loans bigint, late_share double, late_15_share double"
    ),
    "external_loan_roll_rates": (
        "CREDIT_TYPE string, from_status string, to_status string, moves bigint, share double"
    ),
    "past_decision_training_set": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, DAYS_DECISION double, AMT_CREDIT double, AMT_ANNUITY double, earlier_applications bigint, "
        "earlier_refusals bigint, external_loans bigint, external_credit double, payments bigint, mean_dpd double, max_dpd double, late_15 int"
    ),
    "expected_loss_by_segment": (
        "population string, NAME_CONTRACT_TYPE string, NAME_INCOME_TYPE string, applications bigint, defaults bigint, exposure double, "
        "mean_pd double, expected_loss double"
    ),
    "score_reason_codes": (
        "SK_ID_CURR bigint, rank int, feature string, contribution double, rest double, base double, margin double, score double"
    ),
}
