"""Current applications: cleaning, applicant profile, ratios, peer cohorts, codes.

Train and test applications are stacked (test rows get a NULL ``TARGET``)
and share every step, so cohort statistics and category codes see both.
``corrected=True`` in the few places noted gives the evident intent where
the established definition of a feature differs from its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import expressions as X
from ledgerline.operators.cohorts import attach_cohort_stats
from ledgerline.operators.encoders import label_encode
from ledgerline.operators.shape import stack_by_name
from ledgerline.sources.schemas import DOCUMENT_FLAGS

KEY = "SK_ID_CURR"
SENTINEL_DAYS = 365243.0
INCOME_CEILING = 20_000_000.0

EXT_SOURCES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]

# Upper-inclusive age edges in years for bands 1..5; older (or unknown) is 0.
AGE_EDGES = [27, 40, 50, 65, 99]
# Upper-inclusive credit/annuity edges (about the term in months) for bands
# 1..6; larger ratios are band 7.
TERM_EDGES = [6, 12, 18, 24, 30, 36]

# String columns of the application table, label-encoded in the matrix.
STRING_COLUMNS = [
    "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_TYPE_SUITE",
    "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
    "OCCUPATION_TYPE", "WEEKDAY_APPR_PROCESS_START", "ORGANIZATION_TYPE", "EMERGENCYSTATE_MODE",
    "FONDKAPREMONT_MODE", "HOUSETYPE_MODE", "WALLSMATERIAL_MODE",
]

# Columns dropped from the matrix as noise; document flags 3, 8 and 18 stay.
DROPPED_COLUMNS = [
    "FLAG_EMP_PHONE", "FLAG_MOBIL", "FLAG_CONT_MOBILE", "LIVE_REGION_NOT_WORK_REGION",
    "FLAG_EMAIL", "FLAG_PHONE", "FLAG_OWN_REALTY", "NAME_TYPE_SUITE",
    "AMT_REQ_CREDIT_BUREAU_HOUR", "AMT_REQ_CREDIT_BUREAU_WEEK", "COMMONAREA_MODE",
    "FLOORSMAX_MODE", "FLOORSMIN_MODE", "LIVINGAPARTMENTS_MODE", "LIVINGAREA_MODE",
    "NONLIVINGAPARTMENTS_MODE", "NONLIVINGAREA_MODE", "ELEVATORS_MEDI", "EMERGENCYSTATE_MODE",
    "FONDKAPREMONT_MODE", "HOUSETYPE_MODE", "WALLSMATERIAL_MODE",
] + [f"FLAG_DOCUMENT_{i}" for i in range(2, 22) if i not in (3, 8, 18)]

# Label-encoded columns the learner treats as categorical.
CATEGORICAL_FEATURES = [
    "CODE_GENDER", "FLAG_OWN_CAR", "NAME_CONTRACT_TYPE", "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "NAME_INCOME_TYPE", "OCCUPATION_TYPE",
    "ORGANIZATION_TYPE", "WEEKDAY_APPR_PROCESS_START",
]

SOURCE_ORDER = "_from_test"


def stack_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Train and test stacked by column name; test rows get NULL ``TARGET``.

    ``_from_test`` (0/1) records the source table for ordering.
    """
    return stack_by_name([train.withColumn(SOURCE_ORDER, F.lit(0)),
                          test.withColumn(SOURCE_ORDER, F.lit(1))])


def keep_condition():
    """Rows kept by cleaning: gender not exactly 'XNA' (NULL kept) and income
    below the ceiling (NULL dropped)."""
    gender_ok = F.col("CODE_GENDER").isNull() | (F.col("CODE_GENDER") != "XNA")
    return gender_ok & (F.col("AMT_INCOME_TOTAL") < INCOME_CEILING)


def clean_applications(df: DataFrame) -> DataFrame:
    """Row cleaning and sentinel rules every application feature starts from."""
    return df.where(keep_condition()).withColumns(X.null_sentinels({
        "DAYS_EMPLOYED": SENTINEL_DAYS,
        "DAYS_LAST_PHONE_CHANGE": 0.0,
    }))


def cleaned_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    return clean_applications(stack_applications(train, test))


def document_profile() -> dict:
    """``DOCUMENT_COUNT`` (sum of present flags) and ``NEW_DOC_KURT``."""
    return {
        "DOCUMENT_COUNT": X.row_sum(DOCUMENT_FLAGS).cast("long"),
        "NEW_DOC_KURT": X.row_kurtosis(DOCUMENT_FLAGS),
    }


def age_band(days_birth: str = "DAYS_BIRTH"):
    """Band 1..5 of ``-days / 365`` against upper-inclusive year edges; else 0."""
    years = -F.col(days_birth) / 365.0
    return X.upper_inclusive_band(years, AGE_EDGES, otherwise=0, when_null=0)


def credit_term_band(ratio: str = "CREDIT_TO_ANNUITY_RATIO", corrected: bool = False):
    """Band 1..6 of the credit/annuity ratio; above 36 is 7.

    A NULL ratio also gets 7 by default (the established definition); ``corrected=True`` gives it 0.
    """
    return X.upper_inclusive_band(ratio, TERM_EDGES, otherwise=7,
                                  when_null=0 if corrected else 7)


def external_score_profile() -> dict:
    """Product, weighted sum and row statistics of the three external scores."""
    return {
        "EXT_SOURCES_PROD": X.product(EXT_SOURCES),
        "EXT_SOURCES_WEIGHTED": X.weighted_sum(EXT_SOURCES, [2, 1, 3]),
        "EXT_SOURCES_MIN": X.row_min(EXT_SOURCES),
        "EXT_SOURCES_MAX": X.row_max(EXT_SOURCES),
        "EXT_SOURCES_MEAN": X.row_mean(EXT_SOURCES),
        "EXT_SOURCES_NANMEDIAN": X.row_median(EXT_SOURCES),
        "EXT_SOURCES_VAR": X.row_variance(EXT_SOURCES),
    }


AFFORDABILITY = {
    "CREDIT_TO_ANNUITY_RATIO": ("AMT_CREDIT", "AMT_ANNUITY"),
    "CREDIT_TO_GOODS_RATIO": ("AMT_CREDIT", "AMT_GOODS_PRICE"),
    "ANNUITY_TO_INCOME_RATIO": ("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    "CREDIT_TO_INCOME_RATIO": ("AMT_CREDIT", "AMT_INCOME_TOTAL"),
    "INCOME_TO_EMPLOYED_RATIO": ("AMT_INCOME_TOTAL", "DAYS_EMPLOYED"),
    "INCOME_TO_BIRTH_RATIO": ("AMT_INCOME_TOTAL", "DAYS_BIRTH"),
    "EMPLOYED_TO_BIRTH_RATIO": ("DAYS_EMPLOYED", "DAYS_BIRTH"),
    "ID_TO_BIRTH_RATIO": ("DAYS_ID_PUBLISH", "DAYS_BIRTH"),
    "CAR_TO_BIRTH_RATIO": ("OWN_CAR_AGE", "DAYS_BIRTH"),
    "CAR_TO_EMPLOYED_RATIO": ("OWN_CAR_AGE", "DAYS_EMPLOYED"),
}


def affordability_ratios() -> dict:
    return X.ratios(AFFORDABILITY)


def cohort_spec(prefix: str, stat_suffixes=(("MEDIAN", "median"), ("STD", "std"))) -> dict:
    """Cohort statistics ``{prefix}{measure}_{SUFFIX}`` of the five peer measures."""
    measures = {
        "EXT_SOURCES": "EXT_SOURCES_MEAN",
        "INCOME": "AMT_INCOME_TOTAL",
        "CREDIT_TO_ANNUITY": "CREDIT_TO_ANNUITY_RATIO",
        "CREDIT": "AMT_CREDIT",
        "ANNUITY": "AMT_ANNUITY",
    }
    return {f"{prefix}{m}_{suffix}": (col, stat)
            for m, col in measures.items() for suffix, stat in stat_suffixes}


EDUCATION_OCCUPATION_AGE = ["NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "AGE_RANGE"]
TERM_INCOME_EDUCATION = ["CREDIT_TO_ANNUITY_GROUP", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE"]


def with_profile(df: DataFrame, corrected: bool = False) -> DataFrame:
    """Add document, age, external-score and ratio features in one projection."""
    out = df.withColumns({**document_profile(), "AGE_RANGE": age_band(),
                          **external_score_profile(), **affordability_ratios()})
    return out.withColumn("CREDIT_TO_ANNUITY_GROUP", credit_term_band(corrected=corrected))


def with_cohort_stats(df: DataFrame, approximate: bool = False) -> DataFrame:
    """GROUP1_ (education, occupation, age band) and GROUP2_ (term band,
    income type, education) medians and standard deviations."""
    median = "approx_median" if approximate else "median"
    spec = (("MEDIAN", median), ("STD", "std"))
    out = attach_cohort_stats(df, EDUCATION_OCCUPATION_AGE, cohort_spec("GROUP1_", spec))
    return attach_cohort_stats(out, TERM_INCOME_EDUCATION, cohort_spec("GROUP2_", spec))


def encoding_order():
    """Row order for first appearance: train rows, then test rows, by id."""
    return [F.col(SOURCE_ORDER), F.col(KEY)]


def application_features(train: DataFrame, test: DataFrame, corrected: bool = False
                         ) -> DataFrame:
    """The application block of the matrix: one row per kept application."""
    df = with_profile(cleaned_applications(train, test), corrected)
    df = with_cohort_stats(df)
    df = label_encode(df, [c for c in STRING_COLUMNS if c in df.columns], encoding_order())
    return df.drop(*DROPPED_COLUMNS, SOURCE_ORDER)
