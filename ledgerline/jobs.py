"""Runnable jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the eight input tables (see ``sources``).  Every job
returns its result with the fixed schema of ``outputs.OUTPUT_COLUMNS``.
Jobs that must persist something (stage folders) write to new folders under
the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.apply import apply_per_entity_combined
from ledgerline.operators.auc import auc_by_group
from ledgerline.operators.encoders import column_ranges, label_encode
from ledgerline.operators.cohorts import attach_cohort_stats
from ledgerline.operators.recipes import Segment, group, segmented, trailing_segments
from ledgerline.operators.shape import conform
from ledgerline.outputs import OUTPUT_COLUMNS
from ledgerline.plans import application as A
from ledgerline.plans import bureau as B
from ledgerline.plans import credit_card as CC
from ledgerline.plans import cross as XF
from ledgerline.plans import decisions as D
from ledgerline.plans import installments as INS
from ledgerline.plans import matrix as M
from ledgerline.plans import pos_cash as POS
from ledgerline.plans import previous as P
from ledgerline.plans import reports as R
from ledgerline.session import run_folder
from ledgerline.sources.tables import Tables, read_stage, write_stage

KEY = "SK_ID_CURR"


def _out(name: str, df: DataFrame) -> DataFrame:
    return conform(df, OUTPUT_COLUMNS[name])


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# --- applications -----------------------------------------------------------------------

def application_cleaning(spark, folder):
    """Train and test applications stacked, with the row-cleaning and sentinel rules applied."""
    t = _tables(spark, folder)
    return _out("application_cleaning",
                A.cleaned_applications(t.application_train, t.application_test))


def _all_applications(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return A.stack_applications(t.application_train, t.application_test)


def document_flag_profile(spark, folder):
    """Per application: number of documents supplied and the kurtosis of the document flags."""
    return _out("document_flag_profile",
                _all_applications(spark, folder).withColumns(A.document_profile()))


def external_score_profile(spark, folder):
    """Per application: product, weighted sum and row statistics of the three external scores."""
    return _out("external_score_profile",
                _all_applications(spark, folder).withColumns(A.external_score_profile()))


def applicant_age_band(spark, folder):
    """Per application: age band (1-5, else 0) from the birth-day offset."""
    return _out("applicant_age_band",
                _all_applications(spark, folder).withColumn("AGE_RANGE", A.age_band()))


def credit_term_band(spark, folder):
    """Per application: credit over annuity (about the term in months) and its band."""
    df = _all_applications(spark, folder).withColumn(
        "CREDIT_TO_ANNUITY_RATIO", A.affordability_ratios()["CREDIT_TO_ANNUITY_RATIO"])
    return _out("credit_term_band", df.withColumn("CREDIT_TO_ANNUITY_GROUP", A.credit_term_band()))


def _cleaned_profile(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return A.with_profile(A.cleaned_applications(t.application_train, t.application_test))


def affordability_ratios(spark, folder):
    """Per cleaned application: credit, annuity, income, age and employment ratios."""
    return _out("affordability_ratios", _cleaned_profile(spark, folder))


def education_occupation_age_cohort_stats(spark, folder):
    """Peer medians and deviations of score, income, credit and annuity by education,
    occupation and age band.
    """
    df = attach_cohort_stats(_cleaned_profile(spark, folder), A.EDUCATION_OCCUPATION_AGE,
                             A.cohort_spec("GROUP1_"))
    return _out("education_occupation_age_cohort_stats", df)


def term_income_education_cohort_stats(spark, folder):
    """Peer medians and deviations of score, income, credit and annuity by term band, income
    type and education.
    """
    df = attach_cohort_stats(_cleaned_profile(spark, folder), A.TERM_INCOME_EDUCATION,
                             A.cohort_spec("GROUP2_"))
    return _out("term_income_education_cohort_stats", df)


def approximate_cohort_medians(spark, folder):
    """Approximate peer medians by education, occupation and age band, for very large cohorts."""
    spec = A.cohort_spec("GROUP1_", (("MEDIAN", "approx_median"),))
    df = attach_cohort_stats(_cleaned_profile(spark, folder), A.EDUCATION_OCCUPATION_AGE, spec)
    return _out("approximate_cohort_medians", df)


def application_label_encoding(spark, folder):
    """Integer codes of every string column, in order of first appearance (NULL is -1)."""
    t = _tables(spark, folder)
    df = A.cleaned_applications(t.application_train, t.application_test)
    return _out("application_label_encoding",
                label_encode(df, A.STRING_COLUMNS, A.encoding_order()))


def application_column_narrowing(spark, folder):
    """Per numeric column of the labelled applications: range and narrowest holding type."""
    return _out("application_column_narrowing",
                column_ranges(_tables(spark, folder).application_train))


# --- bureau -------------------------------------------------------------------------

def bureau_balance_loan_summary(spark, folder):
    """Per bureau loan: shares of each monthly status and the range and count of months.

    Saved as a stage that ``plans.bureau`` can take in place of the monthly table.
    """
    path = run_folder(spark, "stages", "bureau_balance", folder)
    summary = read_stage(spark, write_stage(B.balance_summary(_tables(spark, folder).bureau_balance), path))
    return _out("bureau_balance_loan_summary", summary)


def bureau_loan_measures(spark, folder):
    """Per bureau loan: duration, end-date gap, credit over debt, credit minus debt, annuity
    ratio, status summary.
    """
    t = _tables(spark, folder)
    return _out("bureau_loan_measures",
                B.loan_measures(t.bureau, B.balance_summary(t.bureau_balance)))


def bureau_loan_length_peers(spark, folder):
    """Mean exposure and arrears of bureau loans grouped by length of monthly history."""
    t = _tables(spark, folder)
    loans = B.loan_measures(t.bureau, B.balance_summary(t.bureau_balance))
    return _out("bureau_loan_length_peers", B.loan_length_peers(loans))


def _bureau_segments(spark, folder, segments, extra=()):
    t = _tables(spark, folder)
    loans = B.prepared_loans(t.bureau, t.bureau_balance)
    return segmented(loans, B.KEY, segments, extra=list(extra))


def bureau_overall_aggregates(spark, folder):
    """Per applicant: the general recipe over all bureau loans."""
    return _out("bureau_overall_aggregates",
                _bureau_segments(spark, folder, [B.overall_segment()]))


def bureau_active_loan_aggregates(spark, folder):
    """Per applicant: the recipe over still-active bureau loans."""
    return _out("bureau_active_loan_aggregates",
                _bureau_segments(spark, folder, [B.active_segment()]))


def bureau_closed_loan_aggregates(spark, folder):
    """Per applicant: the recipe over closed bureau loans."""
    return _out("bureau_closed_loan_aggregates",
                _bureau_segments(spark, folder, [B.closed_segment()]))


def bureau_credit_type_aggregates(spark, folder):
    """Per applicant: the loan-type recipe for five bureau credit types."""
    t = _tables(spark, folder)
    loans = B.loan_measures(t.bureau, B.balance_summary(t.bureau_balance))
    return _out("bureau_credit_type_aggregates", segmented(loans, B.KEY, B.type_segments()))


def bureau_recent_window_aggregates(spark, folder):
    """Per applicant: the time recipe over bureau loans opened in the last 6/12/24/36 months."""
    return _out("bureau_recent_window_aggregates",
                _bureau_segments(spark, folder, B.time_segments()))


def bureau_last_loan_max_overdue(spark, folder):
    """Per applicant: maximum overdue amount on the latest bureau loan that reports one."""
    t = _tables(spark, folder)
    return _out("bureau_last_loan_max_overdue",
                t.bureau.groupBy(B.KEY).agg(B.last_loan_max_overdue()))


def bureau_credit_exposure(spark, folder):
    """Per application: outstanding external credit and debt (all, active, last 12 months) and
    debt/credit.
    """
    t = _tables(spark, folder)
    apps = A.stack_applications(t.application_train, t.application_test)
    return _out("bureau_credit_exposure", B.credit_exposure(apps, t.bureau))


# --- prior applications -----------------------------------------------------------------

def previous_application_terms(spark, folder):
    """Per prior application: requested vs granted credit, annuity ratio, down payment,
    interest, date gap.
    """
    t = _tables(spark, folder)
    return _out("previous_application_terms", P.application_terms(t.previous_application))


def previous_overall_aggregates(spark, folder):
    """Per applicant: the general recipe over all prior applications."""
    t = _tables(spark, folder)
    df = group(P.with_terms(t.previous_application), P.KEY, "PREV_", P.PREVIOUS_RECIPE,
               P.UNIQUE_COLUMNS)
    return _out("previous_overall_aggregates", df)


def previous_category_shares(spark, folder):
    """Per applicant, column and value: share of prior applications with that value."""
    t = _tables(spark, folder)
    return _out("previous_category_shares", P.category_shares(t.previous_application))


def open_loan_repayment(spark, folder):
    """Per approved, still-open loan: amounts due and paid so far and the remaining debt."""
    t = _tables(spark, folder)
    return _out("open_loan_repayment",
                P.open_loan_repayment(t.previous_application, t.installments_payments))


def open_loan_applicant_totals(spark, folder):
    """Per applicant: the recipe over still-open approved loans and the share repaid."""
    t = _tables(spark, folder)
    return _out("open_loan_applicant_totals",
                P.open_loan_totals(t.previous_application, t.installments_payments))


def approved_application_aggregates(spark, folder):
    """Per applicant: the recipe over approved prior applications."""
    t = _tables(spark, folder)
    return _out("approved_application_aggregates", P.approved_aggregates(t.previous_application))


def refused_application_aggregates(spark, folder):
    """Per applicant: the recipe over refused prior applications."""
    t = _tables(spark, folder)
    refused = P.with_terms(t.previous_application).where(
        F.col("NAME_CONTRACT_STATUS") == "Refused")
    df = segmented(refused, P.KEY, [Segment("REFUSED_", P.PREVIOUS_REFUSED_RECIPE)])
    return _out("refused_application_aggregates", df)


def previous_contract_type_aggregates(spark, folder):
    """Per applicant: the loan-type recipe over prior consumer and cash loans."""
    t = _tables(spark, folder)
    segs = [Segment(P.contract_type_prefix(ct), P.PREVIOUS_LOAN_TYPE_RECIPE,
                    F.col("NAME_CONTRACT_TYPE") == ct) for ct in P.SEGMENT_CONTRACT_TYPES]
    return _out("previous_contract_type_aggregates",
                segmented(P.with_terms(t.previous_application), P.KEY, segs))


def previous_recent_decision_windows(spark, folder):
    """Per applicant: the time recipe over prior applications decided in the last 6/12/24
    months.
    """
    t = _tables(spark, folder)
    segs = trailing_segments("PREV_LAST{m}M_", "DAYS_DECISION", P.LOOKBACK_MONTHS,
                             P.DAYS_PER_MONTH, P.PREVIOUS_TIME_RECIPE)
    return _out("previous_recent_decision_windows",
                segmented(P.with_terms(t.previous_application), P.KEY, segs))


def late_paid_previous_aggregates(spark, folder):
    """Per applicant: the recipe over prior loans with at least one late payment."""
    t = _tables(spark, folder)
    return _out("late_paid_previous_aggregates",
                P.late_paid_aggregates(t.previous_application, t.installments_payments))


# --- monthly cash-loan snapshots ------------------------------------------------------------

def pos_monthly_aggregates(spark, folder):
    """Per applicant: the snapshot recipe over cash/consumer loan months with status shares."""
    return _out("pos_monthly_aggregates",
                POS.monthly_aggregates(_tables(spark, folder).pos_cash_balance))


def pos_loan_completion(spark, folder):
    """Per applicant: completion and remaining-instalment measures of its loans, summed."""
    return _out("pos_loan_completion",
                POS.loan_completion(_tables(spark, folder).pos_cash_balance))


def pos_recent_loan_lateness(spark, folder):
    """Per applicant: mean late-month count over its three most recent loans."""
    return _out("pos_recent_loan_lateness",
                POS.recent_loan_lateness(_tables(spark, folder).pos_cash_balance))


def pos_cash_feature_stage(spark, folder):
    """Build the POS block, save it as its own stage folder, read it back."""
    block = _out("pos_cash_feature_stage",
                 POS.pos_cash_features(_tables(spark, folder).pos_cash_balance))
    path = write_stage(block, run_folder(spark, "stages", "pos_cash", folder))
    return read_stage(spark, path)


# --- card balances ---------------------------------------------------------------------

def credit_card_utilisation(spark, folder):
    """Per card month: limit use, payment over minimum, ATM drawing share, late flag."""
    return _out("credit_card_utilisation",
                CC.utilisation(_tables(spark, folder).credit_card_balance))


def credit_card_last_month_balance(spark, folder):
    """Per applicant: mean and maximum balance in each card's newest month."""
    cards = _tables(spark, folder).credit_card_balance
    applicants = cards.select(KEY).distinct()
    return _out("credit_card_last_month_balance",
                applicants.join(CC.last_month_balance(cards), on=KEY, how="left"))


def credit_card_recent_card_windows(spark, folder):
    """Per applicant: the time recipe over cards active in the last 12/24/48 months."""
    return _out("credit_card_recent_card_windows",
                CC.recent_card_windows(_tables(spark, folder).credit_card_balance))


def credit_card_feature_stage(spark, folder):
    """Build the card block, save it as its own stage folder, read it back."""
    block = _out("credit_card_feature_stage",
                 CC.credit_card_features(_tables(spark, folder).credit_card_balance))
    path = write_stage(block, run_folder(spark, "stages", "credit_card", folder))
    return read_stage(spark, path)


# --- instalment payments ----------------------------------------------------------------

def instalment_payment_behaviour(spark, folder):
    """Per payment row: shortfall, overpayment, days late or early and threshold flags."""
    return _out("instalment_payment_behaviour",
                INS.payment_behaviour(_tables(spark, folder).installments_payments))


def instalment_overall_aggregates(spark, folder):
    """Per applicant: the payment recipe over all its payment rows."""
    return _out("instalment_overall_aggregates",
                INS.overall_aggregates(_tables(spark, folder).installments_payments))


def instalment_recent_loan_windows(spark, folder):
    """Per applicant: the payment recipe over loans with an instalment due in the last 18/36
    months.
    """
    pay = _tables(spark, folder).installments_payments
    rows = INS.with_recent_flags(INS.payment_behaviour(pay), pay)
    return _out("instalment_recent_loan_windows", segmented(rows, KEY, INS.recent_segments()))


def payment_trends(spark, folder):
    """Per applicant: trend of days late and overpayment over its newest 12/24/60/120 payments."""
    pay = _tables(spark, folder).installments_payments
    return _out("payment_trends", INS.payment_trends(INS.payment_behaviour(pay)))


def last_loan_payment_profile(spark, folder):
    """Per applicant: lateness and overpayment statistics of the loan with its newest
    instalment.
    """
    pay = _tables(spark, folder).installments_payments
    return _out("last_loan_payment_profile", INS.last_loan_profile(INS.payment_behaviour(pay)))


def payment_dpd_distribution(spark, folder):
    """Per applicant: distribution of days past due (sum, mean, spread, skew, kurtosis, IQR,
    median).
    """
    return _out("payment_dpd_distribution",
                INS.dpd_distribution(_tables(spark, folder).installments_payments))


# --- across tables -----------------------------------------------------------------------

def _history_frame(spark, folder) -> DataFrame:
    """Cleaned applications with the history blocks the cross features read."""
    t = _tables(spark, folder)
    apps = A.with_profile(A.cleaned_applications(t.application_train, t.application_test))
    loans = B.prepared_loans(t.bureau, t.bureau_balance)
    bureau_block = segmented(loans, B.KEY, [B.overall_segment(), B.active_segment()])
    prev = t.previous_application
    prev_block = segmented(P.with_terms(prev), P.KEY,
                           [Segment("PREV_", P.PREVIOUS_RECIPE, None,
                                    unique_columns=P.UNIQUE_COLUMNS)])
    approved = P.approved_aggregates(prev)
    ins = INS.overall_aggregates(t.installments_payments)
    out = apps
    for block in (bureau_block, prev_block, approved, ins):
        out = out.join(block, on=KEY, how="left")
    return out


def history_to_current_ratios(spark, folder):
    """Per cleaned application: ratios between credit history and the current application."""
    return _out("history_to_current_ratios",
                XF.with_history_ratios(_history_frame(spark, folder)))


def credit_annuity_ratio_peer_stats(spark, folder):
    """Per cleaned application: statistics of thirteen measures among applications with the
    same ratio.
    """
    return _out("credit_annuity_ratio_peer_stats",
                XF.with_ratio_peer_stats(_history_frame(spark, folder)))


def loan_counts_by_source(spark, folder):
    """Per application: distinct loans in each history table (NULL when none)."""
    t = _tables(spark, folder)
    apps = A.stack_applications(t.application_train, t.application_test)
    return _out("loan_counts_by_source", XF.loan_counts(apps, t))


def orphan_child_rows(spark, folder):
    """Per table link: child rows and those whose parent id is missing."""
    return _out("orphan_child_rows", XF.orphan_rows(_tables(spark, folder)))


# A per-applicant payment summary computed by user pandas code on hash slices
# of each applicant's rows, then combined; it shows the scalable form of a
# custom per-entity function.
PAYMENT_SUMMARY_PARTIAL = ("SK_ID_CURR long, rows long, paid double, due double, "
                           "late_rows long, max_days_late double")


def _payment_summary_partial(pdf: pd.DataFrame) -> pd.DataFrame:
    late = (pdf["DAYS_ENTRY_PAYMENT"] - pdf["DAYS_INSTALMENT"]).clip(lower=0)
    work = pd.DataFrame({"SK_ID_CURR": pdf["SK_ID_CURR"], "paid": pdf["AMT_PAYMENT"],
                         "due": pdf["AMT_INSTALMENT"], "late": late, "is_late": late > 0})
    g = work.groupby("SK_ID_CURR", sort=False)
    out = g.agg(rows=("paid", "size"), paid=("paid", "sum"), due=("due", "sum"),
                late_rows=("is_late", "sum"), max_days_late=("late", "max")).reset_index()
    return out.astype({"rows": "int64", "late_rows": "int64"})


def _payment_summary_combine():
    rows = F.sum("rows")
    return [rows.alias("rows"), F.sum("paid").alias("paid"), F.sum("due").alias("due"),
            (F.sum("late_rows") / rows).alias("late_share"),
            F.max("max_days_late").alias("max_days_late")]


def per_applicant_custom_function(spark, folder):
    """Per applicant: payment summary computed by pandas code on row batches, then combined."""
    pay = _tables(spark, folder).installments_payments
    return apply_per_entity_combined(
        pay, KEY, _payment_summary_partial, PAYMENT_SUMMARY_PARTIAL,
        _payment_summary_combine())


DEBUG_ROWS = 30_000


def debug_row_subset(spark, folder):
    """The whole feature matrix built from the first 30,000 rows of each file."""
    return M.build_matrix(Tables(spark, folder, row_limit=DEBUG_ROWS))


def external_score_auc(spark, folder):
    """ROC AUC of each external score alone against default.

    A score that no application has gets a row with counts 0 and no AUC.
    """
    train = _tables(spark, folder).application_train
    long = train.select("TARGET", F.explode(F.array(*[
        F.struct(F.lit(c).alias("score_column"), F.col(c).alias("score"))
        for c in A.EXT_SOURCES])).alias("s")).select("s.score_column", "s.score", "TARGET")
    names = spark.createDataFrame([(c,) for c in A.EXT_SOURCES], "score_column string")
    found = names.join(auc_by_group(long, ["score_column"], "score", "TARGET"), "score_column", "left")
    return _out("external_score_auc", found.fillna(0, ["rows", "positives"]))


# --- folds and models -------------------------------------------------------------------

def fold_assignment(spark, folder):
    """Five shuffled, balanced cross-validation folds of the labelled cleaned applications."""
    from ledgerline.modeling.workflow import training_folds
    return _out("fold_assignment", training_folds(_tables(spark, folder)))


def stratified_fold_assignment(spark, folder):
    """Five shuffled folds that also balance each class."""
    from ledgerline.modeling.workflow import training_folds
    return _out("stratified_fold_assignment",
                training_folds(_tables(spark, folder), stratified=True))


def predictor_matrix_assembly(spark, folder):
    """Learner input: id, label, whether labelled, and the predictor vector."""
    from ledgerline.modeling.assembly import assemble
    from ledgerline.modeling.workflow import prepare
    return assemble(prepare(spark, folder).matrix, A.CATEGORICAL_FEATURES)[0]


def kfold_out_of_fold_predictions(spark, folder):
    """Out-of-fold default probabilities from five boosted-tree models (writes the output
    files).
    """
    from ledgerline.modeling.workflow import train
    return _out("kfold_out_of_fold_predictions", train(spark, folder).out_of_fold)


def test_application_scores(spark, folder):
    """Mean probability of the five fold models for each unlabelled application."""
    from ledgerline.modeling.workflow import train
    return _out("test_application_scores", train(spark, folder).test_scores)


def fold_feature_importance(spark, folder):
    """Gain and split count per predictor, averaged over the fold models."""
    from ledgerline.modeling.workflow import train
    return _out("fold_feature_importance",
                train(spark, folder).importance.orderBy(F.col("gain").desc(), "feature"))


def fold_auc_report(spark, folder):
    """ROC AUC of the out-of-fold predictions per fold and pooled."""
    from ledgerline.modeling.workflow import train
    return _out("fold_auc_report", train(spark, folder).auc_report)


def learning_curve_by_round(spark, folder):
    """Training and validation ROC AUC of each fold model after every round."""
    from ledgerline.modeling.workflow import train
    return _out("learning_curve_by_round", train(spark, folder).curve)


def fold_mean_auc_objective(spark, folder):
    """Mean and spread of validation AUC over folds per round for the project's setting."""
    from ledgerline.modeling.workflow import PROJECT_SETTING, fold_mean_curve, validation_curve
    curve = validation_curve(spark, folder, PROJECT_SETTING)
    return _out("fold_mean_auc_objective", fold_mean_curve(curve))


def hyperparameter_trial_log(spark, folder, trials: int = 50):
    """Adaptive search over boosted-tree settings; one logged row per trial."""
    from ledgerline.modeling.workflow import search
    log, _ = search(spark, folder, trials=trials)
    return _out("hyperparameter_trial_log", log)


def score_band_report(spark, folder):
    """Default rate, captured defaults and separation over ten bands of the out-of-fold score."""
    from ledgerline.modeling.workflow import train
    path = run_folder(spark, "reports", "score_bands", folder)
    return _out("score_band_report", R.score_bands(train(spark, folder).out_of_fold, path))


def feature_drift_report(spark, folder):
    """Shares of missing values and stability index of every predictor, labelled against new
    applications.
    """
    from ledgerline.modeling.workflow import prepare
    data = prepare(spark, folder)
    path = run_folder(spark, "reports", "feature_drift", folder)
    features = [c for c in data.matrix.columns if c not in (KEY, "TARGET")]
    return _out("feature_drift_report", R.feature_drift(data.matrix, features, A.CATEGORICAL_FEATURES, path))


def delinquency_curve_by_product(spark, folder):
    """Share of earlier loans ever late by month on book, per contract type and yield group."""
    t = _tables(spark, folder)
    return _out("delinquency_curve_by_product", R.delinquency_curve(t.previous_application, t.pos_cash_balance))


def external_loan_roll_rates(spark, folder):
    """How external loans move between arrears statuses from month to month, per credit type."""
    t = _tables(spark, folder)
    return _out("external_loan_roll_rates", R.roll_rates(t.bureau, t.bureau_balance))


def past_decision_training_set(spark, folder):
    """Approved earlier applications as training examples that know nothing later than their decision."""
    t = _tables(spark, folder)
    return _out("past_decision_training_set", D.past_decisions(t.previous_application, t.installments_payments, t.bureau))


def expected_loss_by_segment(spark, folder):
    """Expected credit loss per contract and income type, for labelled and new applications."""
    from ledgerline.modeling.workflow import train
    t, run = _tables(spark, folder), train(spark, folder)
    applications = A.cleaned_applications(t.application_train, t.application_test)
    return _out("expected_loss_by_segment", R.expected_loss(applications, run.out_of_fold, run.test_scores.withColumnRenamed("TARGET", "PREDICTIONS")))


def score_reason_codes(spark, folder):
    """The four predictors that raised each new application's default score most."""
    from ledgerline.modeling.reasons import reason_codes
    from ledgerline.modeling.workflow import prepare, train
    models = train(spark, folder).models
    return _out("score_reason_codes", reason_codes(models.binned.where("TARGET is null"), models.nodes, models.best_rounds, prepare(spark, folder).predictors))


def leak_free_out_of_fold_predictions(spark, folder):
    """Out-of-fold probabilities by models whose encodings, peer statistics and stopping round
    never saw the scored fold.
    """
    from ledgerline.modeling.honest import leak_free_run
    return _out("leak_free_out_of_fold_predictions", leak_free_run(spark, folder).out_of_fold)


# --- streams ---------------------------------------------------------------------------

def new_application_scoring_stream(spark, folder):
    """Default score of each new application, scored on arrival by saved encodings and models."""
    from ledgerline.streaming.scoring import score_new_applications
    return _out("new_application_scoring_stream", score_new_applications(spark, folder))


def pos_latest_status_stream(spark, folder):
    """Each loan's current snapshot, kept up to date from a stream of rows."""
    from ledgerline.streaming.summaries import latest_loan_snapshot
    return _out("pos_latest_status_stream", latest_loan_snapshot(spark, folder))


def payment_totals_stream(spark, folder):
    """Per-applicant payment totals, kept up to date from a stream of rows."""
    from ledgerline.streaming.summaries import payment_totals
    return _out("payment_totals_stream", payment_totals(spark, folder))


# --- stage blocks and the matrix (saved stages, as the staged run does) ------------------

def _saved_block(spark, folder, name: str) -> DataFrame:
    block = M.feature_block(_tables(spark, folder), name)
    path = write_stage(block, run_folder(spark, "stages", name, folder))
    return read_stage(spark, path)


def application_feature_stage(spark, folder):
    """Application block (cleaning, profile, ratios, cohorts, codes), saved as a stage."""
    return _saved_block(spark, folder, "application")


def bureau_feature_stage(spark, folder):
    """Bureau block (all segments, latest overdue, debt ratios), saved as a stage."""
    return _saved_block(spark, folder, "bureau")


def previous_feature_stage(spark, folder):
    """Prior-application block (recipe, shares, open loans, segments), saved as a stage."""
    return _saved_block(spark, folder, "previous")


def instalment_feature_stage(spark, folder):
    """Instalment block (recipes, recent loans, trends, last loan), saved as a stage."""
    return _saved_block(spark, folder, "installments")


def applicant_feature_matrix(spark, folder):
    """The whole matrix: every block joined to the applications plus cross features."""
    return M.build_matrix(_tables(spark, folder))


def resumed_feature_matrix(spark, folder):
    """The matrix assembled from saved stage folders instead of the raw tables."""
    tables = _tables(spark, folder)
    blocks = M.load_blocks(spark, M.save_blocks(spark, tables))
    return M.assemble(blocks)
