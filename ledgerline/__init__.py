"""Credit-risk feature engineering and default scoring on Spark.

The package turns related tables of loan applications, external bureau
loans, earlier applications, monthly balances and instalment payments into
one wide feature row per applicant, and trains cross-validated boosted-tree
models on that matrix.  Every step is a DataFrame transformation, so Spark
plans, partitions and shuffles the work.

Layout:

* ``sources``   -- declared table schemas, readers, stage folders
* ``functions`` -- null-safe row-level column expressions
* ``operators`` -- generic operators: aggregation recipes, segments,
                   latest-row and top-k picks, cohort statistics, encoders,
                   ROC AUC
* ``plans``     -- the credit domain: one module per source table plus the
                   cross-table features and the assembled matrix
* ``modeling``  -- folds, boosted-tree training, scoring, importances and
                   the hyperparameter search
* ``streaming`` -- incremental versions of two per-key summaries
"""

__version__ = "0.1.0"
