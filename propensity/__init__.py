"""Conversion-propensity analytics on Spark.

From a job site's member, clickstream and profile tables this package selects and labels member
cohorts, measures early engagement per page category, builds member profiles, prepares model
features (pivot, target encoding, log and min-max scaling, PCA), fits a class-balanced,
cross-validated logistic regression, evaluates it on a holdout and ranks recent signups by how
likely they are to apply for a job.

Every step is a function from DataFrames to DataFrames; the ``plans`` subpackage strings them into
runnable jobs that read a folder of source tables and write their extracts and fitted state.
"""

__all__ = ["config"]
