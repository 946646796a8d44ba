"""ledgerlens: customer analytics over an invoice-line ledger on Apache Spark.

Clean ledger lines, per-customer purchase features, RFM segments, K-means
clusters, monthly cohort retention, a churn model trained on a time-based
holdout, and revenue reports, all as DataFrame functions and MLlib jobs.
"""

__version__ = "0.1.0"
