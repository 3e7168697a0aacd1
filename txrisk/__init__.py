"""txrisk: payment-transaction risk analytics on Spark.

Clean and validate raw transactions into feature tables, score them with
explainable rules and point-in-time customer context, decide approve, flag,
block or escalate for every row, and keep the audit trail, review cases,
model metrics and reports around those decisions. Batch jobs and streams
share the same column-expression rules.
"""

__version__ = "0.1.0"
