"""Semi-monthly payroll ingestion, bank reconciliation and payment audits on Apache Spark."""

__version__ = "0.1.0"
