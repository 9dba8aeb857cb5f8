"""Reconcile health insurance claims with enrollment and code lists on Apache Spark."""

__version__ = "0.1.0"
