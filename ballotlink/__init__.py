"""Reconcile collected candidate profiles with an electoral registry on Spark."""

__version__ = "0.1.0"
