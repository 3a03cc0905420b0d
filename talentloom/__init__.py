"""Spark feature engineering, model training and scoring for (employee, job category) pairs."""

__version__ = "0.1.0"
