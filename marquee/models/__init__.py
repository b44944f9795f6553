"""Splits, classifiers, tuning and evaluation on Spark ML."""
