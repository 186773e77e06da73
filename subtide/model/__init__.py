"""Churn-risk model: gradient-boosted trees on per-account features, trained with Spark ML.

Features are all-time totals and scoring is in-sample, so scores measure how closely an account
resembles churned accounts. They are not a forecast for a fixed horizon.
"""
