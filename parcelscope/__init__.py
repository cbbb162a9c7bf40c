"""Marketplace order analytics on Spark: marts, reports, review-risk models and streams."""
