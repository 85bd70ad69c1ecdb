"""Scalar functions implemented as native Spark column expressions."""
