"""Correlation, feature pruning and regression that scale to any number of rows."""
