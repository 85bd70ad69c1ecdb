"""Relational operators for ordering, joining, enriching, filtering and validating logs."""
