"""End-to-end jobs that combine sources, operators and models and persist their results."""
