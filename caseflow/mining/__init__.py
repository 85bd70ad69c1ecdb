"""Descriptive process mining: flow, variants, waiting times, rework and workload."""
