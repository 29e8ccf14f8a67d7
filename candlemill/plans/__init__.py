"""Idempotent batch jobs that chain operators from inputs to output tables."""
