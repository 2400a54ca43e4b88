"""Batch jobs that chain operators, write their output and report the results."""
