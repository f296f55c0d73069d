"""Batch jobs: read input from paths, apply a plan, write the outputs, and return the main output as written.

Jobs are idempotent: an interrupted job can be rerun without producing duplicate rows.
"""
