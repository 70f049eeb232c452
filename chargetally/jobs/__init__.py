"""Idempotent batch jobs that execute plans and store the results."""
