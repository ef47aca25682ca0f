"""Batch jobs that read stored data, apply operators, publish results and report counts."""
