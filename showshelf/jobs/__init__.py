"""Batch jobs that execute plans, write the results and report on each run."""
