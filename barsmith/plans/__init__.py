"""Batch jobs that load, build, amend and export the stored tables."""
