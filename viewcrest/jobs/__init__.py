"""Batch jobs that publish the report and write or update the stored tables."""
