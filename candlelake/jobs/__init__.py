"""Batch jobs that read and write lake tables. Every job is safe to rerun."""
