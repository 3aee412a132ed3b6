"""Micro-batch jobs that keep the tables current from change-log streams."""
