"""Batch jobs on the change log and run history: replay, history, maintenance and monitoring."""
