"""Data quality: the blocking quality gate, the monitoring scorecard, and diagnostic reports."""
