"""End-to-end scheduled jobs: the hourly refresh and the per-minute change sync."""
