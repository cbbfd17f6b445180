"""Reelhouse: a cinema-ticketing warehouse on Apache Spark.

It ingests two operational databases as snapshots and change logs, validates them, and publishes
revenue and catalogue marts only when the checks pass. See the README for a package overview.
"""

__version__ = "0.1.0"
