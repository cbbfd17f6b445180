"""The fourteen published models and the job that builds them.

The models do not deduplicate their input snapshots, so duplicate keys fan out in joins. The quality
gate is responsible for preventing such snapshots from being published.
"""
