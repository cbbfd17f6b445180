"""Reports beyond the published marts: trends, rankings, audiences and revenue reconciliation."""
