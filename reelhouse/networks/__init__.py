"""Graph analytics for casts, audiences and accounts.

Graphs are processed as stored, as bipartite (group, member) edges. Expanding each group into all
member pairs would be quadratic in the size of the largest cast or basket.
"""
