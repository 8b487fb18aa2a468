"""Similarity joins that avoid comparing all pairs.

Each join generates *signatures* (blocking keys) for every value, chosen so that similar values
share one and dissimilar values rarely do. An equi-join on the signature yields candidate pairs,
which are then verified exactly. Values are deduplicated first, so even a value that fills half the
table adds no work.
"""
