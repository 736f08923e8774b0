"""Model training, scoring and explanation.

Training rows have a unique ``Provider``, a 0/1 ``label`` and one numeric column per feature.
"""

SEED = 42
