"""DataFrame transformations.

Missing values must be null, which the readers in ``claimrisk.sources`` guarantee. Pass DataFrames from any other
source through ``claimrisk.sources.tables.cast_to_schema`` first.
"""
