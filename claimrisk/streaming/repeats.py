"""Streaming deduplication that handles arbitrarily late duplicates."""

from pyspark.sql import DataFrame

from claimrisk.functions.sql import aggregate, with_columns, project


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send all copies of a row to one task, whereas an aggregation combines them before the
    shuffle. All rows in a micro-batch share a timestamp, so a row is new if its min and max arrival times are equal.
    """
    timestamped_df = with_columns(stream, _arrived="current_timestamp()")
    flagged_df = aggregate(
        timestamped_df, stream.columns, _is_new="min(_arrived) = max(_arrived)"
    )
    return project(flagged_df.filter("_is_new"), *stream.columns)
