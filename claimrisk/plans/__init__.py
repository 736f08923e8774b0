"""Job entry points. Each job reads its inputs, chains operators and models, and returns a DataFrame.

Every job can be called as ``job(spark, data_dir)``, where ``data_dir`` contains the tables listed in the README. Jobs
that write output accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Table sizes, warnings and evaluation results are logged to the ``claimrisk`` logger.
"""
