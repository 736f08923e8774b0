"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize."""

from pyspark.sql import DataFrame, SparkSession

from claimrisk.llm import stages
from claimrisk.sources.workspace import stage, temporary_tables

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("ngram_jaccard_join", stages.keep_one_of_each),
    ("substring_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.cut_benchmark_passages),
    ("byte_level_bpe", stages.encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order on the documents in ``sf_dir``, materializing each result in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning_stages, (_, final_transform) = STAGES
    with temporary_tables(spark) as stage_temp:
        for _, transform in cleaning_stages:
            docs = stage_temp(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))
