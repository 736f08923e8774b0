"""Document-to-token pipeline stages. Each consumes the previous output; all but the last preserve its columns."""

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import with_columns, literal, project, quoted
from claimrisk.llm import decontamination, jaccard, quality, substrings
from claimrisk.llm.jobs import load_tokenizer
from claimrisk.llm.words import NON_SPACE
from claimrisk.session import repartition_if_small


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Duplicate rows are all kept or all dropped. Long texts are not truncated, and empty input produces empty output.
    """
    return _unpack_other_columns(
        quality.evaluate_quality(_pack_other_columns(docs)).filter("kept"), docs
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on 5-word shingles), keeping the smallest id per cluster.

    Duplicate rows are kept once. Texts without words match no other text and are kept. Long texts are not truncated,
    and empty input produces empty output.
    """
    return jaccard.drop_near_duplicates(repartition_if_small(docs, "doc_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove long passages that occur earlier in the corpus. Drop a document only if this leaves it with no words.

    Null, empty and unaffected texts pass through unchanged, and duplicate rows get identical results. Long texts are
    not truncated, and empty input produces empty output. If present, ``n_chars`` is recomputed for modified texts.
    """
    return _with_clean_text(
        substrings.deduplicate_passages(_pack_other_columns(docs)), docs
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages matching the benchmark in ``data_dir``. Drop a document only if this leaves it with no words.

    Null, empty and unaffected texts pass through unchanged, and duplicate rows get identical results. Long texts are
    not truncated, and empty input produces empty output. If present, ``n_chars`` is recomputed for modified texts.
    """
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _with_clean_text(
        decontamination.decontaminate(_pack_other_columns(docs), benchmark), docs
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids`` and ``n_tokens``.

    Null and empty texts yield no tokens. Long texts are not truncated, and empty input produces empty output.
    """
    encoded = load_tokenizer(spark).encode(_pack_other_columns(docs))
    return project(encoded, "doc_id", "token_ids", n_tokens="bigint(size(token_ids))")


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, packing the other columns into the ``others`` struct so no operator overwrites them."""
    other_columns = [
        quoted(name) for name in docs.columns if name not in ("doc_id", "text")
    ]
    struct_sql = f"struct({', '.join(['doc_id', *other_columns])})"
    return project(
        repartition_if_small(docs, "doc_id"), "doc_id", "text", others=struct_sql
    )


def _unpack_other_columns(
    df: DataFrame, docs: DataFrame, **overrides: str
) -> DataFrame:
    """Project ``df`` back to the columns of ``docs``, using the SQL expressions in ``overrides`` where given."""
    expressions = {"doc_id": "doc_id", "text": "text"} | overrides
    return project(
        df,
        **{
            name: expressions.get(name, f"others.{quoted(name)}")
            for name in docs.columns
        },
    )


def _with_clean_text(df: DataFrame, docs: DataFrame) -> DataFrame:
    filtered = with_columns(df, untouched="clean_text <=> text").filter(
        f"untouched OR clean_text RLIKE {literal(NON_SPACE)}"
    )
    n_chars = f"if(untouched, others.n_chars, cast(length(clean_text) AS {dict(docs.dtypes).get('n_chars')}))"
    return _unpack_other_columns(filtered, docs, text="clean_text", n_chars=n_chars)
