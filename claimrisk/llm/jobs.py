"""Batch jobs that run each text operator on its full input table in a data directory."""

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.sql import project, create_small_dataframe, union_with_source
from claimrisk.llm import (
    chat,
    decontamination,
    extraction,
    jaccard,
    quality,
    substrings,
    toxicity,
    urls,
)
from claimrisk.llm.bpe import Tokenizer
from claimrisk.llm.classifier import fit_classifier
from claimrisk.llm.clustering import cluster_vectors
from claimrisk.llm.divergence import audit_sources
from claimrisk.llm.licenses import LicenseScanner
from claimrisk.session import repartition_if_small

RANKS_FILE = "byte_bpe_50k.tiktoken"

SITE_RULES = (
    urls.SiteRule(urls.BLOCK, "net", "/"),
    urls.SiteRule(urls.ALLOW, "example.net", "/en/"),
    urls.SiteRule(urls.BLOCK, "example.com", "/de/"),
    urls.SiteRule(urls.ALLOW, "org", "/fr/"),
)
# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    "bets betting casino poker adult porn xxx pills viagra ads adserver spam".split()
)


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load a tokenizer from ``RANKS_FILE`` in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return Tokenizer.from_file(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation turn as segments with loss mask flags, and validate the role order."""
    return chat.format_turns(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def score_toxicity(
    spark: SparkSession, data_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Train a toxicity severity model on the labelled documents and score all documents.

    Grade 0 is non-toxic; grades 1 and 2 are the less and more severe halves of the toxic documents.
    """
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = toxicity.fit_severity(
        docs, project(labels, "doc_id", grade="toxic"), max_examples, split_highest=True
    )
    return model.score(_texts(spark, data_dir)).drop("text")


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = load_tokenizer(spark, tokenizer_dir)
    return tokenizer.fingerprint(tokenizer.encode(_texts(spark, data_dir))).drop(
        "text", "token_ids"
    )


def filter_urls(
    spark: SparkSession, data_dir: str, labels_path: str | None = None
) -> DataFrame:
    """Classify each page URL as allowed or blocked using ``SITE_RULES`` and rules mined from labelled URLs.

    ``labels_path`` is a Parquet table with ``url`` and ``blocked`` columns. If omitted, labels are derived from
    ``UNWANTED_HOST_WORDS``. A URL labelled as blocked stays blocked even if no mined rule matches it.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    if labels_path:
        labelled_urls = spark.read.parquet(labels_path)
        classified_pages = urls.classify_urls(
            pages, urls.mine_rules(labelled_urls), SITE_RULES
        )
        return urls.block_known_urls(classified_pages, labelled_urls).drop("url")
    mined_rules = urls.mine_rules(urls.label_by_host_words(pages, UNWANTED_HOST_WORDS))
    return urls.classify_urls(
        pages, mined_rules + urls.build_host_word_rules(UNWANTED_HOST_WORDS), SITE_RULES
    ).drop("url")


def extract_articles(
    spark: SparkSession, data_dir: str, max_pages: int = 2_000
) -> DataFrame:
    """Train a content extraction model on pages with article markup and extract the main text of all pages."""
    pages = _read_repartitioned(spark, data_dir, "pages", "page_id").select(
        "page_id", "url", "html"
    )
    return extraction.extract_main_text(
        pages, extraction.fit_weights(pages, max_pages=max_pages)
    ).drop("html")


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, passage_words: int = 50
) -> DataFrame:
    """Deduplicate long passages across the corpus, keeping the first occurrence of each."""
    return substrings.deduplicate_passages(_texts(spark, data_dir), passage_words).drop(
        "text"
    )


def find_benchmark_leaks(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Report benchmark contamination for each document, including the matching spans."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    contamination = decontamination.find_contamination(
        _texts(spark, data_dir), benchmark, window_words
    )
    item_exprs = [
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    ]
    return contamination.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated", "spans"
    )


def find_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Group documents into connected components of near duplicates by Jaccard similarity."""
    return jaccard.find_similarity_components(
        _texts(spark, data_dir), shingle_words, threshold
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the quality rules."""
    return quality.evaluate_quality(_texts(spark, data_dir)).drop("text")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences named or quoted in each document."""
    return LicenseScanner().scan(_texts(spark, data_dir)).drop("text")


def cluster_embeddings(
    spark: SparkSession, data_dir: str, n_clusters: int = 16, rounds: int = 3
) -> DataFrame:
    """Assign each valid embedding to a cluster, adding the cluster inertia, total inertia and centroid digest."""
    clustering = cluster_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), n_clusters, rounds
    )
    rows = [
        (
            cluster_id,
            inertia,
            clustering.inertia,
            hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest(),
        )
        for cluster_id, (centroid, inertia) in enumerate(
            zip(clustering.centroids, clustering.inertias)
        )
    ]
    cluster_stats = create_small_dataframe(
        spark,
        rows,
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    assignments_with_stats = clustering.assignments.join(
        F.broadcast(cluster_stats), "cluster"
    )
    return assignments_with_stats.select(
        *clustering.assignments.columns, *cluster_stats.columns[1:]
    )


def classify_quality(
    spark: SparkSession,
    data_dir: str,
    max_examples: int = 8_000,
    threshold: float = 0.3,
) -> DataFrame:
    """Train a quality classifier on the labelled documents and score all documents.

    A 20% holdout set, selected by a checksum of the id, is excluded from training and flagged as ``held_out``.
    """
    is_held_out = "crc32(string(doc_id)) % 5 = 0"
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_classifier(
        docs,
        project(labels.filter(f"NOT {is_held_out}"), "doc_id", label="quality"),
        max_examples,
    )
    scored_docs = model.score(_texts(spark, data_dir), threshold)
    return scored_docs.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "score", "predicted"
    )


def compare_sources(
    spark: SparkSession, data_dir: str, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """For each language and source, rank the other sources by divergence and list its most distinctive terms."""
    audit = audit_sources(
        _read_repartitioned(spark, data_dir, "documents", "doc_id"),
        min_documents,
        top_terms=top_terms,
    )
    rankings = union_with_source({"pair": audit.pairs, "term": audit.terms}, "part")
    return rankings.select("lang", "source", "part", "item", "value", "rank")


def _read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, id_column: str
) -> DataFrame:
    """Read table ``name``, repartitioning by ``id_column`` if it has too few files to use all cores."""
    return repartition_if_small(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), id_column
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_repartitioned(spark, data_dir, "documents", "doc_id").select(
        "doc_id", "text"
    )
