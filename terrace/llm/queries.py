"""Corpus queries with production settings. Each takes a SparkSession and the directory of the input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from terrace.llm.decontamination import find_contamination
from terrace.llm.embeddings import embedding_duplicates
from terrace.llm.licenses import scan_licenses
from terrace.llm.lines import dedupe_lines
from terrace.llm.mixing import plan_mix, word_count
from terrace.llm.quality import score_quality, train_quality
from terrace.llm.simhash import find_near_duplicate_groups
from terrace.llm.substrings import remove_repeated_substrings
from terrace.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from terrace.llm.training import in_fold
from terrace.llm.url_filter import Rule, filter_urls, contains_any_term
from terrace.runtime import pin
from terrace.sources.inputs import read_input

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# Words that are common in the URLs of gambling, adult, pharmacy and advertising sites.
SUSPECT_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.7


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a corpus table using the schema of its files."""
    return read_input(spark, data_dir, name, declared=False, spread=spread)


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labeled ``docs``, excluding the holdout set."""
    return train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents over 3-word shingles and group those linked by a Hamming distance of at most 2."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching rule, falling back to its path template.

    Template decisions are learned from the rules and from suspect terms in the URLs. An isolated term
    therefore does not block a page, but a template in which such terms are frequent is blocked entirely.
    """
    pages = read_table(spark, data_dir, "pages").withColumn(
        "suspect", contains_any_term("url", SUSPECT_TERMS)
    )
    return filter_urls(pages, URL_RULES, label="suspect")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A third of the labels are held out for evaluation."""
    model = toxicity_model(spark, read_table(spark, data_dir, "documents"), data_dir)
    scored = score_toxicity(_read_documents(spark, data_dir), model)
    return scored.select(
        *_prediction_columns(_is_toxicity_holdout(), THRESHOLD), "spans"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains, if any, and where they occur."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of the remaining text."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample per document, with cyclic source weights 1, 2, 3 and at most three epochs."""
    sizes = pin(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    return plan_mix(sizes, SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document, and count the removed lines."""
    return dedupe_lines(_read_documents(spark, data_dir))


def license_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license names and license notices in each document.

    ``score`` is 1 if a license is named, otherwise the highest containment of a matching template, or 0 if
    none matches.
    """
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(phrases.label, notices.label)), ',') AS labels",
        "if(size(phrases) > 0, 1D, coalesce(array_max(notices.containment), 0D)) AS score",
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's same-label neighbors with cosine similarity of at least 0.93, and its connected component."""
    return embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. A quarter of the labels are held out for evaluation."""
    is_holdout = in_fold("doc_id", 4, 2)
    labels = read_table(spark, data_dir, "labels").filter(~is_holdout)
    model = train_quality(read_table(spark, data_dir, "documents"), labels)
    return score_quality(_read_documents(spark, data_dir), model).select(
        *_prediction_columns(is_holdout, QUALITY_THRESHOLD)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def _is_toxicity_holdout() -> Column:
    return in_fold("doc_id", 3, 1)


def _prediction_columns(is_holdout: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    ]
