"""Build a training mix from raw documents in five stages, each reading the previous stage's persisted output.

``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage handles
null or empty text, null IDs, duplicate rows and empty tables, and passes through any columns it does not mention.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from terrace.llm.decontamination import drop_contaminated
from terrace.llm.lines import drop_repeated_lines
from terrace.llm.mixing import mix_documents
from terrace.llm.queries import SOURCE_WEIGHTS, read_table, toxicity_model
from terrace.llm.simhash import drop_near_duplicates
from terrace.llm.toxicity import drop_toxic
from terrace.runtime import create_scratch_dir, scratch_scope
from terrace.session import build_session


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labels and drop documents scoring 0.7 or more. Documents with no words are kept."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence. Rows are kept even if their text becomes empty."""
    return _with_char_count(drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document for each ``epoch`` it is sampled in. Documents with no words are dropped."""
    return _with_char_count(mix_documents(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated_documents),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage writes Parquet to the session's shared scratch directory. Its output is deleted once the next
    stage completes.
    """
    docs = read_table(spark, sf_dir, "documents", spread=True)
    stage_dir = None
    for stage_name, stage_fn in STAGES:
        previous_dir = stage_dir
        stage_dir = create_scratch_dir(spark, stage_name)
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(stage_dir.path)
        docs = spark.read.parquet(stage_dir.path)
        if previous_dir:
            previous_dir.remove()
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


if __name__ == "__main__":
    main()
