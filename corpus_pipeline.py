"""Turn raw documents into training token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the source directory, which also
contains ``labels`` and ``benchmark``. Null and empty texts are treated as clean duplicates of each
other, so one of them is retained, with no ids. Extra columns pass through all but the last stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallywatch.llm.decontamination import drop_contaminated
from tallywatch.llm.frames import steps
from tallywatch.llm.near_duplicates import drop_near_duplicates
from tallywatch.llm.piece_coding import encode_documents
from tallywatch.llm.queries import PIECE_MODEL, table, tokenizer_file
from tallywatch.llm.repeats import remove_repeats
from tallywatch.llm.toxicity import drop_toxic, fit_toxicity
from tallywatch.sources.scratch import materialize


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents with probability above 0.5."""
    return drop_toxic(docs, fit_toxicity(docs, table(spark, sf_dir, "labels")))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages of at least 200 bytes and recompute ``n_chars``."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ``ids`` and flag whether they round-trip to the original text."""
    return encode_documents(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("minhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("sentencepiece_coding", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on ``documents``, materializing each to Parquet. Only the final output is kept."""
    *filter_stages, (_, encode) = STAGES
    docs = table(spark, sf_dir, "documents")
    with steps(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(encode(spark, docs, sf_dir))
