"""Queries that run each corpus operator on a full source table and return a compact result per row."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from tallywatch.llm.decontamination import find_contamination
from tallywatch.llm.embedding_duplicates import cluster_embeddings
from tallywatch.llm.frames import utf8_bytes
from tallywatch.llm.near_duplicates import cluster_near_duplicates
from tallywatch.llm.piece_coding import encode_documents
from tallywatch.llm.repeats import find_repeats
from tallywatch.llm.sharding import assign_shards
from tallywatch.llm.token_counts import count_tokens
from tallywatch.llm.token_files import read_token_files, write_token_files
from tallywatch.llm.toxicity import fit_toxicity, score_toxicity
from tallywatch.llm.warc import read_archives, write_archives
from tallywatch.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
TOKEN_LIMIT = 4096
N_SHARDS = 16


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``. Executors do not need access to it."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return per-document statistics for removing every 200-byte substring that repeats in the corpus."""
    return find_repeats(table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count SentencePiece tokens per document and flag documents that exceed a 4,096-token context window."""
    counts = count_tokens(
        table(spark, source, "documents"), tokenizer_file(PIECE_MODEL)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def packed_token_stream(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents to Simple-8b token files, then read back each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    documents = table(spark, source, "documents")
    write_token_files(
        documents, output_dir, tokenizer_file(WORD_TOKENIZER), END_ID, by_word=True
    )
    tokens = read_token_files(spark, output_dir, as_bytes=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching items."""
    contamination = find_contamination(
        table(spark, source, "documents"), table(spark, source, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to Zstandard WARC files, with duplicates as revisits, then read back record metadata."""
    output_dir = new_scratch_path(spark, "archives")
    write_archives(table(spark, source, "pages"), output_dir)
    records = read_archives(spark, output_dir).withColumnRenamed(
        "refers_to_page", "refers_to"
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by language, source and size."""
    metadata = table(spark, source, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(utf8_bytes()).cast("long") + 1).alias("size"),
        crc32(utf8_bytes()).alias("text_crc32"),
    )
    sharded = assign_shards(metadata, ["lang", "source", "size"], N_SHARDS)
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "lang",
        "source",
    )


def document_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Encode each document to SentencePiece ids and check the round trip by checksum."""
    return encode_documents(
        table(spark, source, "documents"), tokenizer_file(PIECE_MODEL)
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents linked by a similarity of at least 0.8 over five-word shingles."""
    return cluster_near_duplicates(table(spark, source, "documents"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score document toxicity and find toxic passages. A fifth of the ids is held out from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    documents = table(spark, source, "documents")
    model = fit_toxicity(documents, table(spark, source, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Link same-label vectors with cosine similarity of at least 0.93 and find the connected components."""
    return cluster_embeddings(table(spark, source, "embeddings"))
