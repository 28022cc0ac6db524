"""Queries that apply the operators to Parquet tables. Each takes a SparkSession and the input folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.bpe import encode_and_decode
from meterhouse.llm.decontamination import find_contamination
from meterhouse.llm.embeddings import link_near_duplicates
from meterhouse.llm.fragments import get_tokenizer_path
from meterhouse.llm.html_text import extract_text
from meterhouse.llm.jaccard import Similarity, jaccard_join
from meterhouse.llm.language import identify_languages, train_identifier
from meterhouse.llm.substrings import remove_repeated_passages
from meterhouse.llm.tables import repartition_if_small
from meterhouse.llm.token_files import read_token_files, write_token_files
from meterhouse.llm.warc import (
    PAGE_ID_FIELD,
    assemble_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from meterhouse.session import scratch_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(f"{folder}/{name}.parquet"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of its token ids and decoded text."""
    encoded = encode_and_decode(
        read_table(spark, folder, "documents"), get_tokenizer_path(RANKS_FILE)
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Say for every document whether it holds a benchmark item, as written or with other numbers, names or units."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id", "contaminated", "n_windows", "item_ids", "reparameterised"
    )


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings with a cosine similarity of at least 0.95, and mark one per connected component as ``kept``."""
    linked = link_near_duplicates(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )
    return linked.select("vec_id", "n_links", "component_id", "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of every page."""
    return extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text"
    )


def shingle_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Link documents with at least 90% Jaccard similarity over three-word shingles, and assign component ids."""
    joined = jaccard_join(
        read_table(spark, folder, "documents"), Similarity(width=3, percent=90)
    )
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language identifier on three quarters of the documents, and predict the language of every document."""
    documents = read_table(spark, folder, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents, train_identifier(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and return the metadata of each capture."""
    archives = write_archives(
        read_table(spark, folder, "pages"), scratch_folder(spark, "archives")
    )
    captures = resolve_revisits(
        assemble_captures(read_records(archives, keep_payloads=False))
    )
    payload_record = F.ifnull("original.response", "response")
    return captures.select(
        _page_id("metadata").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_digest"].alias("payload_digest"),
        "response.record_type",
        _page_id("original.metadata").alias("refers_to"),
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word passages, and return a digest of each document's remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(F.ifnull("kept_text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    deduped = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=35
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents as bit-packed token ids, read them back, and return their offsets, lengths and checksums."""
    token_folder = scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"),
        token_folder,
        get_tokenizer_path(TOKENIZER_FILE),
        end_id=0,
    )
    return read_token_files(spark, token_folder, as_bytes=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def _page_id(metadata_column: str) -> Column:
    return F.get(metadata_column, 0)["fields"][PAGE_ID_FIELD].cast("bigint")
