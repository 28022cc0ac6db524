"""Five-stage pipeline that converts raw documents to token ids.

Each stage takes the SparkSession, the previous stage's output and the table directory. All stages but the last
preserve the input schema. See each operator for its handling of null, empty and very long texts, duplicate rows, null
ids and empty tables. Extra columns pass through unless the last stage adds a column with the same name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.bpe import encode_and_decode
from meterhouse.llm.decontamination import drop_contaminated
from meterhouse.llm.fragments import get_tokenizer_path
from meterhouse.llm.jaccard import Similarity, drop_near_duplicates
from meterhouse.llm.language import filter_by_language, train_identifier
from meterhouse.llm.queries import RANKS_FILE, read_table
from meterhouse.llm.substrings import strip_repeated_passages
from meterhouse.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop those with no letters or no clear language."""
    return filter_by_language(docs, train_identifier(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles). Blank texts are kept."""
    return drop_near_duplicates(docs, Similarity(width=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 50-word spans, drop documents that lose every word, and recompute ``n_chars``."""
    return strip_repeated_passages(docs, window=50).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trips`` flag. Null text yields no tokens."""
    encoded = encode_and_decode(docs, get_tokenizer_path(RANKS_FILE))
    round_trips = F.col("decoded_text") == F.ifnull("text", F.lit(""))
    with_stats = encoded.withColumns(
        {"n_tokens": F.size("token_ids").cast("bigint"), "round_trips": round_trips}
    )
    return with_stats.drop("text", "decoded_text")


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
