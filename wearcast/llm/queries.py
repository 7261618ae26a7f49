"""Queries that run the corpus operators on stored tables, given a session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from wearcast.llm import bpe, chat, warc
from wearcast.llm.collocations import CollocationMiner
from wearcast.llm.mixing import Mixture
from wearcast.llm.quality import QualityRules
from wearcast.llm.simhash import near_duplicate_groups
from wearcast.llm.site_templates import TemplateRemovalConfig
from wearcast.llm.substrings import remove_repeated_passages
from wearcast.llm.text import words
from wearcast.llm.token_counts import BYTE_RANKS, TokenCounter
from wearcast.llm.toxicity import ToxicityTrainer
from wearcast.session import ensure_min_partitions
from wearcast.sources.outputs import Outputs
from wearcast.sources.tables import read_table

CORPUS_MIX = Mixture(weights=(5, 2, 1), share=1.0, max_epochs=3)
MAX_REPORTED_COLLOCATIONS = 2_000
TOXICITY_THRESHOLD = 0.3


def _space_joined_sha256(items: Column) -> Column:
    return sha2(array_join(items, " "), 256)


def chat_windows(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations as training windows of 2,048 byte-level tokens."""
    return chat.format_windows(
        turns, TokenCounter(bpe.vocabulary_path(BYTE_RANKS, tokenizer_dir))
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files under ``archives``, then read back and return the records."""
    outputs = Outputs(spark, output_dir)
    warc.write_archives(read_table(spark, data_dir, "pages"), outputs.folder)
    return warc.resolve_revisits(
        warc.read_archives(spark, outputs.path("archives"))
    ).drop("url")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content by removing its site template."""
    return TemplateRemovalConfig().extract(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return QualityRules().judge(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = _space_joined_sha256(words("text")).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mixture."""
    return CORPUS_MIX.plan(read_table(spark, data_dir, "documents")).drop("ticket")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    tokenizer = bpe.Tokenizer(bpe.vocabulary_path(bpe.WORD_VOCABULARY, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _space_joined_sha256(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-ranked collocations per language."""
    collocations = CollocationMiner().mine(read_table(spark, data_dir, "documents"))
    return collocations.filter(col("rank") <= MAX_REPORTED_COLLOCATIONS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    model = ToxicityTrainer().fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_clauses",
        "worst_clause",
    )
