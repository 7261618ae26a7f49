"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the document schema. Every stage handles texts of any length in full, passes
extra columns through regardless of their names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size, struct

from wearcast.llm import bpe
from wearcast.llm.quality import QualityRules
from wearcast.llm.queries import CORPUS_MIX
from wearcast.llm.simhash import drop_near_duplicates
from wearcast.llm.substrings import remove_repeated_passages
from wearcast.llm.text import columns_except
from wearcast.session import build_session
from wearcast.sources import files
from wearcast.sources.outputs import Outputs
from wearcast.sources.tables import read_table
from wearcast.validation import InputError

PROGRESS_FILE = "progress.json"


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column is present."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers in their language and source.

    Null and empty texts count as too short. A null language or source forms its own group. Ids are
    ignored, and duplicate rows are either all kept or all dropped.
    """
    return QualityRules().keep(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Null and empty texts are treated as duplicates of each other. Null ids sort last. If several
    rows tie for the smallest id, including duplicate rows, exactly one is kept.
    """
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    Every row is kept, even if all its text is removed. Null ids sort last. Rows with the same id,
    including duplicate rows, are not deduplicated against each other. Null and empty texts have no
    passages.
    """
    other_columns = struct(*columns_except(docs, "text")).alias("rest")
    deduped = remove_repeated_passages(docs.select("doc_id", "text", other_columns))
    return _refresh_char_counts(
        deduped.select("text", "rest.*").select(*columns_except(docs))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, upsample and truncate documents so that each source meets its target share.

    Upsampled copies keep their id. A null source is treated as a separate source. Null and empty
    texts contribute no words. Duplicate rows count separately, and rows that tie in the random
    order are interchangeable.
    """
    return _refresh_char_counts(CORPUS_MIX.apply(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and the token count, ``n_tokens``.

    Input columns with these names are overwritten. Null and empty texts produce no tokens, and
    duplicate rows are all encoded.
    """
    encoded = bpe.encode(docs, bpe.Tokenizer(bpe.vocabulary_path(bpe.WORD_VOCABULARY)))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def _get_completed_stages(outputs: Outputs, sf_dir: str) -> list[str]:
    """Return the stages completed by the previous run in this output location."""
    path = outputs.path(PROGRESS_FILE)
    if not files.exists(outputs.spark, path):
        return []
    progress = files.read_json(outputs.spark, path)
    if progress["input"] != sf_dir:
        raise InputError(
            f"Can't resume: {outputs.folder} was made from {progress['input']}"
        )
    return progress["finished"]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next stage to read.

    With ``resume``, skip the stages completed by the previous run in ``output_dir``.
    The input documents must not have changed since that run.
    """
    outputs = Outputs(spark, output_dir)
    completed_stages = _get_completed_stages(outputs, str(sf_dir)) if resume else []
    progress = {"input": str(sf_dir), "finished": completed_stages}
    docs = read_table(spark, sf_dir, "documents")
    outputs.json(PROGRESS_FILE, progress)
    for name, stage in STAGES:
        if name in completed_stages:
            docs = spark.read.parquet(outputs.path(name))
        else:
            docs = outputs.table(name, stage(spark, docs, sf_dir))
            completed_stages.append(name)
            outputs.json(PROGRESS_FILE, progress)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized mix."
    )
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="where the documents are"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where to write"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages already finished"
    )
    args = parser.parse_args(argv)
    run(build_session(args.master), args.input, args.output, args.resume)


if __name__ == "__main__":
    main()
