"""Column expressions for documents.

Throughout the package, a word is a run of characters other than ASCII whitespace (space, and tab
through carriage return). This matches ``bytes.split`` on UTF-8 text. Null text is treated as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, struct, xxhash64

from wearcast.functions import sql

SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"


def null_to_empty(text: str | Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def utf8(text: str | Column) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def words(text: str | Column, pattern: str = WORD) -> Column:
    """Extract the words of the text, in order."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, quoted to handle special characters."""
    return [F.col(sql.quoted(name)) for name in df.columns if name.lower() not in names]


def row_key(docs: DataFrame) -> Column:
    """Build a key shared only by identical rows, even when ``doc_id`` is null or duplicated.

    Use it to join results computed on a narrow projection back to the full rows.
    """
    parts = [
        part
        for col in columns_except(docs)
        for part in (col.isNull(), col.cast("string"))
    ]
    return struct(F.col("doc_id").alias("doc_id"), xxhash64(*parts).alias("content"))
