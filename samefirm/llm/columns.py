"""Text and id column expressions shared across operators.

Words are delimited by ASCII whitespace: space, and tab through carriage return.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty words. A single-character delimiter avoids a regex split."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return F.size(split_on_whitespace(text)).cast("long")


def single_spaced(text: Column) -> Column:
    """Collapse each whitespace run to one space. The pattern skips existing single spaces."""
    return F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def fold_index(num_folds: int) -> Column:
    """Assign a fold in [0, `num_folds`) by CRC32 of `doc_id`, so other tools can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def lot(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def row_struct() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with internal columns."""
    return F.struct("*").alias("row")
