r"""Read and write ingestion files: UTF-8 CSV with a header that round-trips losslessly.

Fields are quoted per RFC 4180. In addition, null is written as `\N`, and a backslash, line feed,
carriage return or NUL in a string is escaped as `\\`, `\n`, `\r` or `\0`. This keeps every record
on one line, so large files can be split across tasks.

The `plain` format uses only RFC 4180 quoting, for systems that do not support escape sequences.
Strings are not escaped, null is an empty field and the empty string is a pair of quotes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PLAIN_CSV_OPTIONS = {**_CSV_OPTIONS, "nullValue": ""}
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
_BACKSLASH_PLACEHOLDER = r"\b"


def _apply_replacements(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _escape(text: Column) -> Column:
    return _apply_replacements(text, [("\\", r"\\"), *_ESCAPES.items()])


def _unescape(text: Column) -> Column:
    # Replace escaped backslashes with a placeholder first so they cannot start another escape.
    unescape_pairs = [(escape, character) for character, escape in _ESCAPES.items()]
    return _apply_replacements(
        text,
        [
            (r"\\", _BACKSLASH_PLACEHOLDER),
            *unescape_pairs,
            (_BACKSLASH_PLACEHOLDER, "\\"),
        ],
    )


def _map_string_columns(
    rows: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [name for name, data_type in rows.dtypes if data_type == "string"]
    return rows.withColumns({name: transform(F.col(name)) for name in string_columns})


def write_delimited(rows: DataFrame, path: str, *, plain: bool = False) -> None:
    """Write the rows as CSV files to a new directory, preserving their order."""
    if plain:
        rows.write.options(**_PLAIN_CSV_OPTIONS).csv(path)
    else:
        _map_string_columns(rows, _escape).write.options(**_CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the escaped CSV format, failing if a header or record does not match the schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    return _map_string_columns(reader.csv(path), _unescape)
