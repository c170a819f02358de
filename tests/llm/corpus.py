"""Test documents and helpers. All texts are synthetic, and some are deliberately malformed."""

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from itertools import product
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.statements import load_statement

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names the operators use for intermediate and output columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *"row key hash content count size rows copies weight words rest left kept family".split(),
    *"text_hash group shard slot score ids toxic place turn _key_hash _turn odd.name".split(),
)
# Function words and syllables of each language.
LANGUAGES = {
    "en": ("the of and to in is that it", "th ing er on an st ly ed"),
    "de": ("der die und das ist von mit zu", "sch ung ein ge ch tz keit ü"),
    "nl": ("de het en van is een met te", "sch ing ij ge oe aa lijk ui"),
    "fr": ("le la les de et un est que", "eau tion ou ai ment é re qu"),
    "es": ("el la los de y un es que", "ción os ue ado mente ñ ra ll"),
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def generate_prose(seed: object, num_words: int = 120, lang: str = "en") -> str:
    rng = Random(f"{lang}{seed}")
    common_words, syllables = (part.split() for part in LANGUAGES[lang])
    rare_words = ["".join(parts) for parts in product(syllables, repeat=3)]
    tokens = [
        rng.choice(common_words if rng.random() < 0.35 else rare_words)
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(tokens[i : i + 12]).capitalize() for i in range(0, num_words, 12)
    )
    return "".join(sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences)


def make_doc(
    doc_id: int | None, text: str | None, lang: str | None = "en", source="web"
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_edge_case_docs() -> list[dict]:
    """Build documents covering nulls in each column, empty and huge texts, ties and duplicates."""
    return [
        make_doc(1000, None, None, None),
        make_doc(1001, ""),
        make_doc(1002, " \t\r\n\x0b\x0c", source=""),
        make_doc(1003, "One"),
        make_doc(1004, "one\n"),
        make_doc(1005, "É é \x00 😀 日本語 <a> #|%\x1f\x85", None, "😀"),
        make_doc(1006, generate_prose("long", 60_000)),
        make_doc(1007, "x" * 300_000, source="￿"),
        *[make_doc(1008, generate_prose("repeated"), source=None)] * 3,
        make_doc(1009, generate_prose("same id")),
        make_doc(1009, generate_prose("same id, other text")),
        make_doc(None, generate_prose("no id")),
        make_doc(None, generate_prose("repeated")),
        *[make_doc(None, generate_prose("no id, twice"), None)] * 2,
        make_doc(-(2**63), "la la la la la la\nla la\n \nla la\n \n" * 9),
    ]


def make_docs_df(
    spark: SparkSession, docs: Iterable[dict], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns that exercise name collisions."""
    df = spark.createDataFrame(pa.Table.from_pylist(list(docs), SCHEMA)).repartition(
        partitions
    )
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def assert_docs_equal(
    result_df: DataFrame, input_df: DataFrame, expected: Iterable[dict]
) -> None:
    """Assert that the result holds the expected documents with all input columns unchanged."""
    assert result_df.dtypes == input_df.dtypes
    extra_values = ("extra",) * len(CLASHING_COLUMNS)
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*doc.values(), *extra_values) for doc in expected
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def read_table(source_dir: str, name: str = "documents") -> pa.Table:
    return pq.read_table(f"{source_dir}/{name}.parquet")


def run_statement(name: str, **tables: pa.Table) -> pa.Table:
    """Run the named SQL statement in DuckDB and return its rows ordered by the first column."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return pa.table(connection.sql(f"FROM ({load_statement(name)}) ORDER BY 1"))


def assert_same_rows(result_df: DataFrame, expected: pa.Table) -> None:
    actual = (
        result_df.select(*expected.column_names)
        .toArrow()
        .sort_by(expected.column_names[0])
    )
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()
