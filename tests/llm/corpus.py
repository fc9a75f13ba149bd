"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.jobs import TABLE_SCHEMAS, TOKENIZER_FILE, load_sql_query
from playtally.llm.tokenizer import tokenizer_path
from playtally.sources.tables import table_path

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (None, "no id"),
    (904, "twice"),
    (904, "twice"),
    (904, "other"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row rank node copies size score passages found hub bucket block shard pieces length ids host templates"
    " winners n_words n_links n_tokens prefix_tokens repeated_spans epoch slot copy toxic fold query a.b"
    " core team leads salt hot_id count"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of ``num_words`` random words."""
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` after ``num_edits`` random word replacements."""
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with up to three partitions from ``(doc_id, text[, source])`` tuples."""
    padded_rows = [(*row, None)[:3] for row in rows]
    columns = {
        "doc_id": pa.array([row[0] for row in padded_rows], pa.int64()),
        "text": pa.array([row[1] for row in padded_rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array([row[2] for row in padded_rows], pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def to_sorted_tuples(rows) -> list:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_tokenizer_path() -> str:
    """Return the path to the tokenizer used by the jobs."""
    return str(tokenizer_path(TOKENIZER_FILE))


def query_duckdb_rows(query_name: str, data_dir: str) -> list:
    """Run the named SQL file in DuckDB and return the rows as sorted tuples."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        return to_sorted_tuples(conn.sql(load_sql_query(query_name)).fetchall())
