"""Small synthetic test corpora, including deliberately malformed and edge-case texts."""

import os
import random
import re
from collections import Counter
from functools import cache

import duckdb
from pyspark.sql import functions as F

from tests.rows import make_df
from tillbridge.llm.texts import CHUNK_BYTES

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "  padded   twice  \n\n\nline\r\nline\r\nline\n",
    "no\xa0break em line \x85 next\x1f\x00nul",
    "ÉCOLE Straße İstanbul ΟΔΟΣ é ́ ﬁ ½ 中文，标点。 🙂🙂 a×b. c÷ d",
    "It's <s> and </s>, <unk> <|endoftext|>x <|ENDOFTEXT|> ▁a▁ ▁ b;\r x.\r\n 12.5% 'll",
    "x" * 5000,
    " " * 70 + "spaces" + " " * 33,
    "again " * 300,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "key row size score kept verdict cut chains group component offset draw features arrival a.b".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_words(
    seed,
    count,
    syllables="ba ne ti lo ru sa me ki do fu".split(),
    common="the of and to in".split(),
):
    """Generate words from a synthetic vocabulary with a few common words and many rare ones."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(common)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def make_documents_df(spark, rows):
    """Build a documents DataFrame from row tuples or plain texts, which get their zero-based index as ``doc_id``."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ],
    )


def make_edge_case_rows():
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words("long", 30_000))]
    duplicate_row = (100, " ".join(generate_words("repeated", 60)))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (100, "the same id"),
        (None, "no id at all"),
        (-(2**63), "lowest"),
    ]


@cache
def longer_than_a_chunk():
    return " ".join(generate_words("endless", CHUNK_BYTES // 5))


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in _CONFLICTING_COLUMNS))


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that ``result_df`` matches the DuckDB query result on the query's columns, ignoring row order."""
    with duckdb.connect() as conn:
        for table_name in re.findall("(?<=FROM )(?:documents|pages|benchmark)", sql):
            path = f"{data_dir}/{table_name}.parquet"
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.execute(
                f"CREATE OR REPLACE VIEW {table_name} AS FROM '{file_pattern}'"
            )
        cursor = conn.execute(sql)
        columns = [column[0] for column in cursor.description]
        assert Counter(map(tuple, result_df.select(columns).collect())) == Counter(
            cursor.fetchall()
        )
