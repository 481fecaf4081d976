"""Small test corpora and reference implementations. All texts are synthetic."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "Two  words ",
    "It's 12.50, isn't it?! We'LL see...",
    "ΟΔΟΣ ΟΔΟΣ. İstanbul ẞ Ǆ ſ K",
    "e\u0301 \u0301a\u00a0b\u2003c\u0085d\x1ce\x00f\u200bg",
    "日本語のテキスト。한국어 😀 🏳️‍🌈 \U000e0041",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><s></s><unk> <0x41>",
    "▁marked▁ ▁▁ text▁",
    "ﬁ ① Ｆｕｌｌ ｶﾞ ㍿ ¨",
    "x" * 3000,
    " " * 70 + "indented\n\n\tcode();",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row _row _salt _computed _lines _dropped _kept _is_clean _is_wanted _slice id version"
CONFLICTING_COLUMNS += " key part node root offset size chunk position fingerprint content vector scope a.b"
CONFLICTING_COLUMNS += " _place _tied number all"


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def table(
    spark: SparkSession, rows: Sequence[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given column names and Arrow types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns whose names conflict with the operators' internal ones, all set to "mine"."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in [*CONFLICTING_COLUMNS.split(), *extra_cols]
        ),
    )


def preserves_conflicting_columns(rows: list) -> bool:
    """Return whether collected rows still have the values set by `with_conflicting_columns`."""
    return all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS.split()
    )


def generate_text(
    seed: int, num_sentences: int, syllables: str = "ba ko mi tu ren sol fa di"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()

    def generate_word() -> str:
        return "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))

    sentences = (
        " ".join(generate_word() for _ in range(rng.randint(4, 12)))
        for _ in range(num_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest node in its connected component, checking all pairs."""
    labels = list(range(num_nodes))
    for left, right in combinations(range(num_nodes), 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return labels


def run_sql(sql: str, corpus_dir: str, table_name: str = "documents") -> pa.Table:
    """Run a DuckDB query against one table of a corpus."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return pa.table(connection.sql(sql))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
