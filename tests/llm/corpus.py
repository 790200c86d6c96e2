"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

SYLLABLES = "ba ce di fo gu ha je ki lo mu né pö ra se ti vo".split()
# Column names that the operators use internally and that may collide with input columns.
CONFLICTING_COLUMNS = [
    "doc",
    "place",
    "node",
    "start",
    "count",
    "first",
    "item",
    "document",
    "_",
    "a.b c",
]

Rows = list[tuple[int | None, str | None]]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    random_words = ("".join(rng.choices(SYLLABLES, k=3)) for _ in range(num_words))
    return " ".join(
        "the" if n % 7 == 3 else word for n, word in enumerate(random_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Return rows with null, empty, blank, short and very long texts.

    Also includes null, duplicate and extreme ids, and exact duplicate rows.
    """
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c \n"),
        (1004, "One"),
        (1005, "one\n"),
        (1006, "ÄÖ \xa0 \u2028x\x1fy\x00z 😀 İ ß"),
        (1007, "\n".join(generate_text(n, 400) for n in range(900, 1000))),
        (1008, "a" * 40_000),
        (None, None),
        (None, generate_text(801, 70)),
        (1009, generate_text(801, 70)),
        (1010, generate_text(802, 70)),
        (1010, generate_text(802, 70)),
        (1011, generate_text(803, 70)),
        (1011, generate_text(804, 70)),
        (-(2**63), generate_text(805, 70)),
        (2**63 - 1, generate_text(805, 70)),
    ]


def deduplicate_and_sort(rows: Rows) -> Rows:
    """Return distinct rows sorted by id, nulls first. No test relies on the order of ties."""
    return sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0))


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a documents DataFrame with a `row_no` index, a map column and `CONFLICTING_COLUMNS`."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {"doc_id": ids, "text": texts, "row_no": range(len(rows))}
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "row_no": pa.int64()}
    )
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS} | {
        "tags": expr("map('k', 1)")
    }
    return (
        spark.createDataFrame(pa.table(columns, schema))
        .repartition(3)
        .withColumns(extra_columns)
    )


def check_and_collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that `CONFLICTING_COLUMNS` are unchanged and return `columns` in input row order."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["row_no"])
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return [tuple(row[name] for name in columns) for row in rows]


def load_sample_rows(
    data_dir: str, table: str = "documents", id_col: str = "doc_id"
) -> Rows:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=[id_col, "text"])
    return list(zip(*arrow_table.to_pydict().values()))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
