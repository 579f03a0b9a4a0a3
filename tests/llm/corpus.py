"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

SYLLABLES = "ka lo mi nu pe ra si to vu ze ban dor fel gim hus".split()
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row text_hash second_hash words spans start end position rank size weight block slot shard "
    "curve model score kept copies first_id node lines n_words amount draw _slice a.b `odd` ROW2"
).split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate random text from a fixed vocabulary with a Zipf-like word distribution."""
    rng = random.Random(str(seed))

    def sample_word() -> str:
        rank = int(3000 ** rng.random())
        return "".join(
            SYLLABLES[rank // 15**place % 15] for place in range(len(str(rank)))
        )

    return " ".join(sample_word() for _ in range(n_words))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents that cover edge cases.

    Includes nulls, empty and very long texts, duplicate texts, rows and IDs, and special characters.
    """
    first = generate_text("first", 120)
    second = generate_text("second", 90)
    lines = "\n".join(generate_text(("line", line_no), 12) for line_no in range(6))
    return [
        (1, first),
        (2, None),
        (3, ""),
        (4, " \t\n\r "),
        (5, first),
        (6, second),
        (6, second),
        (7, lines),
        (7, f"{generate_text('reused', 40)}\n{lines}"),
        (None, replace_words(first, 60)),
        (None, generate_text("nameless", 50)),
        (None, None),
        (-9, f"{second} É ß İ 😀 x y \x00 a\vb\fc {generate_text('tail', 30)}"),
        (2**62, f"{generate_text('long', 30_000)}\n{lines}\n{first}"),
        (10, "z" * 5000),
        (11, "z" * 300 + " " + "ab" * 200),
        (12, "word"),
    ]


def frame(spark: SparkSession, rows: Sequence[tuple], extra_ddl: str = "") -> DataFrame:
    """Create a documents DataFrame with ``extra_ddl`` columns and others to test name conflicts."""
    docs = spark.createDataFrame(
        rows, f"doc_id bigint, text string{extra_ddl and ', '}{extra_ddl}"
    )
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).coalesce(3)


def read_table_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    return _to_tuples(pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)))


def run_corpus_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``folder``."""
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "labels"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return pa.table(conn.sql(sql))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset, converting lists and structs to tuples."""

    def to_hashable(value):
        if isinstance(value, (list, tuple, dict)):
            return tuple(
                map(to_hashable, value.values() if isinstance(value, dict) else value)
            )
        return value

    if isinstance(rows, DataFrame):
        rows = _to_tuples((rows.select(*columns) if columns else rows).toArrow())
    return Counter(map(to_hashable, rows))


def find_consecutive_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Return the maximal half-open ranges of consecutive positions."""
    position_set = set(positions)
    starts = sorted(pos for pos in position_set if pos - 1 not in position_set)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in position_set if pos + 1 not in position_set),
        )
    )
