"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n\v\f",
    "a",
    "...!?",
    "\x00nul\x00 bytes",
    "<s> </s> <unk> <0x41> <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "İstanbul ΟΔΟΣ Straße é ́ ﬁn no break\x1cgroup",
    "日本語のテキスト 🙂🙂 \U0010ffff",
    "it's they'RE 12345 3.14",
    " " * 70 + "indented" + " " * 33,
    "a" * 700,
    "ab" * 400,
]
# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "data",
    "size",
    "count",
    "found",
    "spans",
    "node",
    "score",
    "range",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate words from random syllables. Texts with different seeds share no long substring."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo ße él the ing on".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_rows(*texts: str) -> list[tuple[int | None, str | None]]:
    """Return rows for ``texts`` and the edge cases, plus a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text(901, 30)),
        (None, generate_text(902, 30)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], columns: tuple = ("doc_id", "text")
) -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, with extra columns to expose name collisions."""
    ids, texts = list(zip(*rows)) or ((), ())
    df = spark.createDataFrame(
        pa.table([pa.array(ids, pa.int64()), pa.array(texts, pa.string())], columns)
    )
    return df.repartition(3).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def read_sample_rows(source_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{source_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_min_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each node's connected component. ``edges`` are index pairs into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            for node in (merged := components[left] | components[right]):
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
