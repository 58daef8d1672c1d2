"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row range place content size count weight node group order key label score kept component "
    "signature sketch block pool piece text_sha256 n_tokens language bucket hash "
    "digest start spans cells pair links memo groups vector cluster distance lot"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ne ri lo mus ken di pa so ve"
) -> str:
    """Generate a text of random words, each with one to four syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering NULL, empty, blank, non-ASCII and very long texts, NULL ids, ties and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (903, "One"),
        (904, "ONE"),
        (905, "Ünï cödé 😀 ΟΔΟΣ İ 中文   \x1c \x00 end"),
        (906, generate_text(1, 30_000)),
        (907, "x" * 100_000),
        (908, "the same row twice"),
        (908, "the same row twice"),
        (None, "a row that has no id"),
        (None, None),
        (-5, "a negative id"),
    ]


def table(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """``doc_id`` and ``text`` in several partitions, with extra columns under clashing names."""
    docs = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )
    return docs.repartition(partitions).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 encoded words."""
    return (text or "").encode().split()
