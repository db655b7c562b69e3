"""Synthetic text and edge-case rows that every operator must handle."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit, spark_partition_id

from tallyloom.session import create_constant_table
from tests.helpers import override_spark_conf

SYLLABLES = {
    "en": "th he in er an st wh ing ed ly sh ea".split(),
    "de": "sch ung ei ch ver keit pf tz ü ö ge lich".split(),
    "fi": "aa kk ä ssa lla ii nen ko y tt uu mä".split(),
    "ru": "ст но то на ен ов ни ра во ко ы ё".split(),
    "uk": "ння ть ві ї є ці що ли ва ро ґ ння".split(),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row rows piece words keys hash text_key fingerprint kept count votes quality prediction score spans "
    "ids start length offset sequence_id chunk document key point shard slot place first_rank _order _salt "
    "host path rule verdict payload record_id vector block keywords detections labels docs unwanted a.b"
).split()


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of synthetic words, up to three sentences per line."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Two WORDS"),
    (
        6,
        "É İ K ß 漢字\u3000かな 😀 a\xa0b \x00 \x1f\x85 it's  <|endoftext|> <s>\n\n x. y, ..",
    ),
    (7, "12 345 ... !!!"),
    (8, generate_text(1)),
    (8, generate_text(1)),
    (9, generate_text(1)),
    (10, generate_text(2)),
    (10, generate_text(3)),
    (None, generate_text(4)),
    (None, generate_text(5)),
    (None, None),
    (-(2**63), generate_text(6, 30_000)),
    (2**63 - 1, "x" * 40_000),
]


def make_documents_df(spark, rows) -> DataFrame:
    return create_constant_table(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a map column, which Spark can neither hash nor sort, for each name in ``CLASHING_COLUMNS``."""
    return df.select(
        "*", *(create_map(lit(name), lit(1)).alias(name) for name in CLASHING_COLUMNS)
    )


def collect_rows_with_task_ids(df: DataFrame, columns: str) -> list[tuple]:
    """Collect each row's partition id and the given columns, with AQE partition coalescing disabled."""
    with override_spark_conf(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return [
            tuple(row)
            for row in df.select(spark_partition_id(), *columns.split()).collect()
        ]


def write_corpus(folder: Path, **tables: DataFrame) -> str:
    """Write each DataFrame to a Parquet file named after its keyword, and return the directory."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)
