"""License scanning with ordered signature rules.

Spark prefilters the texts by intersecting their words with the signature keywords. Only texts that contain a
keyword are sent to a Python worker, which runs only the patterns for those keywords. Overlapping detections
are resolved by priority and containment, so "Lesser General Public License" does not also count as the GPL.
No shuffle is required.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    arrow_udf,
    coalesce,
    col,
    lit,
    size,
    sort_array,
    split,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyloom.llm.license_signatures import SIGNATURES, Signature
from tallyloom.llm.tasks.signature_matches import detect_signatures
from tallyloom.llm.words import lower_ascii, tokenize
from tallyloom.operators.columns import with_pushdown_barrier

# Matches runs of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DETECTIONS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, signature: int, label: string, confidence: double, "
    "suppressed: boolean>>"
)


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Detect licenses and return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` per row.

    A detection spans the zero-based word offsets from ``start`` up to ``end`` and records its index in
    ``signatures``. It is ``suppressed`` if it overlaps a higher-confidence detection or is contained in
    another one. If span and confidence are equal, the earlier signature wins. ``labels`` holds the sorted,
    distinct labels of the unsuppressed detections, and ``score`` is their maximum confidence, or 0 if none.

    Null and empty texts have no words. Texts are never truncated. Each input row produces one output row,
    including duplicates and rows with a null id. Extra columns are ignored, and empty input returns no rows.
    """
    rules = [tuple(signature) for signature in signatures]
    arrow_type = to_arrow_type(DataType.fromDDL(DETECTIONS_SCHEMA))

    @arrow_udf(DETECTIONS_SCHEMA)
    def match_signatures(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return detect_signatures(batches, rules, arrow_type)

    keywords = array_distinct(
        split(lit("|".join(rule.keyword for rule in signatures)), r"\|")
    )
    texts = docs.select(
        "doc_id",
        col("text").cast("string"),
        tokenize(lower_ascii("text"), WORD_PATTERN).alias("words"),
    )
    with_word_counts = texts.withColumn("n_words", size("words").cast("bigint"))
    with_keywords = with_pushdown_barrier(
        with_word_counts, "keywords", array_intersect("words", keywords)
    )
    detections = match_signatures(when(size("keywords") > 0, col("text")), "keywords")
    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)
    return with_pushdown_barrier(with_keywords, "detections", detections).select(
        "doc_id",
        "n_words",
        "detections",
        sort_array(array_distinct(unsuppressed.label)).alias("labels"),
        coalesce(array_max(unsuppressed.confidence), lit(0.0)).alias("score"),
    )
