"""Export each learner's state as a Markdown digest.

Each state is exploded into text blocks. A block holds an optional module slug between a prefix and a suffix.
The slugs are joined to the module titles, then the blocks are concatenated in order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    call_function,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    map_entries,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from tallyloom.functions import ColumnOrName
from tallyloom.functions.json_values import as_integer, as_number, as_string
from tallyloom.functions.text import (
    empty_to_null,
    null_to_empty,
    strip,
    normalize_whitespace,
)
from tallyloom.functions.times import date_of, parse_iso_timestamp
from tallyloom.operators.activity import concat_text_blocks
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.skew import broadcast_if_small
from tallyloom.plans.learners.course import COURSE_MODULE_COUNT, read_module_titles
from tallyloom.plans.learners.states import read_states, filter_valid_states
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import Folders

UNKNOWN = "unknown"
HEADER_TEMPLATE = f"""# My learning digest

Saved on %s.

## Progress

%d of {COURSE_MODULE_COUNT} modules completed."""
REFLECTION_TEMPLATE = """ · %s

**Question:** %s

> %s"""
DECISION_TEMPLATE = """
### %s

- Written: %s
- Review on: %s
- **Prediction%s:** %s
- **Reasoning:** %s%s"""


def _make_block(
    prefix: Column, slug: Column | None = None, suffix: Column | str = ""
) -> Column:
    slug = lit(slug).cast("string")
    return struct(
        prefix.alias("before"), slug.alias("slug"), lit(suffix).alias("after")
    )


def _to_single_line(text: Column) -> Column:
    """Collapse text to a single line so that user input cannot inject a Markdown section."""
    return normalize_whitespace(null_to_empty(text))


def _wrap_if_present(prefix: str, text: Column, suffix: str = "") -> Column:
    return null_to_empty(concat(lit(prefix), text, lit(suffix)))


def _format_date(timestamp: ColumnOrName) -> Column:
    return coalesce(
        date_of(parse_iso_timestamp(timestamp)).cast("string"), lit(UNKNOWN)
    )


def _format_reflection(entry: Column) -> Column:
    quoted_answer = regexp_replace(
        strip(null_to_empty(entry["answer"])), r"\r\n?|\n", "\n> "
    )
    body = format_string(
        REFLECTION_TEMPLATE,
        _format_date(entry["createdAt"]),
        _to_single_line(entry["question"]),
        quoted_answer,
    )
    return _make_block(lit("\n### "), coalesce(entry["moduleSlug"], lit(UNKNOWN)), body)


def _format_decision(entry: Column) -> Column:
    probability = call_function(
        "format_number", as_number(entry["predictedProbability"]), lit("0.##")
    )
    text = format_string(
        DECISION_TEMPLATE,
        _to_single_line(entry["decision"]),
        _format_date(entry["createdAt"]),
        _format_date(as_string(entry["reviewAt"])),
        _wrap_if_present(" (", probability, "%)"),
        _to_single_line(entry["predictedOutcome"]),
        _to_single_line(entry["reasoning"]),
        _wrap_if_present(
            "\n- **Unknowns:** ", empty_to_null(_to_single_line(entry["unknowns"]))
        ),
    )
    return _make_block(text)


def _format_score(pair: Column) -> Column:
    score = coalesce(as_integer(pair["value"]).cast("string"), lit(UNKNOWN))
    return _make_block(format_string("- %s: %s", _to_single_line(pair["key"]), score))


def _build_section(heading: Column, blocks_col: str) -> Column:
    return when(
        size(blocks_col) > 0, concat(array(_make_block(heading)), blocks_col)
    ).otherwise(array())


def _build_digest_blocks(states: DataFrame) -> DataFrame:
    """Explode each state into one row per text block, with its position in ``place``."""
    completed_modules = array_distinct(array_compact("document.completedModules"))
    sections = {
        "modules": transform(
            completed_modules, lambda slug: _make_block(lit("- ✓ "), slug)
        ),
        "reflections": transform(
            array_compact("document.reflections"), _format_reflection
        ),
        "decisions": transform(
            array_compact("document.decisionJournal"), _format_decision
        ),
        "scores": transform(map_entries("document.biasResults.scores"), _format_score),
    }
    quiz_date = _format_date("document.biasResults.takenAt")
    blocks = concat(
        array(
            _make_block(
                format_string(
                    HEADER_TEMPLATE, date_of("saved_at").cast("string"), size("modules")
                )
            )
        ),
        "modules",
        _build_section(
            format_string("\n## Reflections (%d)", size("reflections")), "reflections"
        ),
        _build_section(
            format_string("\n## Decisions (%d)", size("decisions")), "decisions"
        ),
        _build_section(
            format_string("\n## Bias scores\n\nTaken on %s.", quiz_date), "scores"
        ),
    )
    return (
        states.withColumns(sections)
        .withColumn("modules", coalesce("modules", array()))
        .select("file_id", "site_id", posexplode(blocks).alias("place", "block"))
        .select("file_id", "site_id", "place", "block.*")
    )


def compose_digests(states: DataFrame, module_titles: DataFrame) -> DataFrame:
    """Build the ``digest`` for each valid state. Modules without a title fall back to their slug."""
    blocks_with_titles = lookup_join(
        _build_digest_blocks(filter_valid_states(states)),
        broadcast_if_small(module_titles),
        ["slug"],
    )
    text = concat_ws(
        "", "before", normalize_whitespace(coalesce("title", "slug")), "after"
    )
    return concat_text_blocks(
        blocks_with_titles.withColumn("text", text),
        ["file_id", "site_id"],
        "place",
        "text",
    )


def learner_digest_export(spark: SparkSession, source: Folders) -> DataFrame:
    """Return a Markdown digest per valid state: progress, then any reflections, decisions and bias scores."""
    return compose_digests(
        read_states(spark, source), read_module_titles(spark, source)
    )


def run_learner_digest_export(
    spark: SparkSession, source: Folders, output: str, as_files: bool = False
) -> None:
    """Overwrite ``learner_digests`` as a table or, if ``as_files`` is set, as text files partitioned by state."""
    digests = learner_digest_export(spark, source)
    table = StoredTable(spark, output, "learner_digests")
    if as_files:
        table.replace(digests, partition_by=["site_id", "file_id"], file_format="text")
    else:
        table.replace(digests)
