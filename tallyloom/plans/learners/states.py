"""Parse and import the JSON state documents that learners export from their browsers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    explode,
    isnull,
    length,
    lit,
    map_values,
    to_json,
    try_add,
    when,
    zeroifnull,
)

from tallyloom.functions import all_of
from tallyloom.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    is_missing_or_null,
)
from tallyloom.functions.text import strip
from tallyloom.functions.times import (
    days_interval,
    parse_iso_timestamp,
    whole_days_between,
)
from tallyloom.operators.columns import with_pushdown_barrier, explode_with_position
from tallyloom.operators.joins import anti_join
from tallyloom.operators.ordering import latest_n_per_key
from tallyloom.session import materialize
from tallyloom.sources.json_documents import parse_versioned_json
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import Folders, read_saved_files

STATE_VERSION = 1
# Schema of each top-level field in an exported state.
STATE_FIELD_SCHEMAS = {
    "completedModules": "array<string>",
    "reflections": """array<struct<
        id: string, moduleSlug: string, question: string, answer: string, createdAt: string>>""",
    "biasResults": "struct<scores: map<string, variant>, takenAt: string>",
    "toolHistory": "array<struct<toolSlug: string, params: variant, summary: string, savedAt: string>>",
    "decisionJournal": """array<struct<
        id: string, decision: string, predictedOutcome: string, predictedProbability: variant,
        reasoning: string, unknowns: string, createdAt: string, reviewAt: variant>>""",
    "lastVisitedAt": "string",
}
# Maps each output count column to the array field whose length it holds.
COUNTED_ARRAYS = {
    "modules_done": "completedModules",
    "reflections": "reflections",
    "tool_entries": "toolHistory",
    "decisions": "decisionJournal",
}

# A journal entry is valid if all these fields meet the minimum length. The default review delay runs from creation.
JOURNAL_TEXT_FIELDS = ("decision", "predictedOutcome", "reasoning")
MIN_JOURNAL_LENGTH = 6
DEFAULT_REVIEW_DAYS = 90


def read_states(spark: SparkSession, source: Folders) -> DataFrame:
    """Read exported states, adding the parsed ``document`` and, for invalid states, a ``problem``.

    Files are read from the ``learner_state`` folder, falling back to the saved files of that kind.
    """
    return parse_versioned_json(
        read_saved_files(spark, source, "learner_state"),
        STATE_FIELD_SCHEMAS,
        STATE_VERSION,
    )


def filter_valid_states(states: DataFrame) -> DataFrame:
    """Return the states that are well-formed and match ``STATE_VERSION``."""
    return states.filter(isnull("problem"))


def _explode_entries(states: DataFrame, array_field: str) -> DataFrame:
    return explode_with_position(states, f"document.{array_field}", "entry_no", "entry")


def summarise_states(states: DataFrame) -> DataFrame:
    """Return each state's ``status``, with summary metrics for imported states."""
    metrics = {
        name: zeroifnull(array_size(f"document.{array_field}"))
        for name, array_field in COUNTED_ARRAYS.items()
    }
    metrics["bias_hits"] = aggregate(
        map_values("document.biasResults.scores"),
        lit(0).cast("bigint"),
        lambda total, score: try_add(total, zeroifnull(as_integer(score))),
    )
    metrics["last_visited_at"] = col("document.lastVisitedAt")
    return states.select(
        "file_id",
        "site_id",
        "save_no",
        coalesce("problem", lit("imported")).alias("status"),
        *(
            when(isnull("problem"), metric).alias(name)
            for name, metric in metrics.items()
        ),
    )


def flatten_states(states: DataFrame) -> dict[str, DataFrame]:
    """Flatten the nested records of valid states into five tables. Fields of the wrong type become null."""

    def flatten_array(array_field: str, **columns: Column) -> DataFrame:
        return (
            _explode_entries(states, array_field)
            .withColumns(columns)
            .select("site_id", "file_id", "entry_no", *columns)
        )

    entry = col("entry")
    scores = states.select(
        "site_id",
        "file_id",
        parse_iso_timestamp("document.biasResults.takenAt").alias("taken_at"),
        explode("document.biasResults.scores").alias("bias", "hits"),
    )
    return {
        "learner_completions": flatten_array("completedModules", module_slug=entry),
        "learner_reflections": flatten_array(
            "reflections",
            reflection_id=entry["id"],
            module_slug=entry["moduleSlug"],
            question=entry["question"],
            answer=entry["answer"],
            created_at=parse_iso_timestamp(entry["createdAt"]),
        ),
        "learner_scores": scores.withColumn("hits", as_integer("hits")),
        "learner_tool_history": flatten_array(
            "toolHistory",
            tool_slug=entry["toolSlug"],
            params=to_json(entry["params"]),
            summary=entry["summary"],
            used_at=parse_iso_timestamp(entry["savedAt"]),
        ),
        "learner_decisions": flatten_array(
            "decisionJournal",
            decision_id=entry["id"],
            decision=entry["decision"],
            predicted_outcome=entry["predictedOutcome"],
            predicted_probability=as_number(entry["predictedProbability"]),
            reasoning=entry["reasoning"],
            unknowns=entry["unknowns"],
            created_at=parse_iso_timestamp(entry["createdAt"]),
            review_at=parse_iso_timestamp(as_string(entry["reviewAt"])),
        ),
    }


def learner_state_import(spark: SparkSession, source: Folders) -> DataFrame:
    """Classify each exported state as ``imported`` (with summary metrics), ``malformed`` or ``wrong_version``."""
    return summarise_states(read_states(spark, source)).drop("save_no")


def _quarantine_states(table: StoredTable, states: DataFrame) -> None:
    rejected = states.select(
        "site_id", "file_id", "save_no", "problem", "payload"
    ).dropna(subset="problem")
    newly_rejected = anti_join(
        rejected, table.read_or_empty(rejected.schema), ["site_id", "file_id"]
    )
    if not (table.exists() and newly_rejected.isEmpty()):
        table.append(newly_rejected)


def _filter_newer_than_stored(index_table: StoredTable, states: DataFrame) -> DataFrame:
    """Return each site's latest valid export if the site has no stored state or the export is newer."""
    stored_states = index_table.read_or_empty("site_id bigint, save_no bigint")
    return (
        latest_n_per_key(
            filter_valid_states(states).drop("payload"),
            ["site_id"],
            ["save_no", "file_id"],
        )
        .join(
            stored_states.select("site_id", col("save_no").alias("stored_no")),
            "site_id",
            "left",
        )
        .filter(isnull("stored_no") | (col("save_no") > col("stored_no")))
    )


def run_learner_state_import(spark: SparkSession, source: Folders, output: str) -> None:
    """Upsert each site's latest valid export and append rejected exports to ``state_quarantine``.

    The state is stored in the five tables from ``flatten_states``. ``learner_states`` records the source file
    of each site's state and is written last, so an interrupted import is reprocessed on the next run and
    rerunning a completed import is idempotent.
    """
    states = materialize(read_states(spark, source))
    _quarantine_states(StoredTable(spark, output, "state_quarantine"), states)

    index_table = StoredTable(spark, output, "learner_states")
    newer_states = materialize(_filter_newer_than_stored(index_table, states))
    if index_table.exists() and newer_states.isEmpty():
        return
    for name, updates in {
        **flatten_states(newer_states),
        "learner_states": summarise_states(newer_states),
    }.items():
        table = StoredTable(spark, output, name)
        table.replace(
            anti_join(
                table.read_or_empty(updates.schema), newer_states, ["site_id"]
            ).unionByName(updates)
        )


def find_due_reviews(states: DataFrame, now: Column) -> DataFrame:
    """Return journal entries of valid states with ``review_at`` at or before ``now``, adding ``days_overdue``."""
    meets_min_length = all_of(
        length(strip(f"entry.{name}")) >= MIN_JOURNAL_LENGTH
        for name in JOURNAL_TEXT_FIELDS
    )
    default_review_at = parse_iso_timestamp("entry.createdAt") + days_interval(
        DEFAULT_REVIEW_DAYS
    )
    explicit_review_at = parse_iso_timestamp(as_string("entry.reviewAt"))
    review_at = when(is_missing_or_null("entry.reviewAt"), default_review_at).otherwise(
        explicit_review_at
    )
    entries = with_pushdown_barrier(
        _explode_entries(states, "decisionJournal").filter(meets_min_length),
        "review_at",
        review_at,
    )
    return entries.filter(col("review_at") <= now).select(
        "file_id",
        "entry_no",
        strip("entry.decision").alias("decision"),
        "review_at",
        whole_days_between("review_at", now).alias("days_overdue"),
    )


def decision_reviews_due(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the journal decisions due for review as of each state's ``saved_at``, with days overdue."""
    return find_due_reviews(
        filter_valid_states(read_states(spark, source)), now=col("saved_at")
    )
