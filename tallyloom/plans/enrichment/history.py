"""Build the catalog's version history (SCD Type 2) from its log of additions, edits and deletions.

IDs are assigned to additions first, since they depend only on other additions and deletions. Each book's
requests can then be applied independently: the state before a request is the last value set for each field.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyloom.functions import all_of
from tallyloom.functions.categories import first_failed_rule
from tallyloom.functions.text import empty_to_null
from tallyloom.operators.intervals import NEVER
from tallyloom.operators.joins import semi_join, anti_join
from tallyloom.operators.ordering import latest_n_per_key, running_max, running_total
from tallyloom.operators.serials import assign_sequential_ids
from tallyloom.plans.catalog.requests import FIELDS, field_rules, strip_fields
from tallyloom.plans.enrichment.onboarding import ID_PREFIX, enrich_new_books
from tallyloom.plans.enrichment.responses import read_successful_responses
from tallyloom.session import save_step
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import Folders, read_table

REQUEST_KINDS = ("add", "replace", "patch", "delete")
CONTENT_COLUMNS = ("pos", *FIELDS)
CHANGE_COLUMNS = (
    "request_id",
    "book_id",
    "version_no",
    "change_kind",
    *CONTENT_COLUMNS,
    "reason",
)


def build_initial_versions(books: DataFrame) -> DataFrame:
    """Convert existing books to ``initial`` change records at version 1."""
    initial_values = {
        "request_id": lit(None).cast("bigint"),
        "version_no": lit(1),
        "change_kind": lit("initial"),
        "reason": lit(None).cast("string"),
    }
    return books.withColumns(initial_values).select(*CHANGE_COLUMNS)


def _validate_requests(requests: DataFrame) -> DataFrame:
    kind = col("request_kind")
    failed_rule = when(kind.isin("add", "replace"), first_failed_rule(field_rules()))
    reason = when(kind.isin(*REQUEST_KINDS), failed_rule).otherwise("UNKNOWN_KIND")
    validated = strip_fields(requests.distinct()).withColumns(
        {"reason": reason, "change_kind": kind}
    )
    return validated.drop("request_kind", "requested_at").withColumns(
        {name: empty_to_null(name) for name in FIELDS}
    )


def _apply_in_order(latest_versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply valid requests in order on top of each book's latest version and return the change records."""
    kind = col("change_kind")
    is_baseline = col("at") == -NEVER
    is_edit = kind.isin("replace", "patch") & ~is_baseline
    is_deletion = kind == "delete"
    assignments = {
        name: (~is_edit | isnotnull(name), when(~is_deletion, col(name)))
        for name in CONTENT_COLUMNS
    }
    assignments |= {
        "listed": (~is_edit, ~is_deletion),
        "versions": (is_baseline, col("version_no")),
    }
    sequenced_values = {
        f"old_{name}": when(condition, struct("at", value.alias("value")))
        for name, (condition, value) in assignments.items()
    }
    events = latest_versions.withColumn("at", lit(-NEVER)).unionByName(
        requests.withColumn("at", col("request_id")), allowMissingColumns=True
    )
    with_previous = running_max(
        save_step(events).withColumns(sequenced_values),
        list(sequenced_values),
        "at",
        ["book_id"],
        before=True,
    )

    previous = {name: col(f"old_{name}.value") for name in assignments}
    content = {
        name: when(*assignments[name]).otherwise(previous[name])
        for name in CONTENT_COLUMNS
    }
    is_noop = is_edit & all_of(
        equal_null(content[name], previous[name]) for name in FIELDS
    )
    reason = first_failed_rule({"BOOK_NOT_FOUND": (kind == "add") | previous["listed"]})
    status_columns = {
        "reason": reason,
        "is_version": isnull(reason) & ~is_noop,
        "versions": previous["versions"],
    }
    applied = save_step(
        with_previous.filter(~is_baseline)
        .withColumns(content | status_columns)
        .drop(*sequenced_values)
    )
    with_version_counts = running_total(
        applied, "made", "at", ["book_id"], weight=col("is_version").cast("int")
    )
    version_no = when(col("is_version"), zeroifnull("versions") + col("made")).cast(
        "int"
    )
    return with_version_counts.withColumn("version_no", version_no).select(
        *CHANGE_COLUMNS
    )


def requests_to_changes(
    requests: DataFrame,
    latest_versions: DataFrame,
    known_books: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Convert each distinct request to a change record with its new version, if any, or a rejection ``reason``.

    ``latest_versions`` holds the latest existing version of each book ID. New books are enriched from
    ``known_books`` and ``responses``. The result has the ``CHANGE_COLUMNS``.
    """
    validated = save_step(_validate_requests(requests))
    kind = col("change_kind")
    valid = validated.filter(isnull("reason"))
    additions = valid.filter(kind == "add").drop("book_id")
    deletions = valid.filter(kind == "delete")
    ids = assign_sequential_ids(
        latest_versions.filter(kind != "delete"),
        additions,
        deletions,
        "request_id",
        "book_id",
        ID_PREFIX,
    )
    enriched = enrich_new_books(
        additions.select("request_id", *FIELDS).fillna(""),
        known_books,
        responses,
        taken=latest_versions,
    )
    added = enriched.select(
        "request_id", *CONTENT_COLUMNS, lit("add").alias("change_kind")
    ).join(ids, "request_id")
    applied = _apply_in_order(
        latest_versions,
        added.unionByName(valid.filter(kind != "add"), allowMissingColumns=True),
    )
    return applied.unionByName(
        validated.filter(isnotnull("reason")), allowMissingColumns=True
    )


def build_version_history(changes: DataFrame) -> DataFrame:
    """Return one row per version, valid from ``from_request_id`` up to but excluding ``to_request_id``."""
    versions = changes.filter(isnotnull("version_no")).withColumnRenamed(
        "request_id", "from_request_id"
    )
    reverse_ordered = versions.withColumns(
        {"age": -col("version_no"), "later": -col("from_request_id")}
    )
    return running_max(
        reverse_ordered, ["later"], "age", ["book_id"], before=True
    ).select(
        "book_id",
        "version_no",
        "change_kind",
        *CONTENT_COLUMNS,
        "from_request_id",
        (-col("later")).alias("to_request_id"),
        (isnull("later") & (col("change_kind") != "delete")).alias("is_current"),
    )


def get_catalog_as_of(history: DataFrame, request_id: int) -> DataFrame:
    """Return the catalog state after all requests up to and including ``request_id``."""
    has_started = isnull("from_request_id") | (col("from_request_id") <= request_id)
    has_not_ended = isnull("to_request_id") | (col("to_request_id") > request_id)
    return history.filter(
        has_started & has_not_ended & (col("change_kind") != "delete")
    ).select("book_id", *FIELDS)


def catalog_version_history(spark: SparkSession, source: Folders) -> DataFrame:
    """Return every version of every book after applying all additions, edits and deletions in arrival order.

    A new book gets the ID after the highest one in the catalog at that point, so deleted IDs can be reused.
    """
    books = read_table(spark, source, "books")
    requests = read_table(spark, source, "book_requests")
    changes = requests_to_changes(
        requests,
        build_initial_versions(books),
        books,
        read_successful_responses(spark, source),
    )
    return build_version_history(
        build_initial_versions(books).unionByName(save_step(changes))
    ).drop("pos")


def run_catalog_version_history(
    spark: SparkSession, source: Folders, output: str
) -> None:
    """Incrementally update ``book_versions`` and ``refused_book_requests``, and write the current ``books``.

    Each request is first recorded in the ``book_changes`` ledger, so it is never applied twice. Versions are
    upserted only for books referenced by new requests. Use ``get_catalog_as_of`` to read an earlier state
    from the version history.
    """
    books = read_table(spark, source, "books")
    ledger = StoredTable(spark, output, "book_changes")
    if not ledger.exists():
        ledger.append(build_initial_versions(books))
    existing_changes = ledger.read()
    new_requests = save_step(
        anti_join(
            read_table(spark, source, "book_requests"), existing_changes, ["request_id"]
        )
    )
    if not new_requests.isEmpty():
        latest_versions = save_step(
            latest_n_per_key(
                existing_changes.filter(isnotnull("version_no")),
                ["book_id"],
                ["version_no"],
            )
        )
        known_books = existing_changes.filter(col("change_kind") == "initial").select(
            "book_id", *CONTENT_COLUMNS
        )
        ledger.append(
            requests_to_changes(
                new_requests,
                latest_versions,
                known_books,
                read_successful_responses(spark, source),
            )
        )

    label = str(ledger.last_write()[0])
    history_table, rejected_table = (
        StoredTable(spark, output, name)
        for name in ("book_versions", "refused_book_requests")
    )
    history_increment, rejected_increment = (
        ledger.read_appends(
            existing_changes.schema, after=int(table.last_write()[1] or 0)
        )
        for table in (history_table, rejected_table)
    )
    rejected = rejected_increment.filter(isnotnull("reason")).select(
        "request_id", "change_kind", "book_id", "reason"
    )
    rejected_table.append(rejected, label=label)
    history_table.upsert(
        build_version_history(semi_join(ledger.read(), history_increment, ["book_id"])),
        CHANGE_COLUMNS[1:3],
        label,
    )
    current = (
        history_table.read()
        .filter("is_current")
        .join(books.drop(*FIELDS), ["book_id", "pos"], "left")
    )
    StoredTable(spark, output, "books").replace_if_changed(
        current.select(*books.columns)
    )
