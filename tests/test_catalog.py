"""Test browsing, matching and editing on a small catalog."""

from tallyloom.plans import catalog
from tallyloom.plans.catalog.browse import Facets, Search
from tests.helpers import books, make_records, rows, read_stored_rows, write_tables

REQUEST_COLUMNS = "request_id request_kind book_id title author description cover_url"


def test_validation_job_quarantines_invalid_requests(spark, source, output):
    requests = make_records(
        REQUEST_COLUMNS,
        (1, "add", None, " " + "😀" * 80, "A", None, " "),
        (2, "add", None, "x" * 81, None, None, None),
        (3, "add", None, "T", "\t", None, None),
        (4, "replace", "a", "T", "A", "", "/c"),
        (5, "replace", "a", "T", "A", "D", "HTTP://c"),
        (6, "add", None, "T", "A", "D", "/a\N{IDEOGRAPHIC SPACE}b"),
        (7, "patch", "a", "T", None, None, None),
    )
    write_tables(source, book_requests=requests * 2)
    catalog.run_book_request_validation(spark, source, output)
    assert read_stored_rows(
        spark, output, "valid_book_requests", "request_id title cover_url"
    ) == [(1, "😀" * 80, "")]
    error_codes = [
        code
        for _, code in read_stored_rows(
            spark, output, "book_request_quarantine", "request_id error_code"
        )
    ]
    invalid_fields = ("TITLE", "AUTHOR", "DESCRIPTION", "COVER_URL", "COVER_URL")
    assert error_codes == [f"INVALID_BOOK_{field}" for field in invalid_fields]


def test_edit_merge_is_ordered_and_idempotent(spark, source, output):
    requests = make_records(
        REQUEST_COLUMNS,
        (3, "patch", "a", " Third ", "", None, "not an address"),
        (1, "patch", "a", "First", "First", None, None),
        (2, "replace", "a", "Second", "Second", "Second", "/2"),
        (4, "replace", "a", "Fourth", "", "Fourth", "/4"),
        (5, "patch", "A", "Fifth", None, None, None),
    )
    tagged_books = [book | {"tags": ["kept"]} for book in books("a", "b")]
    write_tables(source, books=tagged_books, book_requests=requests * 2)
    merged_df = catalog.book_edit_merge(spark, source)
    edit_counts = rows(merged_df, "book_id edits_applied edits_refused last_request_id")
    assert edit_counts == [("a", 3, 1, 3), ("b", 0, 0, None)]
    for input_dirs in (source, [output, source]):
        catalog.run_book_edit_merge(spark, input_dirs, output)
        assert read_stored_rows(
            spark, output, "books", "pos title author cover_url tags"
        ) == [
            (1, "Third", "Second", "not an address", ["kept"]),
            (2, "B", None, None, ["kept"]),
        ]
    rejected_edits = read_stored_rows(
        spark, output, "refused_edits", "request_id reason"
    )
    assert rejected_edits == [(4, "INVALID_BOOK_AUTHOR"), (5, "BOOK_NOT_FOUND")]


def test_exact_alias_and_fuzzy_title_lookups(spark, source):
    book_records = make_records(
        "book_id pos title author aliases",
        ("alias", 1, "Other", "Ann Lee", [None, " CLEAN CODE", "tidy"]),
        ("same", 2, "Clean Code", "Ann Lee", None),
        ("later", 3, "clean code ", "Bo", None),
        ("sequel", 4, "ＣＬＥＡＮ－CODE 2", "Bo, Ann Lee", None),
        ("part", 5, "C", None, None),
        ("symbols", 6, "?!", "Ann Lee", None),
    )
    request_rows = [(1, "Clean Code", "ann lee"), (2, "CLEAN CODE", ""), (3, "?", None)]
    requests = make_records(
        "request_id title author", *request_rows, request_kind="add"
    )
    write_tables(source, books=book_records, book_requests=requests)
    assert rows(
        catalog.local_catalog_lookup(spark, source), "request_id confidence book_id"
    ) == [
        (1, "high", "same"),
        (2, "medium", "later"),
        (3, "none", None),
    ]
    assert rows(
        catalog.title_alias_lookup(spark, source), "request_id matched_by book_id"
    ) == [
        (1, "title", "same"),
        (2, "alias", "alias"),
        (3, None, None),
    ]
    links_df = catalog.fuzzy_title_links(spark, source).filter("request_id != 2")
    assert rows(links_df, "book_id title_match confidence") == [
        ("later", "exact", "medium"),
        ("part", "partial", "low"),
        ("same", "exact", "high"),
        ("sequel", "partial", "medium"),
    ]


def test_fuzzy_links_match_any_title_length_and_skip_blank_titles(
    either_session, source
):
    titles = ["I", "It", "Iris", "Invisible Man", "中", "?", "", None]
    book_records = make_records(
        "book_id pos title", *((f"b{n}", n, title) for n, title in enumerate(titles))
    )
    request_rows = [
        (1, "Iris: it"),
        (1, "Iris: it"),
        (2, "An invisible man, 中"),
        (3, "s"),
        (4, "!"),
        (5, None),
    ]
    requests = make_records("request_id title", *request_rows, request_kind="add")
    write_tables(source, books=book_records, book_requests=requests)
    expected_links = {1: ["b0", "b1", "b2"], 2: ["b0", "b3", "b4"], 3: ["b2", "b3"]}
    assert rows(
        catalog.fuzzy_title_links(either_session, source), "request_id book_id"
    ) == [
        (request_id, book_id)
        for request_id, book_ids in expected_links.items()
        for book_id in book_ids
    ]


def test_duplicate_clusters_follow_aliases_within_same_author(spark, source):
    alias_chain = [
        (f"link{n}", 500 - n, f"Name {n}", "Ann Lee", [f"NAME-{n + 1}"])
        for n in range(200)
    ]
    singletons = [
        ("rival", 1, "Name 3", "Bo", None),
        ("anonymous1", 2, "Same", "?", None),
        ("anonymous2", 3, "Same", "?", None),
    ]
    write_tables(
        source,
        books=make_records(
            "book_id pos title author aliases", *alias_chain, *singletons
        ),
    )
    assert set(
        rows(catalog.duplicate_book_clusters(spark, source), "keeper_id cluster_size")
    ) == {
        ("link199", 200),
        *((book_id, 1) for book_id, *_ in singletons),
    }


def test_custom_facet_filters_and_keyword_searches(spark, source):
    book_records = make_records(
        "book_id pos title item_type modules tags",
        ("a", 9, "100% Sure", "book", ["x", "x"], [None, "tag"]),
        ("b", 2, "1000 Ways", None, None, None),
    )
    write_tables(source, books=book_records)
    filtered_df = catalog.library_facet_filter(
        spark, source, [Facets(), Facets(module="x"), Facets("Book")]
    )
    assert rows(filtered_df, "filter_no place book_id") == [
        (1, 1, "b"),
        (1, 2, "a"),
        (2, 1, "a"),
    ]
    searches = [Search(phrase) for phrase in ("100%", " BOOK  tag", "book tag", "")]
    matches_df = catalog.library_keyword_search(spark, source, searches)
    assert rows(matches_df, "query_no book_id") == [
        (1, "a"),
        (2, "a"),
        (4, "a"),
        (4, "b"),
    ]
