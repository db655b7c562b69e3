"""Tests for enrichment from stored HTTP responses. All pages and payloads are synthetic."""

import hashlib
import json

import pytest

from tallyloom.plans import catalog, enrichment
from tallyloom.sources import files
from tallyloom.sources.stored import StoredTable
from tests.helpers import make_records, rows, read_stored_rows, write_tables

PAGE_URL = "https://book.portal.example/subject/7/"
PAGE_HTML = """<span property="v:itemreviewed"> Sea\nTales </span>
<div id="info"><a href="/author/1">Bo</a><A HREF="/author/2"> Ann </A><a href="/author/3">Bo </a></div>
<div class="intro"><p>Teaser</p></div>
<div class="intro"><p>Waves &amp;amp; <b>wind</b></p><p>-- A critic</p><p>tiny</p></div>"""
SEARCH_HIT = {
    "title": "Sea",
    "abstract": " / Ann",
    "cover_url": "http://p/7",
    "url": PAGE_URL,
}
SEARCH_HTML = f"""
<a href="https://www.portal.example/link2/?url=https%3A%2F%2Fbook.portal.example%2Fsubject%2F7%2F&x">
<img src="http://img1.portal.example/view/subject/s/public/s7.jpg">
window.__DATA__ = {json.dumps({"items": [7, SEARCH_HIT]})};
more();"""


def make_responses(*entries: tuple) -> list[dict]:
    """Build HTTP 200 response records with sequential IDs from (kind, query title, URL, payload) tuples."""
    return [
        {
            "response_id": response_id,
            "response_kind": kind,
            "query_title": title,
            "query_author": title and "Ann",
            "url": url,
            "http_status": 200,
            "content_type": "IMAGE/unknown",
            "byte_size": 9,
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for response_id, (kind, title, url, payload) in enumerate(entries, start=1)
    ]


def make_volumes_payload(*volume_infos: dict) -> dict:
    return {"items": [{"volumeInfo": info} for info in volume_infos]}


@pytest.fixture
def library(spark, source) -> str:
    responses = make_responses(
        ("portal_search", "Sea", "s", SEARCH_HTML),
        ("portal_page", None, PAGE_URL, "an older, empty page"),
        ("portal_page", None, PAGE_URL, PAGE_HTML),
        (
            "volumes_search",
            "Sea",
            "s",
            make_volumes_payload({"title": "Sea", "description": "never consulted"}),
        ),
        ("cover", "Sea", "https://p/7", None),
        (
            "volumes_search",
            "Sky",
            "s",
            make_volumes_payload(
                {"title": "Sky"}, {"title": "Big Sky", "description": "<i>Blue</i>"}
            ),
        ),
        (
            "shelf_search",
            "Sky",
            "s",
            '{"docs": 0, "docs": [{"title": "sky", "isbn": ["1 2"], "key": "/works/W"}]}',
        ),
        ("portal_search", "Lost", "s", SEARCH_HTML),
        ("portal_search", "Lost", "s", None),
    )
    books = make_records(
        "book_id pos title author cover_url",
        ("book-008", 3, "Sea ", "Ann", "/covers/default.svg"),
        ("book-002", 5, "Lost", "Ann", "/covers/book-2.svg"),
    )
    add_requests = make_records(
        "request_id title author description cover_url",
        (10, "Sky", "Ann", None, None),
        (20, "", "Ann", None, None),
        (30, "Sea", "Ann", "Mine", "/mine"),
        (40, "Void", "Ann", None, None),
        request_kind="add",
    )
    write_tables(
        source, fetched_responses=responses, books=books, book_requests=add_requests
    )
    return source


def test_merge_falls_back_across_providers_until_description_and_cover_are_set(
    spark, library
):
    cover_hash = hashlib.sha1(b"Sea\nAnn\nhttps://p/7").hexdigest()[:16]
    cover_path = f"/covers/fetched/book-cover-{cover_hash}.jpg"
    assert rows(enrichment.merged_book_metadata(spark, library).drop("author")) == [
        ("Lost", None, "/covers/book-2.svg", "local", "high", False),
        (
            "Sea",
            "Waves &amp; wind -- A critic tiny",
            cover_path,
            "portal",
            "high",
            False,
        ),
        (
            "Sky",
            "Blue",
            "https://covers.shelf.example/b/isbn/1%202-L.jpg",
            "volumes+shelf",
            "medium",
            True,
        ),
        ("Void", None, None, None, "none", False),
    ]


def test_onboarding_ids_are_stable_across_failure_and_rerun(
    spark, library, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(StoredTable, "replace", None)
        enrichment.run_book_onboarding(spark, library, output)
    enrichment.run_book_onboarding(spark, library, output)
    quarantined = read_stored_rows(
        spark, output, "onboarding_quarantine", "request_id error_code"
    )
    assert quarantined == [(20, "INVALID_BOOK_TITLE")]
    added_books = read_stored_rows(
        spark, output, "added_books", "book_id sources confidence warnings"
    )
    assert [(*row[:3], len(row[3])) for row in added_books] == [
        ("book-009", "volumes+shelf", "medium", 1),
        ("book-010", "manual", "manual", 0),
        ("book-011", None, "none", 3),
    ]

    next_batch = make_records(
        "request_id title", (5, "Late"), (10, "Sky"), author="Ann", request_kind="add"
    )
    write_tables(library, book_requests=next_batch)
    enrichment.run_book_onboarding(spark, [output, library], output)
    assert read_stored_rows(spark, output, "books", "pos book_id description") == [
        (3, "book-008", None),
        (5, "book-002", None),
        (6, "book-009", "Blue"),
        (7, "book-010", "Mine"),
        (8, "book-011", "《Void》是Ann创作的一本候选图书。"),
        (9, "book-012", "《Late》是Ann创作的一本候选图书。"),
    ]
    assert read_stored_rows(spark, output, "vote_counters", "votes") == [(0,)] * 4


def test_onboarding_rerun_does_not_restore_deleted_books_or_counters(
    spark, library, output
):
    enrichment.run_book_onboarding(spark, [output, library], output)
    deletions = make_records(
        "request_id book_id", (50, "book-011"), (51, "book-002"), request_kind="delete"
    )
    write_tables(
        deletions_dir := f"{library}/later",
        book_requests=deletions,
        vote_attempts=[],
        members=[],
    )
    catalog.run_book_delete_cascade(spark, [output, deletions_dir], output)
    enrichment.run_book_onboarding(spark, [output, library], output)
    assert read_stored_rows(spark, output, "books", "book_id") == [
        ("book-008",),
        ("book-009",),
        ("book-010",),
    ]
    assert read_stored_rows(spark, output, "vote_counters", "book_id") == [
        ("book-009",),
        ("book-010",),
    ]


def test_description_falls_back_from_second_intro_to_meta_tag(spark, source):
    meta_tag = """<META name='og:description' content=" A &amp;  <b> ">"""
    pages = [
        PAGE_HTML,
        f'<div class="intro">{"字" * 301}</div>',
        f'<div class="intro"> <p> </div>{meta_tag}',
        "",
        None,
    ]
    responses = make_responses(*(("portal_page", None, "u", page) for page in pages))
    write_tables(
        source,
        fetched_responses=[
            *responses,
            responses[0] | {"response_id": 9, "http_status": None},
        ],
    )
    actual = rows(
        enrichment.portal_page_descriptions(spark, source),
        "response_id description found_in",
    )
    assert [row[1:] for row in actual] == [
        ("Waves &amp; wind -- A critic tiny", "intro"),
        ("字" * 299 + "…", "intro"),
        ("A &  <b>", "meta"),
        (None, None),
        (None, None),
    ]


def test_page_records_use_five_paragraphs_of_first_longest_intro(spark, source):
    paragraphs = "".join(
        f"<p>{text}</p>"
        for text in ["four", "【ad】 text", *(f"part{n}" for n in range(6))]
    )
    tied_intros = f'<div class="intro">{paragraphs}</div><div class="intro">{paragraphs.upper()}</div>'
    cover_html = '<DIV id="mainpic">\n<a class="nbg" href="/big.jpg">'
    write_tables(
        source,
        fetched_responses=make_responses(
            *(
                ("portal_page", None, "u", page)
                for page in (PAGE_HTML, tied_intros + cover_html, None)
            )
        ),
    )
    records_df = enrichment.portal_page_records(spark, source)
    assert rows(records_df, "response_id title author description cover_url") == [
        (1, "Sea Tales", "Bo、Ann", "Waves &amp;amp; wind", None),
        (2, None, None, "part0\npart1\npart2\npart3\npart4", "/big.jpg"),
        (3, None, None, None, None),
    ]


def test_extracts_first_six_hits_and_first_links_from_search_page(spark, source):
    seven_hits = json.dumps({"items": [{"title": 7, "abstract": "a/ b //c/d"}] * 7})
    pages = [
        SEARCH_HTML,
        f"window.__DATA__ = {seven_hits}",
        f"window.__DATA__ = {seven_hits}; ",
        None,
    ]
    write_tables(
        source,
        fetched_responses=make_responses(
            *(("portal_search", "Sea", "s", page) for page in pages)
        ),
    )
    assert rows(enrichment.portal_search_hits(spark, source)) == [
        (1, 1, None, None, None, None),
        (1, 2, "Sea", "Ann", "https://p/7", PAGE_URL),
        *((2, hit_no, None, "a b c", None, None) for hit_no in range(1, 7)),
    ]
    row_with_links, *rows_without_links = rows(
        enrichment.portal_search_links(spark, source)
    )
    assert {PAGE_URL, "http://img1.portal.example/view/subject/l/public/s7.jpg"} < set(
        row_with_links
    )
    assert [row[-3:] for row in rows_without_links] == [(None, None, None)] * 3


def test_provider_hits_are_normalized_to_common_schema(spark, source):
    info = {
        "title": "T",
        "authors": ["A", 1, "B"],
        "imageLinks": {"large": "", "small": " http://i/s"},
    }
    docs = [
        {"key": "/works/W", "cover_i": 5, "isbn": ["1"]},
        {"cover_i": 0, "isbn": ["é"]},
        *[None] * 4,
    ]
    work_url = "https://shelf.example/works/W.json"
    covers_url = "https://covers.shelf.example/b"
    responses = make_responses(
        ("volumes_search", "T", "s", make_volumes_payload(info)),
        ("shelf_search", "T", "s", {"docs": docs, "k" * 50_001: 0}),
        ("shelf_work", None, work_url, {"description": "older"}),
        (
            "shelf_work",
            None,
            work_url,
            {"description": {"value": "newer"}, "k" * 50_001: 0},
        ),
        ("volumes_search", "T", "s", '{"items": [{}'),
    )
    write_tables(source, fetched_responses=responses)
    assert rows(enrichment.provider_hits(spark, source)) == [
        (1, 1, "T", "A B", None, "https://i/s"),
        (2, 1, None, None, "newer", f"{covers_url}/id/5-L.jpg"),
        (2, 2, None, None, None, f"{covers_url}/isbn/%C3%A9-L.jpg"),
        *((2, hit_no, None, None, None, None) for hit_no in (3, 4, 5)),
    ]


def test_best_match_ranks_by_score_then_position(spark, source):
    exact_hit = {"title": "Sea", "authors": ["Ann"]}
    hits = [
        {"title": "Deep Sea", "description": "low"},
        exact_hit,
        *(exact_hit | {"description": d} for d in "xy"),
    ]
    responses = make_responses(
        ("volumes_search", "Sea", "s", make_volumes_payload(*hits)),
        ("volumes_search", "Sky", "s", make_volumes_payload(*hits)),
        ("portal_search", "Sea", "s", SEARCH_HTML),
        ("portal_page", None, PAGE_URL, PAGE_HTML),
    )
    write_tables(source, fetched_responses=responses)
    assert rows(enrichment.best_metadata_matches(spark, source)) == [
        (1, "volumes", 3, "high", 32, "x", None),
        (
            3,
            "portal",
            2,
            "high",
            34,
            "Waves &amp; wind -- A critic tiny",
            "https://p/7",
        ),
    ]


def test_refresh_writes_catalog_only_if_cover_changed(spark, library, output):
    assert enrichment.run_cover_refresh(spark, library, output) == {
        "updated": 1,
        "total": 2,
    }
    outcomes = read_stored_rows(spark, output, "cover_outcomes", "book_id outcome")
    assert outcomes == [("book-002", "unchanged"), ("book-008", "updated")]
    snapshot = StoredTable(spark, output, "books").folders()
    assert enrichment.run_cover_refresh(spark, [output, library], output) == {
        "updated": 0,
        "total": 2,
    }
    assert StoredTable(spark, output, "books").folders() == snapshot


def test_backfill_reruns_after_failure_and_is_skipped_after_success(
    spark, library, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files, "create_text", None)
        enrichment.run_book_info_backfill(spark, library, output)
    assert not StoredTable(spark, output, "books").exists()
    assert enrichment.run_book_info_backfill(spark, library, output) == {
        "skipped": False
    }
    assert enrichment.run_book_info_backfill(spark, library, output) == {
        "skipped": True
    }
    assert read_stored_rows(spark, output, "books", "pos description cover_url") == [
        (3, "Teaser", "http://img1.portal.example/view/subject/l/public/s7.jpg"),
        (5, None, "/covers/book-2.svg"),
    ]


def test_suggestions_report_which_lookup_step_failed(spark, source, output):
    def make_search_entry(title: str, target_url: str) -> tuple:
        return (
            "portal_search",
            title,
            "s",
            f'href="https://www.portal.example/link2/?url={target_url}"',
        )

    responses = make_responses(
        ("portal_search", "no_link", "s", None),
        make_search_entry("bad_link", "%E4%B8"),
        make_search_entry("no_page", "a+b"),
        make_search_entry("unparsed", "a%20b"),
        ("portal_page", None, "a b", "<html>"),
        ("portal_search", "suggested", "s", SEARCH_HTML),
        ("portal_page", None, PAGE_URL, PAGE_HTML),
    )
    outcomes = ["no_search", "no_link", "bad_link", "no_page", "unparsed"]
    titles = [" ", *outcomes, "suggested"]
    requests = make_records(
        "request_id title", *enumerate(titles), author=" Ann", request_kind="add"
    )
    write_tables(source, fetched_responses=responses, book_requests=requests)
    enrichment.run_book_page_suggestions(spark, source, output)
    assert [row[1:] for row in read_stored_rows(spark, output, "book_suggestions")] == [
        *((outcome, None, None, None, None) for outcome in ["invalid", *outcomes]),
        ("suggested", "Sea Tales", "Bo、Ann", "Waves &amp;amp; wind", None),
    ]


def test_snippets_clean_full_page_before_truncating(spark, source):
    texts = ["<br>&nbsp;" * 50_000 + "end", "字" * 301, "字" * 300, None]
    pages = make_records("page_id html", *enumerate(texts, start=1))
    write_tables(source, pages=pages)
    assert rows(enrichment.page_snippets(spark, source)) == [
        (1, "end", False),
        (2, "字" * 299 + "…", True),
        (3, "字" * 300, False),
        (4, "", False),
    ]


def test_cover_validation_and_file_extensions(spark, source):
    downloads = [
        ("a.gif", "Image/PNG ; q=1", 5_242_880, "stored", ".png"),
        ("b.JPEG?x=.gif", "image/other", 1, "stored", ".jpeg"),
        ("c#.gif", "image/other", 1, "stored", ".jpg"),
        ("d", "image/png", 5_242_881, "bad_size", None),
        ("e", "image/png", None, "bad_size", None),
        ("f", None, 0, "not_image", None),
    ]
    responses = make_responses(*(("cover", "Sea", url, None) for url, *_ in downloads))
    for response, (_, content_type, byte_size, *_) in zip(responses, downloads):
        response.update(content_type=content_type, byte_size=byte_size)
    write_tables(source, fetched_responses=responses)
    manifest = rows(enrichment.cover_manifest(spark, source), "url verdict stored_path")
    actual = [
        (verdict, path and path[path.rindex(".") :]) for _, verdict, path in manifest
    ]
    assert actual == [download[3:] for download in downloads]
