"""Test the learner jobs. All notes, decisions and malformed exports are synthetic."""

import json
from pathlib import Path

from tallyloom.plans import learners
from tests.helpers import (
    START_TIME,
    at,
    get_file_mtimes,
    make_records,
    rows,
    make_saved_files,
    read_stored_rows,
    write_tables,
)

DECISION = {
    "decision": " Move house ",
    "predictedOutcome": "Happier",
    "reasoning": "More light",
}
LEARNER_STATE = {
    "version": 1,
    "completedModules": ["noticing", "untitled", None],
    "reflections": [
        {"moduleSlug": "noticing", "question": "Why?", "answer": "So\n## be it"}
    ],
    "biasResults": {
        "scores": {"anchoring": 2, "framing": "1"},
        "takenAt": "2025-01-31T08:00:00.000Z",
    },
    "toolHistory": [{"toolSlug": "dice", "params": {"sides": 6}}],
    "decisionJournal": [
        DECISION | {"predictedProbability": 80, "createdAt": "2024-12-09T02:30:00.000Z"}
    ],
}
EXPECTED_DIGEST = """\
# My learning digest

Saved on 2025-03-09.

## Progress

2 of 7 modules completed.
- ✓ Noticing
- ✓ untitled

## Reflections (1)

### Noticing · unknown

**Question:** Why?

> So
> ## be it

## Decisions (1)

### Move house

- Written: 2024-12-09
- Review on: unknown
- **Prediction (80%):** Happier
- **Reasoning:** More light

## Bias scores

Taken on 2025-01-31.
- anchoring: 2
- framing: unknown"""


def test_import_keeps_latest_state_per_site(spark, source, output):
    def write_export(site_id: int, save_no: int, state) -> None:
        Path(source, "learner_state", str(site_id)).mkdir(parents=True, exist_ok=True)
        Path(source, "learner_state", str(site_id), f"{save_no}.json").write_text(
            json.dumps(state, indent=2)
        )

    for site_id, save_no, state in [
        (1, 10, LEARNER_STATE),
        (1, 11, {"version": "1"}),
        (2, 12, LEARNER_STATE),
        (3, 13, [LEARNER_STATE]),
    ]:
        write_export(site_id, save_no, state)
    learners.run_learner_state_import(spark, source, output)
    rejected = read_stored_rows(spark, output, "state_quarantine", "save_no problem")
    assert rejected == [(11, "wrong_version"), (13, "malformed")]
    imported = read_stored_rows(
        spark, output, "learner_states", "save_no modules_done bias_hits"
    )
    assert imported == [(10, 3, 2), (12, 3, 2)]
    history = read_stored_rows(spark, output, "learner_tool_history", "site_id params")
    assert history == [(1, '{"sides":6}'), (2, '{"sides":6}')]

    mtimes_before = get_file_mtimes(output)
    write_export(2, 5, {"version": 1})
    learners.run_learner_state_import(spark, source, output)
    assert get_file_mtimes(output) == mtimes_before

    write_export(1, 14, {"version": 1.0})
    learners.run_learner_state_import(spark, source, output)
    for table in ("completions", "reflections", "scores", "tool_history", "decisions"):
        assert set(read_stored_rows(spark, output, f"learner_{table}", "site_id")) == {
            (2,)
        }
    assert len(read_stored_rows(spark, output, "state_quarantine")) == 2


def test_digests_omit_empty_sections(spark, source, output):
    empty_state = {"version": 1, "reflections": 3, "biasResults": {"scores": {}}}
    states = make_saved_files(
        "learner_state", LEARNER_STATE, empty_state, {"version": 2}
    )
    modules = make_saved_files(
        "modules", [{"slug": "noticing", "title": "Noticing"}], first_id=9
    )
    write_tables(source, stored_files=states + modules)
    learners.run_learner_digest_export(spark, source, output)
    minimal_digest = "# My learning digest\n\nSaved on 2025-03-09.\n\n## Progress\n\n0 of 7 modules completed."
    assert read_stored_rows(spark, output, "learner_digests", "file_id digest") == [
        (1, EXPECTED_DIGEST),
        (2, minimal_digest),
    ]

    learners.run_learner_digest_export(spark, source, output, as_files=True)
    (part_file,) = Path(output).rglob("file_id=1/part-*")
    assert part_file.read_text(encoding="utf-8") == EXPECTED_DIGEST + "\n"


def test_every_imported_sample_state_gets_a_digest(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    summaries_df = learners.learner_state_import(spark, sample_dir)
    imported = rows(summaries_df.filter("status = 'imported'"), "file_id reflections")
    digests = dict(
        rows(learners.learner_digest_export(spark, sample_dir), "file_id digest")
    )
    assert list(digests) == [file_id for file_id, _ in imported]
    assert all("## Progress" in digest for digest in digests.values())
    assert not any(
        "## Reflections" in digests[file_id] for file_id, count in imported if not count
    )


def test_review_due_time_is_inclusive(spark, source):
    entries = [
        DECISION | {"createdAt": "2024-12-09T02:30:00.000Z", "reviewAt": None},
        DECISION | {"createdAt": "2024-12-09T02:30:00.001Z"},
        DECISION | {"createdAt": "2020-01-01T00:00:00.000Z", "reviewAt": ""},
        DECISION | {"reviewAt": "2025-03-07T02:30:00.001Z"},
        DECISION | {"reviewAt": "2025-03-07T02:30:00.000Z", "reasoning": " short "},
    ]
    write_tables(
        source,
        stored_files=make_saved_files(
            "learner_state", {"version": 1, "decisionJournal": entries}
        ),
    )
    assert rows(learners.decision_reviews_due(spark, source)) == [
        (1, 1, "Move house", START_TIME, 0),
        (1, 4, "Move house", at(0.001 - 2 * 86400), 1),
    ]


def test_retake_replaces_stored_quiz_result(spark, source, output):
    def score_submissions(*submissions: tuple[int, str]) -> list[tuple]:
        answers = [
            (visitor_id, f"q{question_no}", int(option))
            for visitor_id, selections in submissions
            for question_no, option in enumerate(selections, start=1)
        ]
        event_rows = [(event_id, *row) for event_id, row in enumerate(answers)]
        columns = "event_id visitor_id item selected"
        events = make_records(
            columns, *event_rows, event_kind="quiz_answer", occurred_at=START_TIME
        )
        write_tables(source, site_events=events)
        learners.run_quiz_scoring(spark, source, output)
        return read_stored_rows(
            spark, output, "quiz_results", "visitor_id total tier first_bias"
        )

    assert score_submissions(
        (1, "01111"), (1, "10000"), (2, "11101"), (3, "10009")
    ) == [
        (1, 5, "high", "anchoring"),
        (2, 2, "middle", "loss_aversion"),
    ]
    assert score_submissions((1, "01111")) == [
        (1, 0, "low", None),
        (2, 2, "middle", "loss_aversion"),
    ]
