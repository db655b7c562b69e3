"""Check that operators scale as documented: hot keys are split across tasks and scans are pruned."""

import json
import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    format_string,
    lit,
    spark_partition_id,
    when,
)

from tallyloom.operators import skew
from tallyloom.operators.containment import find_containment_pairs
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.lookups import join_on_any_name
from tallyloom.operators.ordering import running_total
from tallyloom.operators.ranking import build_leaderboard
from tallyloom.operators.replay import summarize_slices
from tallyloom.operators.skew import HotKeys, broadcast_if_small, salted_join, spread
from tallyloom.plans import churn, learners, members, votes
from tallyloom.session import BROADCAST_ROWS_CONF, GROUP_ROWS_CONF, save_step
from tallyloom.streaming.arrivals import AVAILABLE_NOW, deduplicate_stream, run_stream
from tallyloom.tasks.codes import REQUEST, CodeRules
from tests.helpers import get_physical_plan, rows, override_spark_conf

NUM_ROWS = 60_000
MANY_TASKS_CONF = {
    GROUP_ROWS_CONF: "1024",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def make_skewed_df(spark) -> DataFrame:
    """Build a DataFrame where key 0 has a third of the rows and every other key has about ten."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 4001 + 1)
    return spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


def get_max_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    counts = (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    return max(counts.to_pylist()) / sum(counts.to_pylist())


def test_detects_only_hot_keys(spark):
    assert rows(HotKeys.of(make_skewed_df(spark), ["key"], 1024).table, "key") == [(0,)]
    assert not HotKeys.of(make_skewed_df(spark), ["key"], NUM_ROWS)


def test_running_total_splits_hot_key(spark):
    with override_spark_conf(spark, MANY_TASKS_CONF):
        assert (
            get_max_task_share(
                running_total(make_skewed_df(spark), "place", "id", ["key"])
            )
            < 0.1
        )


def test_running_total_is_exact_beyond_hot_key_limit(crowded, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    numbered_df = running_total(
        crowded.range(500).withColumn("key", col("id") % 5), "place", "id", ["key"]
    )
    assert rows(numbered_df, "id place") == [(i, i // 5 + 1) for i in range(500)]


def test_splits_all_hot_keys_when_too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    with override_spark_conf(spark, MANY_TASKS_CONF):
        hot_keys_df = spark.range(NUM_ROWS, numPartitions=16).withColumn(
            "key", col("id") % 3
        )
        assert (
            get_max_task_share(running_total(hot_keys_df, "place", "id", ["key"])) < 0.1
        )


def test_join_on_any_name_splits_hot_author_key(spark):
    thinkers_df = spark.range(50).select(array("id", lit(0)).alias("names"))
    with override_spark_conf(spark, MANY_TASKS_CONF):
        assert (
            get_max_task_share(
                join_on_any_name(thinkers_df, "names", make_skewed_df(spark), "key")
            )
            < 0.15
        )


def test_hot_account_slice_summaries_stay_small_with_far_future_request(spark):
    event_time = when(col("id") == 5, 10**15).otherwise(col("id") * 10**7)
    column_exprs = (
        "1 AS account",
        "id div 1000 AS slice",
        "id AS event_id",
        f"{REQUEST} AS kind",
        "0 AS failures",
    )
    sliced_df = spark.range(10_000).select(
        *map(expr, column_exprs), event_time.alias("at")
    )
    summaries = rows(summarize_slices(sliced_df, CodeRules()), "outlook")
    assert max(len(json.loads(summary)["requests"]) for (summary,) in summaries) < 10


def test_codes_without_cooldown_are_evaluated_without_python_udfs(
    either_session, data_dir
):
    assert "Arrow" not in get_physical_plan(
        members.code_lifecycle(either_session, str(data_dir / "sf0.01"))
    )


def test_leaderboard_splits_zero_vote_items_across_tasks(spark):
    items_df = spark.range(NUM_ROWS).withColumns(
        {"board": lit(1), "votes": (col("id") % 100 == 7).cast("int")}
    )
    with override_spark_conf(spark, MANY_TASKS_CONF):
        leaderboard_df = build_leaderboard(items_df, ["board"], "id", 3)
        assert get_max_task_share(leaderboard_df) < 0.15
        assert rows(leaderboard_df.filter("badge IS NOT NULL"), "badge id") == [
            (1, 7),
            (2, 107),
            (3, 207),
        ]


@pytest.mark.parametrize("hot_side", [0, 1])
def test_salted_join_splits_hot_key_on_either_side(spark, hot_side):
    join_inputs = [
        spark.range(8000).select(
            (col("id") % 4000).alias("key"), col("id").alias("other")
        )
    ]
    join_inputs.insert(hot_side, make_skewed_df(spark))
    with override_spark_conf(spark, MANY_TASKS_CONF):
        joined_df = salted_join(*join_inputs, "key")
        assert get_max_task_share(joined_df) < 0.1
        assert rows(joined_df) == rows(DataFrame.join(*join_inputs, "key"))


def test_aqe_splits_skewed_lookup_against_table_grouped_by_join_key(spark):
    lookup_df = make_skewed_df(spark).groupBy("key").count()
    with override_spark_conf(spark, MANY_TASKS_CONF | LOW_SKEW_THRESHOLD_CONF):
        assert (
            get_max_task_share(make_skewed_df(spark).join(lookup_df, "key", "left"))
            > 0.33
        )
        assert (
            get_max_task_share(lookup_join(make_skewed_df(spark), lookup_df, ["key"]))
            < 0.1
        )


def test_aqe_splits_skewed_join_in_micro_batch(spark, source, output):
    make_skewed_df(spark).write.parquet(f"{source}/log")
    stream_df = spark.readStream.schema("id bigint, key bigint").parquet(
        f"{source}/log"
    )
    task_shares = []

    def record_task_share(batch_df: DataFrame, _label: str) -> None:
        task_shares.append(
            get_max_task_share(
                lookup_join(batch_df, batch_df.groupBy("key").count(), ["key"])
            )
        )

    with override_spark_conf(spark, MANY_TASKS_CONF | LOW_SKEW_THRESHOLD_CONF):
        run_stream(
            deduplicate_stream(stream_df, ["id"]),
            record_task_share,
            output,
            "measured",
            AVAILABLE_NOW,
        )
    assert len(task_shares) == 1 and task_shares[0] < 0.1


def test_broadcasts_only_within_row_and_byte_limits(crowded, monkeypatch):
    def is_broadcast(num_rows: int) -> bool:
        return "Broadcast" in get_physical_plan(
            crowded.range(9).join(broadcast_if_small(crowded.range(num_rows)), "id")
        )

    assert is_broadcast(2)
    assert not is_broadcast(3)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 8)
    assert not is_broadcast(2)


def test_spread_repartitions_only_when_cores_would_be_idle(spark):
    num_cores = spark.sparkContext.defaultParallelism
    assert "Exchange" in get_physical_plan(
        spread(spark.range(999, numPartitions=1), "id")
    )
    assert "Exchange" not in get_physical_plan(
        spread(spark.range(999, numPartitions=num_cores + 1), "id")
    )


def test_text_positions_are_never_on_broadcastable_join_side(spark):
    texts_df = spark.range(99).select(col("id").cast("string"))
    assert "Inner" not in get_physical_plan(find_containment_pairs(texts_df, texts_df))


def test_non_candidate_positions_are_pruned_before_shuffle(spark, capsys):
    ids_df = spark.range(1_000, 1_500)
    haystacks_df = ids_df.select(format_string("x%d the rest of a long title", "id"))
    needles_df = ids_df.select(format_string("%d the rest", "id"))
    with override_spark_conf(
        spark,
        {BROADCAST_ROWS_CONF: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        pairs_df = find_containment_pairs(needles_df, haystacks_df)
        assert len(pairs_df.collect()) == 500
    pairs_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) <= 1_000


@pytest.mark.parametrize(
    ("limit", "uses_initials"), [(1_000, False), (20, True), (2, False)]
)
def test_initials_filter_applies_to_many_texts_with_small_alphabet_and_keeps_all_pairs(
    spark, limit, uses_initials
):
    rng = random.Random(5)
    full_text = "".join(rng.choices("abc中𠀀", k=700))
    substrings = [
        full_text[start : start + rng.choice([0, 1, 3, 4, 8, 20, 128, 300])]
        for start in range(0, 700, 5)
    ]
    left = [full_text, None, *substrings[::2], *substrings[:9]]
    right = [None, *substrings[1::2]]
    with override_spark_conf(spark, {BROADCAST_ROWS_CONF: str(limit)}):
        pairs_df = find_containment_pairs(
            *(spark.createDataFrame(side, "string") for side in (left, right))
        )
    assert ("initial" in get_physical_plan(pairs_df)) == uses_initials
    assert rows(pairs_df) == sorted(
        {(a, b) for a in left for b in right if a and b and (a in b or b in a)}
    )


def test_iterative_self_joins_keep_accurate_size_estimate(spark):
    pointers_df = spark.range(9).withColumn("next", col("id"))
    for _ in range(4):
        two_hop_df = pointers_df.join(pointers_df.toDF("next", "after"), "next")
        pointers_df = save_step(two_hop_df.select("id", col("after").alias("next")))
    assert "BroadcastHashJoin" in get_physical_plan(pointers_df.join(pointers_df, "id"))


def test_quota_is_applied_before_single_shuffle(spark, data_dir):
    plan = get_physical_plan(
        votes.member_vote_documents(spark, str(data_dir / "sf0.01"))
    )
    before_shuffle = plan.partition("Exchange hashpartitioning")[2]
    assert "WindowGroupLimit" in before_shuffle
    assert "Exchange hashpartitioning" not in before_shuffle


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    sample_dir = str(data_dir / "sf0.001")
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        tenure_plan = get_physical_plan(churn.churn_tenure_bins(spark, sample_dir))
        assert "ReadSchema: struct<tenure:int,churn:string>" in tenure_plan
        assert "EqualTo(item,decision-check)" in get_physical_plan(
            learners.decision_scorecard(spark, sample_dir)
        )
        assert "EqualTo(file_kind,learner_state)" in get_physical_plan(
            learners.learner_state_import(spark, sample_dir)
        )


def test_document_is_parsed_once_regardless_of_filters(spark, data_dir):
    plan = get_physical_plan(
        learners.decision_reviews_due(spark, str(data_dir / "sf0.001"))
    )
    assert plan.count("parseJson") == 1
