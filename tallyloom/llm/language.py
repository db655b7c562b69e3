"""Span-level language identification for mixed-language text.

Each word's candidate languages are restricted to those that use its script, then scored by character n-grams.
The Viterbi algorithm finds the best label sequence given a penalty for each language switch, so an isolated
foreign word takes the language of its sentence while a quoted passage gets its own span.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from tallyloom.llm.joins import salted_lookup_join
from tallyloom.llm.tasks.batches import sizes_to_offsets
from tallyloom.llm.tasks.scripts import NUM_SCRIPTS
from tallyloom.llm.tasks.word_scores import (
    NUM_NGRAM_BUCKETS,
    MAX_NGRAM_LENGTH,
    POINTS_PER_NAT,
    UNDETERMINED,
    LanguageModel,
    count_features,
    predict_language_batches,
)
from tallyloom.operators.columns import with_pushdown_barrier
from tallyloom.session import save_step

SAMPLE_PER_LANGUAGE = 5_000
MAX_SAMPLE = 200_000
SWITCH_PENALTY = 12.0
# A language counts as using a script if at least this fraction of its letters are in that script.
MIN_SCRIPT_SHARE = 0.01
# Weight of the cross-language mean in each language's n-gram rates, so unseen n-grams have nonzero probability.
SMOOTHING = 0.002
SAMPLING_BUCKETS = 2**40


def _sample_per_language(
    labelled_df: DataFrame, per_language: int, max_sample: int
) -> DataFrame:
    """Sample ``lang`` and ``text`` from about ``per_language`` documents per language, or all if it has fewer."""
    if "lang" not in labelled_df.columns:
        labelled_df = labelled_df.withColumn("lang", lit(None))
    df = labelled_df.select(
        *(col(name).cast("string") for name in ("doc_id", "lang", "text"))
    )
    df = df.dropna(subset="lang")
    lang_counts = save_step(df.groupBy("lang").count())
    target_size = least("count", lit(per_language))
    (total,) = lang_counts.agg(greatest(F.sum(target_size), lit(max_sample))).first()
    hash_fraction = (
        pmod(xxhash64(coalesce("doc_id", "text")), lit(SAMPLING_BUCKETS))
        / SAMPLING_BUCKETS
    )
    is_sampled = hash_fraction * col("count") < target_size * (max_sample / total)
    return (
        salted_lookup_join(df, lang_counts, "lang", ["doc_id"])
        .filter(is_sampled)
        .select("lang", "text")
    )


def fit_language_model(
    labelled_df: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    max_sample: int = MAX_SAMPLE,
) -> LanguageModel:
    """Train on rows that have a ``lang`` and a ``text`` with at least one letter. Labels are unrestricted.

    A language with more than ``sample_per_language`` documents is downsampled to that expected size by a hash
    of ``doc_id``. If the total still exceeds ``max_sample``, every language's sample is scaled down
    proportionally. With no training data, or no ``lang`` column, the model contains only ``und``.
    """
    feature_table = (
        _sample_per_language(labelled_df, sample_per_language, max_sample)
        .mapInArrow(count_features, "lang string, feature bigint, n bigint")
        .groupBy("lang", "feature")
        .agg(F.sum("n").cast("float").alias("n"))
        .groupBy("lang")
        .agg(
            collect_list(
                struct(col("feature").cast("int").alias("feature"), "n")
            ).alias("counts")
        )
        .toArrow()
        .sort_by("lang")
    )
    languages = feature_table["lang"].to_pylist() or [UNDETERMINED]
    counts = feature_table["counts"].combine_chunks()
    lang_idx = counts.value_parent_indices().to_numpy().astype(np.int32)
    feature, n = (column.to_numpy() for column in counts.flatten().flatten())
    is_ngram = feature < NUM_NGRAM_BUCKETS
    letter_counts = np.zeros((NUM_SCRIPTS, len(languages)))
    letter_counts[feature[~is_ngram] - NUM_NGRAM_BUCKETS, lang_idx[~is_ngram]] = n[
        ~is_ngram
    ]
    uses_script = letter_counts >= MIN_SCRIPT_SHARE * np.maximum(
        letter_counts.sum(axis=0), 1
    )

    ngram_order = np.flatnonzero(is_ngram)[np.argsort(feature[is_ngram], kind="stable")]
    lang_idx = lang_idx[ngram_order]
    ngram = feature[ngram_order]
    n = n[ngram_order]
    rates = n / np.bincount(lang_idx, n)[lang_idx]
    unseen_rate = SMOOTHING * (
        np.bincount(ngram, rates)[ngram] / len(languages) + 1 / NUM_NGRAM_BUCKETS
    )
    # Each letter appears in n-grams of every length, so average their scores rather than summing them.
    scores = np.rint(
        np.log1p(rates / unseen_rate) * POINTS_PER_NAT / MAX_NGRAM_LENGTH
    ).astype(np.int16)
    return LanguageModel(
        languages,
        sizes_to_offsets(np.bincount(ngram, minlength=NUM_NGRAM_BUCKETS)),
        lang_idx,
        scores,
        uses_script,
    )


def _predict_language(model: LanguageModel, switch_penalty: float) -> Column:
    scaled_penalty = round(switch_penalty * POINTS_PER_NAT)

    @arrow_udf(
        "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"
    )
    def label_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return predict_language_batches(batches, model, scaled_penalty)

    return label_spans(col("row.text").cast("string"))


def _with_prediction(
    docs: DataFrame, model: LanguageModel, switch_penalty: float
) -> DataFrame:
    """Add a ``prediction`` column, nesting the input columns in a ``row`` struct to avoid name collisions."""
    return with_pushdown_barrier(
        docs.select(struct("*").alias("row")),
        "prediction",
        _predict_language(model, switch_penalty),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row, based only on its full text.

    Each span has a ``lang`` and 0-based code point offsets ``start`` and ``end`` (exclusive). ``lang_pred`` is
    the language with the most letters, with ties broken by name. ``score`` is its fraction of the letters,
    reduced where a span is uncertain or in a script that no language uses. ``switch_penalty`` is in nats.

    Text that is null or has no letters is labelled ``und``, with score 0 and no spans. Very long texts are
    scored in chunks, with the same result. Every input row produces one output row, including duplicates and
    rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    return _with_prediction(docs, model, switch_penalty).select(
        "row.doc_id", "prediction.*"
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    switch_penalty: float = SWITCH_PENALTY,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, optionally only in ``languages``. All columns are preserved.

    The default threshold keeps unambiguous text in up to three known languages. An untrained model cannot
    score text, so the threshold is ignored and only texts without letters count as unidentified.
    """
    if model.languages == [UNDETERMINED]:
        min_score = 0.0
    is_identified = (size("prediction.spans") > 0) & (
        col("prediction.score") >= min_score
    )
    if languages is not None:
        is_identified &= col("prediction.lang_pred").isin(list(languages))
    return (
        _with_prediction(docs, model, switch_penalty)
        .filter(is_identified)
        .select("row.*")
    )
