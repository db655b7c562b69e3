"""Quality filtering with weak supervision. All per-document processing uses built-in Spark expressions.

Each rule is a labeling function that votes good, votes bad or abstains. A label model estimates each rule's
accuracy from the agreement between rules, and documents are classified by its posterior probability, so a
false positive from a single rule does not drop a good document.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.functions.text import null_to_empty
from tallyloom.llm.joins import exclude_documents
from tallyloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from tallyloom.llm.words import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    tabulate_array,
    text_key,
    window_words,
    tokenize,
)
from tallyloom.session import save_step

REPEAT_WINDOW = 3
PLACE_BITS = 31
# Signals computed by counting regex matches.
COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": rf"[^a-z{WHITESPACE_CHARS}\p{{L}}\p{{M}}]",
    "n_capitals": r"\p{Lu}",
    "n_exclamations": "!",
    "n_stutters": r"([!?#*$%&|<>=~^_+])\1++",
    "n_letterless_words": rf"(?:\A|[{WHITESPACE_CHARS}])[^{WHITESPACE_CHARS}\p{{L}}]++(?![^{WHITESPACE_CHARS}])",
}
SENTENCE_TERMINATORS = ".!?\"')]»”’。！？।؟"
# Rule name -> (good condition, bad condition), as SQL over the signals. A rule abstains if neither holds.
RULES = {
    "length": ("n_words >= 100", "n_words < 50"),
    "repetition": ("n_repeat_words < 0.2 * n_words", "n_repeat_words > 0.5 * n_words"),
    "vocabulary": (
        "n_distinct_words > 4 * sqrt(n_words)",
        "n_distinct_words < 2 * sqrt(n_words)",
    ),
    "word_length": (
        "word_chars BETWEEN 4 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    "symbols": ("n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    "letters": ("n_non_letters < 0.1 * word_chars", "n_non_letters > 0.3 * word_chars"),
    "real_words": (
        "n_letterless_words < 0.1 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    "capitals": ("n_capitals < 0.1 * word_chars", "n_capitals > 0.4 * word_chars"),
    "exclamations": (
        "n_exclamations < 0.02 * n_words",
        "n_exclamations > 0.3 * n_words",
    ),
    "stutters": ("n_stutters < 0.02 * n_words", "n_stutters > 0.2 * n_words"),
    "duplicate_lines": ("n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.5 * n_lines"),
    "sentences": (
        "n_sentence_lines > 0.7 * n_lines",
        "n_sentence_lines < 0.12 * n_lines",
    ),
}
# Documents matching this condition are rejected regardless of the votes.
HARD_REJECT_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def _with_repeat_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by an n-gram that repeats within the row.

    Sorting integer keys that pack each n-gram's hash and position finds the few candidates cheaply. Only the
    candidates are then sorted as text, which makes the count exact. All work is per row, so there is no shuffle.
    """

    def build_sort_key(position: Column) -> Column:
        ngram_hash = xxhash64(*window_words("words", position, REPEAT_WINDOW))
        return shiftleft(ngram_hash, PLACE_BITS).bitwiseOR(position)

    def matches_neighbor_hash(key: Column, index: Column) -> Column:
        prev_diff, next_diff = (
            shiftright(key.bitwiseXOR(get("keys", index + offset)), PLACE_BITS)
            for offset in (-1, 1)
        )
        return (prev_diff == 0) | (next_diff == 0)

    def lookup_ngram(key: Column) -> Column:
        position = key.bitwiseAND(2**PLACE_BITS - 1).cast("int")
        ngram_text = concat_ws(" ", *window_words("words", position, REPEAT_WINDOW))
        return struct(ngram_text.alias("wording"), position.alias("place"))

    def is_repeated(ngram: Column, index: Column) -> Column:
        return ngram.wording.isin(
            *(get("suspects", index + offset).wording for offset in (-1, 1))
        )

    starts = F.filter("suspects", is_repeated).place
    covered_positions = flatten(
        transform(starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1))
    )
    return (
        texts.withColumn(
            "keys",
            sort_array(
                tabulate_array(size("words") - REPEAT_WINDOW + 1, build_sort_key)
            ),
        )
        .withColumn(
            "suspects",
            sort_array(
                transform(F.filter("keys", matches_neighbor_hash), lookup_ngram)
            ),
        )
        .withColumn("n_repeat_words", size(array_distinct(covered_positions)))
    )


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key`` and the signals used by the rules, computed on the full text.

    Words are delimited by ASCII whitespace. Lines are delimited by line feeds and must contain a word to count.
    """
    texts = docs.select("doc_id", null_to_empty("text").alias("text")).withColumns(
        {
            "words": tokenize("text"),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    last_characters = transform(
        "lines", lambda line: right(rtrim(line, lit(" \t\r")), lit(1))
    )
    signals = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_distinct_words": size(array_distinct("words")),
        "n_repeat_words": col("n_repeat_words"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_sentence_lines": size(
            F.filter(last_characters, lambda char: char.isin(*SENTENCE_TERMINATORS))
        ),
        **{
            name: regexp_count("text", lit(pattern))
            for name, pattern in COUNT_PATTERNS.items()
        },
    }
    signal_cols = (count.cast("bigint").alias(name) for name, count in signals.items())
    return _with_repeat_words(texts).select(
        "doc_id", text_key().alias("text_key"), *signal_cols
    )


def classify_quality(
    docs: DataFrame,
    rules: Mapping[str, tuple[str, str]] = RULES,
    floor: str = HARD_REJECT_CONDITION,
    min_probability: float = 0.5,
) -> DataFrame:
    """Extend ``compute_quality_signals`` with the rule ``votes``, ``quality`` probability and ``kept`` flag.

    A document is ``kept`` if its probability is at least ``min_probability``, unless it matches the hard
    reject condition ``floor``, which sets ``base_failed``. Rule accuracies are estimated from all of ``docs``,
    and the texts are read only once.

    Null and empty texts have no words and are rejected by the default ``floor``. Texts are never truncated.
    Every row is classified, including duplicates and rows with a null id, and identical texts get identical
    results. Extra columns are ignored, and empty input returns no rows.
    """
    votes = (
        when(expr(bad_condition), BAD)
        .when(expr(good_condition), GOOD)
        .otherwise(ABSTAIN)
        for good_condition, bad_condition in rules.values()
    )
    with_votes = save_step(compute_quality_signals(docs)).withColumn(
        "votes", array(*votes)
    )
    model = LabelModel.fit(with_votes, len(rules))
    scored = with_votes.withColumns(
        {"quality": model.probability(col("votes")), "base_failed": expr(floor)}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, tuple[str, str]] = RULES,
    floor: str = HARD_REJECT_CONDITION,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows kept by ``classify_quality``, preserving duplicates and all columns regardless of name."""
    rejected = classify_quality(docs, rules, floor, min_probability).filter(
        ~col("kept")
    )
    rejected_keys = rejected.groupBy("doc_id", "text_key").agg(
        F.count("*").alias("rows")
    )
    return exclude_documents(docs, save_step(rejected_keys))
