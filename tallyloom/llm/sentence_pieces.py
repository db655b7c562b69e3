"""SentencePiece encoding and decoding, using a max-plus parallel scan to encode long documents.

A long document is split into fixed-size chunks, possibly mid-word. Each chunk yields a transfer matrix with
the best score from every entry state to every exit state. The max-plus matrix product is associative, so the
matrices are multiplied within blocks and then across blocks, which determines the state at every chunk
boundary. Each chunk then backtraces its own path between its entry and exit states.

The ids match those from encoding the whole text at once. Ties between unigram encodings are broken as in the
model, by preferring the longer piece at the last position where they differ. The model sums scores in single
precision, so on long texts it can itself misrank two encodings whose scores differ by less than the rounding
error.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    explode,
    flatten,
    floor,
    get,
    inline,
    lit,
    octet_length,
    reduce,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.text import null_to_empty
from tallyloom.llm.inputs import read_tokenizer
from tallyloom.llm.tasks.piece_model import (
    PieceModel,
    decode_ids,
    encode_texts,
    map_chunks,
    split_documents,
)
from tallyloom.llm.words import text_key
from tallyloom.operators.ordering import collect_in_order
from tallyloom.session import get_shuffle_partitions

MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 16_384
BLOCK_CHUNKS = 256
TRANSITIONS_SCHEMA = (
    "array<struct<entry: int, exit: int, score: double, precedence: int>>"
)


def _make_chunk_udf(
    definition: bytes, method: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap a ``PieceModel`` method as an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return map_chunks(batches, definition, method, arrow_type)

    return arrow_udf(apply_to_chunks, return_type)


def _path_struct(
    entry_state: Column, exit_state: Column, score: Column, states: Column
) -> Column:
    """Build a sparse matrix element, with the ``states`` after each chunk on the path that gives its score.

    States are listed in reverse chunk order, so score ties are broken in favor of the greater array.
    """
    return struct(
        entry_state.alias("entry"),
        exit_state.alias("exit"),
        score.alias("score"),
        states.alias("states"),
    )


def max_plus_product(first: Column, second: Column) -> Column:
    """Return the best path through both matrices for each entry and exit. Missing elements are minus infinity."""

    def extend_path(prefix: Column) -> Column:
        return transform(
            F.filter(second, lambda suffix: suffix.entry == prefix.exit),
            lambda suffix: _path_struct(
                prefix.entry,
                suffix.exit,
                prefix.score + suffix.score,
                concat(suffix.states, prefix.states),
            ),
        )

    def add_if_best(acc: Column, path: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        is_dominated = (last.entry == path.entry) & (last.exit == path.exit)
        return when(is_dominated, acc).otherwise(concat(acc, array(path)))

    paths = sort_array(flatten(transform(first, extend_path)), asc=False)
    return reduce(paths, F.slice(first, 1, 0), add_if_best)


def _multiply_blocks(matrices: DataFrame, block: Column) -> DataFrame:
    """Multiply the matrices in each block of consecutive chunks, producing one next-level chunk per block."""
    blocks = matrices.groupBy("document", block.alias("block"))
    factors = blocks.agg(collect_in_order("matrix", "chunk").alias("factors"))
    product = reduce(
        F.slice("factors", 2, size("factors")), col("factors")[0], max_plus_product
    )
    return factors.select(
        "document", col("block").alias("chunk"), product.alias("matrix")
    )


def _compute_boundary_states(
    chunks: DataFrame, definition: bytes, block_chunks: int
) -> DataFrame:
    """Return each chunk's ``entry`` and ``exit`` states on the best path through its document."""
    transitions = _make_chunk_udf(
        definition, PieceModel.transitions, TRANSITIONS_SCHEMA
    )("before", "ends", "after")
    matrix = transform(
        "transitions",
        lambda step: _path_struct(
            step.entry, step.exit, step.score, array(array(step.precedence, step.exit))
        ),
    )
    matrices = (
        chunks.drop("body")
        .repartition(get_shuffle_partitions(chunks), "document", "chunk")
        .distinct()
        .withColumn("transitions", transitions)
        .select("document", "chunk", matrix.alias("matrix"))
    )
    doc_matrices = _multiply_blocks(
        _multiply_blocks(matrices, floor(col("chunk") / block_chunks)), lit(0)
    )
    exit_states = transform(reverse(col("matrix")[0].states), lambda step: step[1])
    best_paths = doc_matrices.select("document", exit_states.alias("states"))
    boundaries = transform(
        "states",
        lambda state, chunk: struct(chunk, zeroifnull(get("states", chunk - 1)), state),
    )
    return best_paths.select(
        "document", inline(boundaries).alias("chunk", "entry", "exit")
    )


def _encode_in_chunks(
    long_docs: DataFrame, definition: bytes, chunk_chars: int, block_chunks: int
) -> DataFrame:
    """Encode long documents in chunks. Duplicate rows are counted before the shuffle and encoded only once."""
    chunks = long_docs.mapInArrow(
        partial(split_documents, definition=definition, chunk_chars=chunk_chars),
        f"document {long_docs.dtypes[0][1]}, chunk bigint, "
        "before string, body string, ends string, after string",
    )
    backtrace = _make_chunk_udf(definition, PieceModel.backtrace, "array<int>")
    states = _compute_boundary_states(chunks, definition, block_chunks)
    encoded = (
        chunks.groupBy("document", "chunk")
        .agg(
            *(F.first(name).alias(name) for name in ("before", "body", "after")),
            count("*").alias("rows"),
        )
        .join(states.hint("shuffle_hash"), ["document", "chunk"])
        .withColumn("ids", backtrace("before", "body", "after", "entry", "exit"))
        .repartition("document")
        .groupBy("document")
        .agg(
            collect_in_order("ids", "chunk").alias("parts"), F.max("rows").alias("rows")
        )
    )
    unique_docs = encoded.select(
        "document", flatten("parts").alias("ids"), size("parts").alias("chunks"), "rows"
    )
    return unique_docs.withColumn("rows", explode(sequence(lit(1), "rows"))).drop(
        "rows"
    )


def encode(
    docs: DataFrame,
    model_file: str = MODEL,
    chunk_chars: int = CHUNK_CHARS,
    block_chunks: int = BLOCK_CHUNKS,
) -> DataFrame:
    """Encode each row and return its ``doc_id``, ``text_key``, piece ``ids`` and number of ``chunks``.

    The model must have byte fallback. A text of at most ``chunk_chars`` bytes is a single chunk with known
    boundary states, so it is never shuffled. Longer texts go through the parallel scan without truncation.
    The chunk and block sizes only affect how the work is partitioned, not the resulting ids.

    Null and empty texts have no ids. Each input row produces one output row, including duplicates and rows
    with a null id. Extra columns are ignored, and empty input returns no rows.
    """
    definition = read_tokenizer(model_file)
    chunk_chars = max(chunk_chars, PieceModel(definition).longest)

    @arrow_udf("array<int>")
    def encode_whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_texts(batches, definition)

    document_key = struct("doc_id", text_key().alias("text_key"))
    texts = docs.select(
        document_key.alias("document"), null_to_empty("text").alias("text")
    )
    is_long = octet_length("text") > chunk_chars
    encoded_short = texts.where(~is_long).select(
        "document", encode_whole("text").alias("ids"), lit(1).alias("chunks")
    )
    encoded_long = _encode_in_chunks(
        texts.where(is_long), definition, chunk_chars, block_chunks
    )
    return encoded_short.unionByName(encoded_long).select("document.*", "ids", "chunks")


def decode(ids: ColumnOrName, model_file: str = MODEL) -> Column:
    """Decode an array of ids to text, or to null if the array is null or has a null or out-of-vocabulary id.

    With a model that does not normalize, every text round-trips, except that ``▁`` becomes a space.
    """
    definition = read_tokenizer(model_file)

    @arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return decode_ids(batches, definition)

    return decode_pieces(as_column(ids))
