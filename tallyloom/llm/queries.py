"""Queries that run each corpus operator on a full table, given a Spark session and the input folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    size,
    sort_array,
)

from tallyloom.functions.text import null_to_empty
from tallyloom.llm import sentence_pieces
from tallyloom.llm.divergence import audit_sources
from tallyloom.llm.inputs import repartition_if_small, read_corpus
from tallyloom.llm.language import fit_language_model, identify_languages
from tallyloom.llm.lexical_search import bm25_search
from tallyloom.llm.license_signatures import SIGNATURES
from tallyloom.llm.licenses import scan_licenses
from tallyloom.llm.minhash import minhash_components
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.quality import classify_quality
from tallyloom.llm.sharding import assign_shards
from tallyloom.llm.simhash import find_near_duplicate_groups
from tallyloom.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rules_df
from tallyloom.llm.vector_search import ApproximationFile, quantize_embeddings
from tallyloom.llm.warc import (
    read_archive,
    resolve_revisits,
    sha1_base32,
    write_archive,
)
from tallyloom.llm.words import text_key
from tallyloom.session import save_step, new_scratch_folder

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
QUERY_ID_INTERVAL = 100
NUM_SHARDS = 24
NUM_FOLDS = 5
# Generic license phrases that are reported even when a more specific signature suppresses them.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_corpus(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash, the smallest id in its near-duplicate group, and whether it is kept.

    ``rows`` is the number of input rows with the same id and text.
    """
    groups = find_near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=3, max_distance=2
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept", "rows"
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    return pack_documents(docs, digest=crc32).withColumnRenamed("ids", "ids_crc32")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``build_packing_manifest`` on all documents."""
    return build_packing_manifest(_read_documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and by which rule. Unmatched URLs are allowed."""
    return apply_url_rules(
        read_corpus(spark, folder, "pages"), create_rules_df(spark, URL_RULES)
    ).drop("url")


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return sentence_pieces.encode(_read_documents(spark, folder)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_pieces"),
        "chunks",
        (text_key(sentence_pieces.decode("ids")) == col("text_key")).alias(
            "round_trip"
        ),
        "ids",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality signals, whether it is kept, and its quality probability."""
    signals = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return classify_quality(_read_documents(spark, folder)).select(
        "doc_id", *signals, "base_failed", "kept", "quality"
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared scratch folder and read back each record's metadata."""
    archive_dir = new_scratch_folder(spark)
    write_archive(read_corpus(spark, folder, "pages"), archive_dir, min_revisit_bytes=0)
    payload_cols = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1_base32("payload"),
    }
    records = (
        read_archive(spark, archive_dir)
        .withColumns(payload_cols)
        .drop("payload", "url", "date")
    )
    return resolve_revisits(records, list(payload_cols)).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 embeddings by integer inner product for every 100th vector id."""
    vectors = quantize_embeddings(read_corpus(spark, folder, "embeddings"))
    return ApproximationFile.build(vectors).top_k(
        vectors.filter(col("vec_id") % QUERY_ID_INTERVAL == 0), k=10
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards whose row counts differ by at most one."""
    content = null_to_empty("text").cast("binary")
    doc_sizes = read_corpus(spark, folder, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(save_step(doc_sizes), NUM_SHARDS).select(
        *doc_sizes.columns, strategy, "shard", "slot", grown_shard
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and spans, holding out one of five folds from training."""
    docs = _read_documents(spark, folder)
    fold = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    predictions = identify_languages(docs, fit_language_model(docs.filter(fold != 0)))
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score", "spans"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses and the positions of generic MIT, Apache or GPL mentions."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    base_indices = [
        index
        for index, signature in enumerate(SIGNATURES)
        if signature.pattern in BASE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection.signature.isin(base_indices)
    )
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections.start).alias("first_word"),
        array_max(base_detections.start).alias("last_word"),
        format_labels(base_detections.label).alias("base_labels"),
        format_labels(concat(base_detections.label, "labels")).alias("labels"),
        "score",
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return bm25_search(
        _read_documents(spark, folder), read_corpus(spark, folder, "benchmark"), k=10
    )


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity and return each one's component id and ``kept`` flag."""
    return minhash_components(
        _read_documents(spark, folder), shingle_words=5, percent=85
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the divergence between sources within each language, and their 10 most overrepresented terms."""
    return audit_sources(
        _read_documents(spark, folder), min_docs=10, smoothing=2, top_terms=10
    )
