"""Pipeline from raw documents to packed training sequences: language ID, quality rules, near-dedup and packing.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. The three
filters return rows unchanged, with all their columns, and empty input produces empty output. Long texts are
never truncated: the filters evaluate the full text, and packing splits it into as many chunks as needed.
"""

from collections.abc import Callable, Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.inputs import repartition_if_small, read_corpus
from tallyloom.llm.language import LanguageModel, drop_unidentified, fit_language_model
from tallyloom.llm.packing import assemble_sequences, pack_documents
from tallyloom.llm.quality import drop_low_quality
from tallyloom.llm.queries import build_packing_manifest
from tallyloom.llm.sharding import assign_shards, write_shards
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.session import save_step, scratch_scope


def filter_by_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents written in one of ``languages``, which defaults to all languages known to ``model``.

    If no model is given, one is fitted on the rows labelled with ``lang``. If there are no labels, or no such
    column, any text containing a letter is kept. Null texts and texts without letters are dropped. Rows with
    a null ``lang`` or id are classified normally, and duplicate rows are all kept or all dropped.
    """
    docs = repartition_if_small(docs)
    return drop_unidentified(
        docs, model or fit_language_model(docs), languages=languages
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, highly repetitive or likely junk, including their duplicates."""
    return drop_low_quality(repartition_if_small(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each cluster."""
    return drop_near_duplicates(
        repartition_if_small(docs), shingle_words=3, max_distance=2
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's chunks to sequences of 1,024 tokens. Null text is treated as empty."""
    return build_packing_manifest(repartition_if_small(docs))


STAGES = [
    ("language_id", filter_by_language),
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("packing", pack_sequences),
]


def _apply_stages(
    stages: Iterable[Callable[..., DataFrame]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_corpus(spark, sf_dir, "documents")
    for stage in stages:
        docs = save_step(stage(spark, docs, sf_dir), replaces=docs)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory.

    A stage's output is deleted once the next is written, so at most two copies of the corpus are stored there.
    """
    return _apply_stages((stage for _, stage in STAGES), spark, sf_dir)


def write_sequences(
    spark: SparkSession,
    sf_dir: str,
    output_path: str,
    num_shards: int,
    model: LanguageModel | None = None,
    languages: Collection[str] | None = None,
) -> None:
    """Filter ``documents`` as in ``run``, then write the packed token sequences to balanced shards.

    Pass a ``model`` from ``fit_language_model`` to process unlabelled data such as a raw crawl.
    """
    language_filter = partial(filter_by_language, model=model, languages=languages)
    with scratch_scope(spark):
        docs = _apply_stages(
            [language_filter, filter_by_quality, deduplicate_documents], spark, sf_dir
        )
        sequences = save_step(
            assemble_sequences(pack_documents(repartition_if_small(docs))),
            replaces=docs,
        )
        write_shards(
            assign_shards(sequences, num_shards, key="sequence_id"), output_path
        )
