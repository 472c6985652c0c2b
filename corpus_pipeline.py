"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py TABLES OUTPUT``.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve their input columns, regardless of column names.

Every stage drops rows with a null ``doc_id`` and deduplicates on ``doc_id``, keeping the row with the
greatest text. Null text is treated as empty, a null language or source is treated as a regular value,
texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, struct

from stormkin.llm.exact_dedup import exact_copies
from stormkin.llm.frames import (
    build_and_materialize,
    materialize_ids,
    deduplicate_by_id,
)
from stormkin.llm.jaccard_join import find_jaccard_components
from stormkin.llm.language import UNDETERMINED, fit_language_model, identify_languages
from stormkin.llm.mixing import (
    sample_mixture,
    fit_mixture,
    explode_copies,
    with_words_and_topic,
)
from stormkin.llm.packing import pack_by_retrieval, explode_pieces
from stormkin.llm.queries import MIX_TARGETS
from stormkin.llm.tokens import Vocabulary
from stormkin.scratch import materialize
from stormkin.session import build_session, enable_progress_logging
from stormkin.sources.paths import SharedPath
from stormkin.sources.tables import read_table, write_table

# A document needs one language that accounts for at least half of its letters.
MIN_LANGUAGE_SCORE = 0.5


def _wrap_rows_in_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate, then select ``columns`` and a ``row`` struct that protects the input from name collisions."""
    return deduplicate_by_id(docs).select(*columns, struct("*").alias("row"))


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = materialize_ids(excluded_docs.select("doc_id"))
    return (
        deduplicate_by_id(docs)
        .join(excluded_ids.for_join(), "doc_id", "left_anti")
        .to(docs.schema)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident language prediction, and fill in missing languages.

    The model is fitted on documents that have a language label; if there are none, the result is empty.
    """
    rows = _wrap_rows_in_struct(docs, "text", "lang")
    predictions = identify_languages(rows, fit_language_model(rows))
    accepted = predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    labelled_row = col("row").withField("lang", coalesce("lang", "lang_pred"))
    return accepted.select(labelled_row.alias("row")).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ID."""
    return _exclude_documents(
        docs,
        build_and_materialize(
            spark, lambda: exact_copies(docs).filter("NOT kept").select("doc_id")
        ),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8, five-word shingles), keeping each component's smallest ID."""
    components = find_jaccard_components(docs, shingle_words=5, threshold=0.8)
    return _exclude_documents(docs, components.filter("component_id <> doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample about half of the words, without replacement, to match the target source, language and topic mix."""
    rows = with_words_and_topic(
        _wrap_rows_in_struct(docs, "doc_id", "text", "source", "lang")
    ).drop("text")
    return explode_copies(sample_mixture(rows, fit_mixture(rows, MIX_TARGETS))).select(
        "row.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per piece with its token IDs."""
    return explode_pieces(pack_by_retrieval(docs, Vocabulary.load())).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads its input from Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder to write, which must not exist")
    args = parser.parse_args()
    enable_progress_logging()
    spark = build_session("stormkin corpus pipeline")
    SharedPath(spark, args.output).require_unused()
    write_table(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
