"""Predefined corpus queries over a directory of Parquet tables; each takes ``(spark, data_dir)``.

Each query applies one operator to a whole table and returns one row per document, vector or piece. Where
the result can be expressed in SQL, the equivalent DuckDB statement follows the query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from stormkin.llm.embedding_dedup import find_cosine_components
from stormkin.llm.exact_dedup import exact_copies
from stormkin.llm.frames import materialize_ids, is_held_out
from stormkin.llm.jaccard_join import find_jaccard_components
from stormkin.llm.language import fit_language_model, identify_languages
from stormkin.llm.mixing import (
    TemperedTarget,
    sample_mixture,
    fit_mixture,
    with_words_and_topic,
)
from stormkin.llm.packing import pack_by_retrieval, explode_pieces
from stormkin.llm.substring_dedup import remove_repeated_passages
from stormkin.llm.token_store import write_token_store
from stormkin.llm.tokens import Vocabulary
from stormkin.llm.toxicity import fit_toxicity, score_toxicity
from stormkin.scratch import new_scratch_path
from stormkin.sources.tables import read_table

# Sources are rebalanced most strongly; languages and topics move only slightly towards uniform.
MIX_TARGETS = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.8),
    "topic": TemperedTarget(0.8),
}


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labelled, non-held-out documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", "toxic")
    )
    model = fit_toxicity(
        docs.join(materialize_ids(labels.dropna().distinct()).for_join(), "doc_id")
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans with a model trained on the non-held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by identical text and mark the largest id in each group as kept."""
    return exact_copies(read_table(spark, data_dir, "documents")).withColumnRenamed(
        "digest", "text_sha256"
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW equals AS (PARTITION BY coalesce(text, ''))"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.9 on three-word shingles."""
    return find_jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS shingle
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n_shingles + y.n_shingles - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that also appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.93 within its label."""
    return find_cosine_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, label_col="label"
    )


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])),
links AS (
    SELECT a.vec_id AS a, b.vec_id AS b FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
      AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END),
reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reach JOIN links ON a = reached)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(reached) AS component_id,
       vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and outcome, downweighting large sources, languages and topics."""
    docs = with_words_and_topic(read_table(spark, data_dir, "documents"))
    mixture = fit_mixture(docs, MIX_TARGETS)
    sampled = sample_mixture(docs.select("doc_id", *MIX_TARGETS, "n_tokens"), mixture)
    return sampled.withColumns(
        {"kept": col("copies") > 0, "target_gap": lit(mixture.gap)}
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents with their lexical neighbours into 2048-token sequences and return one row per piece."""
    pieces = explode_pieces(
        pack_by_retrieval(read_table(spark, data_dir, "documents"), Vocabulary.load())
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each one's position and token id CRC-32."""
    output_dir = output or new_scratch_path(spark, "tokens")
    store = write_token_store(
        read_table(spark, data_dir, "documents"), output_dir, Vocabulary.load()
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
