"""Predefined corpus queries over a data directory containing ``documents``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from kerbsight.llm import recipe
from kerbsight.llm.frames import row_key
from kerbsight.llm.language import identify_languages, train_language_model
from kerbsight.llm.main_text import extract_main_text, train_extractor
from kerbsight.llm.minhash import MinHash
from kerbsight.llm.near_duplicates import find_near_duplicate_groups
from kerbsight.llm.neighbours import find_nearest_neighbours
from kerbsight.llm.personal_data import FORMATS, find_personal_data
from kerbsight.llm.ppm import score_ppm, train_ppm
from kerbsight.llm.repeats import remove_repeated_substrings
from kerbsight.llm.unigram import score_unigram, train_unigram
from kerbsight.sources.tables import table_location

EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, table))


def _is_held_out(n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on the pages whose markup provides labels."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = extract_main_text(pages, train_extractor(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's known-format PII spans, and list all spans, learned ones too."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: ~span["learned"])
    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, FORMATS),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), MinHash(shingle_words=4)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the curriculum, ordered by that position."""
    scheduled = recipe.apply_curriculum(read_corpus(spark, data_dir))
    n_sampled = (col("size") * size("positions")).alias("taken")
    mixture = scheduled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled,
        get("positions", 0).alias("position"),
    )
    return mixture.orderBy(asc_nulls_last("position"), "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _is_held_out(4))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its tokens."""
    return recipe.pack_for_training(read_corpus(spark, data_dir)).drop("phase", "ids")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the PPM and unigram models. A seventh of the documents are held out of training."""
    # Compute the row key before either model joins in its scores, to avoid shuffling the text.
    join_key = row_key("doc_id", "text").alias("row")
    docs = read_corpus(spark, data_dir).select(
        join_key, "doc_id", "text", _is_held_out(7).alias("held_out")
    )
    train_docs = docs.filter("NOT held_out")
    unigram_model = train_unigram(train_docs)
    unigram_scores = (
        score_unigram(docs, unigram_model)
        .select("row", "n_tokens", "n_known", "base_score")
        .distinct()
    )
    ppm_scores = score_ppm(docs, train_ppm(train_docs, lower_case=True))
    return ppm_scores.join(unigram_scores, "row").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_symbol",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 100 = 0"), embeddings, k=10
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte substrings, and a digest of the remainder."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_substrings(
        read_corpus(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
