"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a whole table.

They read ``documents``, ``labels`` and ``embeddings`` from the data directory, and tokenizer files
from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.errors import ConfigurationError
from tillroll.llm import (
    languages,
    lines,
    near_copies,
    packing,
    passages,
    pieces,
    quality,
    scoring,
    search,
    toxicity,
)
from tillroll.llm.corpus import with_column_evaluated_once, configure_session

PIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Configure the session and read a Parquet table from the data directory."""
    configure_session(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {filename}."
        )
    return os.path.join(directory, filename)


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.ClassifierChain:
    """Fit a classifier chain that predicts ``spam`` (low quality) and then ``toxic``."""
    categories = labels.select("doc_id", (1 - F.col("quality")).alias("spam"), "toxic")
    return toxicity.fit_chain(docs, categories, ["spam", "toxic"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities, and whether it is flagged toxic."""
    docs = read_table(spark, data_dir, "documents")
    chain = fit_toxicity_chain(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", toxicity.category_probabilities("text", chain).alias("found")
    )
    return scored.select(
        "doc_id",
        (F.col("found.toxic") >= 0.5).alias("toxic"),
        F.col("found.toxic").alias("toxic_probability"),
        F.col("found.spam").alias("spam_probability"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filters."""
    docs = read_table(spark, data_dir, "documents")
    trusted = read_table(spark, data_dir, "labels").filter(F.col("quality") == 1)
    return quality.evaluate_quality(docs, quality.fit_log_ratios(docs, trusted))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents as a test set."""
    docs = read_table(spark, data_dir, "documents")
    identifier = languages.fit_identifier(docs.filter(~_is_held_out(5)))
    predictions = languages.identify_languages(docs, identifier)
    return predictions.select("doc_id", _is_held_out(5), *predictions.columns[1:])


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a subword segmentation of each document and check that it decodes losslessly."""
    model = pieces.PieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_column_evaluated_once(
        docs, "ids", pieces.sample_pieces("text", "doc_id", model)
    ).select(
        "doc_id",
        "ids",
        F.zeroifnull(F.array_size("ids")).cast("long").alias("n_pieces"),
        pieces.decode_pieces("ids", model).eqNullSafe(F.col("text")).alias("lossless"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th vector by inner product, after quantizing to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").filter(
        search.is_finite(F.col("embedding"))
    )
    quantized = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    return search.find_top_k_matches(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability, holding out 10% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = scoring.fit_language_model(docs.filter(~_is_held_out(10)))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scoring.score_texts(docs, model).select(
        "doc_id",
        _is_held_out(10),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip duplicate passages of 200+ bytes and return removal counts and a hash of the rest."""
    return passages.strip_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
bytes AS (
    SELECT doc_id, place, data[place:place] AS byte, data[place:place + 199] AS ahead
    FROM (SELECT *, unnest(range(1, octet_length(data) + 1)) AS place FROM texts)
), starts AS (
    SELECT doc_id, place, byte,
        octet_length(ahead) = 200 AND count(*) OVER (PARTITION BY ahead) > 1 AS repeats
    FROM bytes
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS gone
    FROM starts
), marked AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT gone), '')))
        AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    clusters = near_copies.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines from each document and report the earlier lines they match."""
    return lines.strip_similar_lines(read_table(spark, data_dir, "documents"))


def training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and pack them into sequences of up to 4096 token ids."""
    return packing.pack_sequences(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and checksum of each document chunk. Each chunk fills one sequence."""
    return training_sequences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "bucket",
    )


def _is_held_out(modulus: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == 0
    ).alias("held_out")
