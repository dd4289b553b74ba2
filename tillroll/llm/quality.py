"""Quality filtering by heuristics and similarity to trusted text, using only Spark SQL functions.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is estimated from
trusted documents and one from the whole corpus. A document's score is the mean log ratio of the
two over its n-grams (Xie et al., "Data Selection for Language Models via Importance Resampling",
2023). A fixed threshold replaces resampling, so results are deterministic.
"""

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import (
    broadcast_if_small,
    with_column_evaluated_once,
    has_word,
    select_id_and_text,
    let,
    words,
)
from tillroll.scratch import materialize, release

BUCKETS = 2**18

# Log ratios are stored as fixed-point integers so their sum is independent of aggregation order.
_SCALE = 1_000_000


def evaluate_quality(
    docs: DataFrame,
    log_ratios: DataFrame,
    threshold: float = -0.05,
    min_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the :func:`text_statistics` and three quality columns for each row.

    ``base_failed`` flags text that is too short or too repetitive. ``log_ratio`` is the score in
    nats per n-gram, based on the output of :func:`fit_log_ratios`. ``kept`` is true if the text
    passes the heuristics and scores at least ``threshold``. Null or blank text has no words, gets
    a null score and is not kept. Duplicate rows and rows with a null id each produce their own
    output row. Other columns are ignored.
    """
    df = select_id_and_text(docs, F.xxhash64("text").alias("text_hash"))
    df = _compute_statistics(df, "doc_id", "text_hash", "words")
    stat_cols = df.columns[3:]
    ratios = _to_lookup_array(log_ratios)
    ratio_sum = F.sum(ratios[F.col("unigram")] + ratios[F.col("bigram")])
    # Duplicate rows collapse into one group, so use the group size to restore the row count.
    num_copies = F.count("*") / F.greatest(F.first("n_words"), F.lit(1))
    scored = (
        _ngram_buckets(df)
        .groupBy("doc_id", "text_hash")
        .agg(
            *(F.first(name).alias(name) for name in stat_cols),
            F.try_divide(ratio_sum, 2 * _SCALE * F.count("word")).alias("log_ratio"),
            num_copies.cast("int").alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeated > max_repeated_percent * n_words
    )
    is_kept = ~base_failed & (F.col("log_ratio") >= threshold).eqNullSafe(True)
    flag_cols = (base_failed.alias("base_failed"), is_kept.alias("kept"))
    return scored.select("doc_id", *stat_cols, *flag_cols, "log_ratio")


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, smoothing: float = 30.0
) -> DataFrame:
    """Return ``(bucket, ratio)``, the scaled log likelihood ratio of trusted text to all ``docs``.

    ``trusted`` holds the ``doc_id`` of high-quality documents. Both distributions count every
    n-gram of their documents. ``smoothing`` is added to each trusted count, and proportionally to
    each corpus count, so that good text is not penalized for rare n-grams that happen to be missing
    from the trusted set. All ratios are zero if there is no trusted text.
    """
    ids = materialize(
        trusted.select("doc_id", F.lit(True).alias("is_trusted")).distinct(), "ids"
    )
    labeled = select_id_and_text(docs).join(broadcast_if_small(ids), "doc_id", "left")
    counts = (
        _ngram_buckets(
            labeled.select("is_trusted", words(F.col("text")).alias("words"))
        )
        .filter(F.col("word").isNotNull())
        .select("is_trusted", F.explode(F.array("unigram", "bigram")).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("is_trusted").alias("trusted"), F.count("*").alias("raw"))
    )
    with _expanded_agg_hash_map(docs.sparkSession):
        counts = materialize(counts, "ngram-counts")
    release(ids)
    trusted_fraction = counts.agg(F.sum("trusted") / F.sum("raw")).first()[0] or 0.0
    ratio = F.log(
        (F.col("trusted") + smoothing) / (F.col("raw") * trusted_fraction + smoothing)
    )
    return counts.select("bucket", F.rint(ratio * _SCALE).cast("int").alias("ratio"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and five counts per row, all zero for null or blank text.

    The counts are ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
    (lines that contain a word and duplicate an earlier line) and ``n_repeat_words`` (words covered
    by a trigram that occurs more than once in the text).
    """
    return _compute_statistics(select_id_and_text(docs), "doc_id")


def _compute_statistics(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    words_col = F.col("words")
    df = with_column_evaluated_once(df, "words", words(text))
    df = with_column_evaluated_once(df, "windows", _hash_trigrams(words_col))
    stats = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.array_join(words_col, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(words_col, F.col("windows")),
    }
    stat_cols = (expr.cast("long").alias(name) for name, expr in stats.items())
    lines = F.filter(F.split(text, "\n"), has_word)
    return df.withColumn("lines", lines).select(*passthrough_cols, *stat_cols)


def _hash_trigrams(words_col: Column) -> Column:
    """Return a 32-bit hash of each word trigram."""

    def hash_trigram(word: Column, position: Column) -> Column:
        return F.hash(F.concat(word, words_col[position + 1], words_col[position + 2]))

    return F.transform(
        F.slice(words_col, 1, F.greatest(F.size(words_col) - 2, F.lit(0))), hash_trigram
    )


def _repeated_words(words_col: Column, hashes: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Only trigrams that share a hash are compared as strings. Few do, and in most texts none.
    """

    def find_candidates(sorted_keys: Column) -> Column:
        def has_duplicate_hash(key: Column, i: Column) -> Column:
            adjacent_hashes = (
                F.shiftright(F.get(sorted_keys, i + step), 32) for step in (-1, 1)
            )
            return F.shiftright(key, 32).isin(*adjacent_hashes)

        return F.sort_array(
            F.transform(F.filter(sorted_keys, has_duplicate_hash), get_trigram)
        )

    def get_trigram(key: Column) -> Column:
        position = key.bitwiseAND(2**32 - 1).cast("int")
        trigram = F.concat_ws(" ", *(words_col[position + step] for step in range(3)))
        return F.struct(trigram.alias("run"), position.alias("position"))

    def count_covered_words(candidates: Column) -> Column:
        def is_repeated(candidate: Column, i: Column) -> Column:
            return candidate["run"].isin(
                *(F.get(candidates, i + step)["run"] for step in (-1, 1))
            )

        starts = F.filter(candidates, is_repeated)["position"]
        positions = F.transform(
            starts, lambda start: F.array(start, start + 1, start + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    # Pack the hash and position into one long, which is much cheaper to sort than a struct.
    keys = F.transform(
        hashes, lambda h, position: F.shiftleft(h.cast("long"), 32) + position
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(keys), find_candidates), count_covered_words)
    )


def _ngram_buckets(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``word``, or one row with a null word if there are none.

    ``unigram`` is the hash bucket of the word, and ``bigram`` that of the word and the next one.
    """
    other_cols = df.drop("words").columns
    pairs = F.arrays_zip("words", F.slice("words", 2, F.size("words")))
    word_hash = F.xxhash64("word")
    hashes = {"unigram": word_hash, "bigram": F.xxhash64(word_hash, "next_word")}
    buckets = (
        h.bitwiseAND(BUCKETS - 1).cast("int").alias(name) for name, h in hashes.items()
    )
    exploded = df.select(*other_cols, F.inline_outer(pairs).alias("word", "next_word"))
    return exploded.select(*other_cols, "word", *buckets)


def _to_lookup_array(log_ratios: DataFrame) -> Column:
    """Return the ratios as a fixed-size array indexed by bucket, which is cheaper than a join."""
    all_buckets = log_ratios.sparkSession.range(BUCKETS).toDF("bucket")
    entries = F.collect_list(F.struct("bucket", F.zeroifnull("ratio").alias("ratio")))
    return (
        all_buckets.join(log_ratios, "bucket", "left")
        .agg(F.sort_array(entries).ratio)
        .scalar()
    )


@contextlib.contextmanager
def _expanded_agg_hash_map(spark: SparkSession) -> Iterator[None]:
    """Temporarily size the codegen hash map to fit every bucket, halving the aggregation cost."""
    overrides = {
        "spark.sql.codegen.aggregate.map.twolevel.enabled": "true",
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(
            BUCKETS.bit_length()
        ),
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
