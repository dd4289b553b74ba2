"""Corpus preparation helpers and column functions shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import apply_planning_defaults, set_conf_defaults

MAX_BROADCAST_IDS = 2_000_000

_OTHER_WHITE_SPACE = "\t\n\x0b\x0c\r"

# These settings limit memory and disk usage and never affect results.
_TEXT_SETTINGS = {
    # A Python worker holds one batch and its results in memory at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Delete a step's shuffle files once it is materialized, without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def configure_session(spark: SparkSession) -> None:
    """Apply session defaults suited to long texts, without overriding explicit settings."""
    apply_planning_defaults(spark)
    set_conf_defaults(spark, _TEXT_SETTINGS)


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only an operator's input columns, to avoid name collisions with its internal ones."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Rows with a null id cannot be referenced and are dropped. Among rows that share an id, the one
    whose text sorts last is kept. If the ids are already unique, the check scans only that column.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs_with_id
    row = F.struct("*")
    keyed_rows = docs_with_id.select(
        "doc_id", row.alias("row"), F.struct("text", F.to_json(row)).alias("order")
    )
    return (
        keyed_rows.groupBy("doc_id")
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )


def sample_by_doc_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, based on a hash of ``doc_id``."""
    return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized, narrow DataFrame if it has few rows, to avoid shuffling texts."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_IDS else df


def apply_text_removals(
    docs: DataFrame, removals: DataFrame, remove_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace each text with ``remove_fn(text, removal)``, given ``(doc_id, removal)`` rows.

    Documents without a removal are unchanged. The others are dropped if no words remain.
    """
    packed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    joined = packed_docs.join(removals.toDF("doc_id", "cut"), "doc_id", "left")
    cleaned = with_column_evaluated_once(
        joined, "text", remove_fn(F.col("row.text"), F.col("cut"))
    )
    should_keep = F.col("cut").isNull() | has_word(F.col("text"))
    row = F.col("row").withField("text", F.col("text"))
    return cleaned.filter(should_keep).select(row.alias("row")).select("row.*")


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that the optimizer cannot inline into filters or higher-order functions."""
    return df.withColumn(name, F.explode(F.array(value)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a higher-order function uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Split a text into words on ASCII whitespace. A null text yields an empty array."""
    normalized = F.coalesce(text, F.lit(""))
    # Splitting on a single character avoids a regex, which saves more than these replacements cost.
    for character in _OTHER_WHITE_SPACE:
        normalized = F.replace(normalized, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def has_word(text: Column) -> Column:
    """Check whether a text contains any character other than ASCII whitespace."""
    return text.rlike(f"[^ {_OTHER_WHITE_SPACE}]")
