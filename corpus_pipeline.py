"""Five-stage pipeline that turns raw documents into token sequences for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns. Null and empty texts pass through and are
encoded as a single end-of-document token. From the second stage on, rows with a null id are
dropped and the rest are deduplicated by id.
"""

import argparse
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import lines, near_copies, packing, passages, toxicity
from tillroll.llm.corpus import configure_session
from tillroll.llm.queries import read_table, fit_toxicity_chain, training_sequences
from tillroll.operators.relational import union_by_name
from tillroll.scratch import cleanup_scratch, materialize, release
from tillroll.session import build_session
from tillroll.sources.files import read_marker, write_marker

log = logging.getLogger(__name__)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labels in ``sf_dir``."""
    training_docs, labels = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, fit_toxicity_chain(training_docs, labels))


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop any documents left empty as a result."""
    configure_session(spark)
    return _update_n_chars(lines.drop_similar_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    configure_session(spark)
    return near_copies.drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes and drop documents left empty as a result."""
    configure_session(spark)
    return _update_n_chars(passages.drop_repeated_passages(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences with power-of-two lengths."""
    configure_session(spark)
    return training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_similar_lines),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    superseded = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(*superseded)
        superseded = [docs]
    return docs


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``work_dir`` and skip completed stages.

    An interrupted job resumes after its last completed stage, unless an input file has changed
    since. Each attempt writes to a new subdirectory, and nothing in ``work_dir`` is deleted.
    """
    docs, labels = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    checkpoint_dir = f"{work_dir}/input-{_fingerprint_input_files(docs, labels):016x}"
    for name, stage in STAGES:
        marker_path = f"{checkpoint_dir}/{name}.done"
        if not (attempt_id := read_marker(spark, marker_path)):
            attempt_id = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{attempt_id}")
            write_marker(spark, marker_path, attempt_id)
        docs = spark.read.parquet(f"{checkpoint_dir}/{attempt_id}")
        if log.isEnabledFor(logging.INFO):
            log.info("%s gave %d rows", name, docs.count())
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages and write the sequences partitioned by length bucket."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--work-dir", help="keep each stage here; give it again to resume"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        if args.work_dir:
            sequences = resume(spark, args.data_dir, args.work_dir)
        else:
            sequences = run(spark, args.data_dir)
        packing.write_buckets(sequences, args.output)
    finally:
        cleanup_scratch(spark)


def _fingerprint_input_files(*dfs: DataFrame) -> int:
    """Hash the path, size and mtime of each file that has rows, without reading data columns."""
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    file_hashes = union_by_name(
        df.select(F.xxhash64(*metadata_cols).alias("file")) for df in dfs
    )
    return (file_hashes.distinct().agg(F.bit_xor("file")).first()[0] or 0) % 2**64


def _update_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
