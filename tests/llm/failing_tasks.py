"""Run the pipeline in a separate session, injecting task failures to trigger Spark retries."""

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from tillroll.session import build_session

_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
}


def run_with_failures(data_dir: str) -> tuple[pa.Table, int]:
    """Return the output sequences and the number of retried tasks. Call this in a new process.

    Each ``mapInArrow`` task fails on its first attempt, after yielding all of its rows.
    """
    spark = build_session("local[4, 2]", _SPARK_CONF)
    spark.sparkContext.setLogLevel("OFF")
    retry_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = DataFrame.mapInArrow

    def failing_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("stopped by the test")
            retry_count.add(1)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    DataFrame.mapInArrow = failing_map_in_arrow
    try:
        return corpus_pipeline.run(spark, data_dir).toArrow(), retry_count.value
    finally:
        spark.stop()
