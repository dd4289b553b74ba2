"""Tests that jobs keep shuffle volume low without changing their results."""

import itertools
import random
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyarrow import parquet

from tests.support import assert_same_rows, delivered, create_df, line
from tillroll.operators import deliveries, key_sets, overlaps
from tillroll.operators.cleaning import clean_lines, clean_lines_minimal_shuffle
from tillroll.plans.cleaning import store_clean_table
from tillroll.plans.compaction import compact
from tillroll.plans.tables import CLEAN
from tillroll.schemas import DELIVERED_LINES_SCHEMA, LINE_COLUMNS
from tillroll.scratch import materialize


def _generate_lines() -> list[tuple]:
    """Generate 20-line invoices spanning three months, with random synthetic product names."""
    rng = random.Random(1)
    product_names = [rng.randbytes(20).hex() for _ in range(1000)]
    lines = []
    for n in range(1000):
        time = datetime(2024, 1, 1) + timedelta(hours=2 * n)
        customer_id = str(n % 200) if n % 3 else None
        for code in rng.sample(range(1000), 20):
            item_fields = str(code), product_names[code], rng.randint(1, 20)
            lines.append(
                line(str(n), *item_fields, time, f"{code % 50 + 1}.00", customer_id)
            )
    return lines


LINES = _generate_lines()
RAW_LINES = LINES + LINES[::100]
CORRECTIONS = [row[:3] + (99,) + row[4:] for row in LINES[::1000]]


@pytest.fixture(scope="module")
def raw(spark):
    return materialize(create_df(spark, RAW_LINES), "raw")


@pytest.fixture
def corrections(spark):
    return create_df(
        spark,
        [delivered(1, "2024-05-01", row) for row in CORRECTIONS],
        DELIVERED_LINES_SCHEMA,
    )


@pytest.fixture
def shuffles(spark, raw, settings) -> Callable:
    """Run an action and return its shuffle size, relative to a full shuffle of `raw`, and its result."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    local_dir = Path(spark.sparkContext.getConf().get("spark.local.dir"))

    def measure_shuffle_bytes(action: Callable) -> tuple[int, object]:
        existing_files = set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))
        result, total_bytes = action(), 0
        for path in set(local_dir.glob("blockmgr-*/*/shuffle_*.data")) - existing_files:
            try:
                total_bytes += path.stat().st_size
            except FileNotFoundError:
                continue
        return total_bytes, result

    repartitioned_df = raw.repartition(4, *LINE_COLUMNS)
    baseline_bytes, _ = measure_shuffle_bytes(repartitioned_df.collect)

    def measure_shuffle_ratio(action: Callable) -> tuple[float, object]:
        total_bytes, result = measure_shuffle_bytes(action)
        return total_bytes / baseline_bytes, result

    return measure_shuffle_ratio


def test_saturated_bloom_filter_does_not_change_results(spark, raw, monkeypatch):
    monkeypatch.setattr(key_sets, "_MOST_BLOCKS", 1)
    keys = key_sets.KeySet(create_df(spark, [(None,), *zip(range(150))], "id long"))
    df = create_df(spark, [(None,), *zip(range(1000))], "id long")
    assert_same_rows(keys.matching(df), zip(range(150)))
    assert_same_rows(keys.others(df), [(None,), *zip(range(150, 1000))])
    assert_same_rows(keys.matching(df.selectExpr("int(id) AS id")), zip(range(150)))
    assert_same_rows(clean_lines_minimal_shuffle(raw), clean_lines(raw))


@pytest.mark.parametrize("min_shared", [1, 3])
def test_overlaps_are_exact_for_rare_and_frequent_members(
    spark, monkeypatch, min_shared
):
    monkeypatch.setattr(overlaps, "_MOST_FREQUENT", 50)
    rng = random.Random(2)
    sizes = [rng.choice([2, 3, 4, 5, 6, 6, 30]) for _ in range(150)]
    groups = [
        sorted({int(90 * rng.random() ** 2) for _ in range(size)}) for size in sizes
    ]
    member_counts = Counter(itertools.chain(*groups))
    pair_counts = Counter(
        pair for group in groups for pair in itertools.combinations(group, 2)
    )
    memberships = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    assert_same_rows(
        overlaps.overlapping_members(
            create_df(spark, memberships, "a int, b int"), min_shared, 6
        ),
        [
            (a, b, n, member_counts[a], member_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_shared
        ],
    )


@pytest.fixture
def shuffled_bytes(spark) -> Callable[[Callable], int]:
    """Measure an action's shuffle bytes by polling, since Spark may delete shuffle files mid-run."""
    local_dir = Path(spark.sparkContext.getConf().get("spark.local.dir"))
    pattern = "blockmgr-*/*/shuffle_*.data"

    def measure_shuffle_bytes(action: Callable) -> int:
        existing_files = set(local_dir.glob(pattern))
        file_sizes = {}
        done = False
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(action)
            while not done:
                done = bool(wait([future], timeout=0.01).done)
                for path in set(local_dir.glob(pattern)) - existing_files:
                    with suppress(FileNotFoundError):
                        file_sizes[path] = path.stat().st_size
        future.result()
        return sum(file_sizes.values())

    return measure_shuffle_bytes
