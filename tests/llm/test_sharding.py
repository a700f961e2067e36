import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from curbline.llm import sharding
from curbline.llm.gap_tree import GapTree
from curbline.llm.queries import balanced_shards
from curbline.llm.sharding import (
    best_fit_decreasing,
    target_shard_size,
    compute_document_sizes,
)
from tests.comparing import to_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

SIZES = st.lists(st.integers(1, 60), max_size=200)


def naive_shard_loads(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidates = [
            shard for shard, load in enumerate(loads) if load + size <= capacity
        ]
        if candidates:
            loads[max(candidates, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return loads


def get_planned_loads(runs, num_shards=0):
    loads = Counter(dict.fromkeys(range(num_shards), 0))
    for run in runs:
        loads[run.shard] += run.size * (run.stop - run.first)
    return [load for _, load in sorted(loads.items())]


def validate_shard_loads(sharded_df):
    """Assert that shard IDs and slots are contiguous from 0 and return the bytes per shard."""
    sizes_by_shard = defaultdict(list)
    for shard, slot, size in to_sorted_rows(sharded_df, "shard", "slot", "size"):
        assert slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    assert list(sizes_by_shard) == list(range(len(sizes_by_shard)))
    return [sum(sizes) for sizes in sizes_by_shard.values()]


@given(SIZES, st.integers(1, 100))
@settings(deadline=None, database=None, derandomize=True)
def test_histogram_packing_matches_per_group_packing(sizes, capacity):
    runs = best_fit_decreasing(Counter(sizes), capacity)
    assert get_planned_loads(runs) == naive_shard_loads(sizes, capacity)


@given(SIZES, st.integers(1, 30))
@settings(deadline=None, database=None, derandomize=True)
def test_shard_skew_is_bounded_by_largest_group(sizes, num_shards):
    histogram = Counter(100 * size for size in sizes)
    loads = get_planned_loads(
        best_fit_decreasing(
            histogram, target_shard_size(histogram, num_shards), num_shards
        ),
        num_shards,
    )
    assert (len(loads), sum(loads)) == (num_shards, 100 * sum(sizes))
    assert max(loads) - min(loads) <= max(histogram, default=0)


def test_gap_tree_stays_balanced_on_sorted_input():
    tree = GapTree()
    for gap in range(5000):
        tree.add(gap, 0)
    assert tree.pop_widest() == (4999, 0)
    assert all(tree.pop_tightest(10) == (gap, 0) for gap in range(10, 4999))
    assert tree.pop_tightest(10) is None


def test_shard_by_capacity_matches_naive_best_fit_decreasing(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_text(n % 150, n % 150 // 3) for n in range(200)],
        "x" * (2**20 - 8),
    ]
    texts += [f"{n:04}" for n in range(3000)]
    doc_ids = [None, None, 5, 5, *range(10, len(texts) + 6)]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_ids), "shard", "size", "lane", "rank", "row"
    )
    sharded_df = sharding.shard_by_capacity(compute_document_sizes(docs_df), 1000)
    group_sizes = [
        (len(text.encode()) + 8) * n
        for text, n in Counter(t or "" for t in texts).items()
    ]
    assert validate_shard_loads(sharded_df) == naive_shard_loads(group_sizes, 1000)
    assert len(set(to_sorted_rows(sharded_df, "group", "shard"))) == len(group_sizes)
    assert set(to_sorted_rows(sharded_df, "lane", "rank", "row")) == {("clash",) * 3}


def test_hot_group_gets_dedicated_shard_and_files_preserve_slot_order(spark, tmp_path):
    rng = random.Random(0)
    docs_df = documents(
        spark, [generate_text(n, rng.randrange(99)) for n in range(600)]
    )
    group_key = when(col("doc_id") >= 200, col("doc_id"))
    sharded_df = sharding.shard_evenly(compute_document_sizes(docs_df, group_key), 5)
    hot_load, *other_loads = validate_shard_loads(sharded_df)
    assert (
        hot_load > 1.5 * max(other_loads) and max(other_loads) - min(other_loads) < 50
    )
    resharded_df = sharding.shard_evenly(
        compute_document_sizes(docs_df.repartition(3), group_key), 5
    )
    assert to_sorted_rows(resharded_df) == to_sorted_rows(sharded_df)

    sharding.write_shards(docs_df, sharded_df, str(tmp_path / "out"))
    written = pq.read_table(sorted(tmp_path.glob("out/shard=0/*.parquet")))
    assert (
        written["slot"].to_pylist()
        == sorted(written["doc_id"].to_pylist())
        == list(range(200))
    )


def test_empty_input_produces_no_shards(spark):
    assert (
        to_sorted_rows(
            sharding.shard_evenly(compute_document_sizes(documents(spark, [])), 24)
        )
        == []
    )


def test_sample_documents_produce_balanced_shards(spark, medium_dir):
    sharded_df = balanced_shards(spark, medium_dir)
    loads = validate_shard_loads(sharded_df)
    assert len(loads) == 24 and max(loads) < 1.01 * min(loads)
    texts = sorted(
        (r["doc_id"], r["text"].encode())
        for r in read_stored_rows(medium_dir, "documents")
    )
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts]
    assert to_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == expected
    assert len(set(to_sorted_rows(sharded_df, "text_crc32", "shard"))) == len(
        {text for _, text in texts}
    )
