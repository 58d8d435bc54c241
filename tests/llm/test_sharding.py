import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows


def test_shards_are_contiguous_balanced_and_written_in_order(spark, tmp_path):
    rng = random.Random(1)
    sizes = [rng.choice([7, rng.randint(1, 300)]) for _ in range(2_000)]
    documents_df = make_documents_df(
        spark, enumerate("x" * size for size in sizes)
    ).repartition(5)

    sharded_df = assign_shards(documents_df, 7, F.octet_length("text"), ["doc_id"])

    expected = []
    shard_sizes = Counter()
    row_counts = Counter()
    for doc_id, size in enumerate(sizes):
        shard = int((shard_sizes.total() + size / 2) / (sum(sizes) / 7))
        expected.append((doc_id, shard, row_counts[shard], shard_sizes.total()))
        shard_sizes[shard] += size
        row_counts[shard] += 1
    assert collect_sorted_rows(sharded_df.drop("text")) == expected
    assert all(
        abs(size - sum(sizes) / 7) <= max(sizes) for size in shard_sizes.values()
    )
    assert "Python" not in get_physical_plan(sharded_df)

    write_shards(sharded_df, str(tmp_path / "shards"))
    shard_files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_ids = [
        doc_id
        for path in shard_files
        for doc_id in pq.ParquetFile(path).read()["doc_id"].to_pylist()
    ]
    assert written_ids == list(range(len(sizes)))


def test_assign_shards_handles_edge_cases(spark):
    rows = [(None, "ab"), (1, None), (2, "ab"), (2, "ab"), (3, "x" * 1_000_000)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "shard slot size row part offset"
    )

    sharded_df = assign_shards(documents_df, 5, F.octet_length("text"), ["doc_id"])

    assert collect_sorted_rows(sharded_df, "doc_id", "shard", "slot", "size") == [
        (1, 0, 0, "extra"),
        (2, 0, 1, "extra"),
        (2, 0, 2, "extra"),
        (3, 2, 0, "extra"),
        (None, 4, 0, "extra"),
    ]
    assert assign_shards(documents_df.limit(0), 5, F.lit(1), ["doc_id"]).isEmpty()


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    duplicates_df = make_documents_df(spark, [(1, "same")] * 900)

    sharded_df = assign_shards(duplicates_df, 3, F.octet_length("text"), ["doc_id"])

    assert collect_sorted_rows(sharded_df, "shard", "slot") == [
        divmod(index, 300) for index in range(900)
    ]
