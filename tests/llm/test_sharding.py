import zlib
from collections import defaultdict

import pyarrow.parquet as pq

from eventlake.llm.sharding import assign_shards, document_shards, write_shards
from tests.helpers import assert_rows, make_df, read_table_rows
from tests.llm.corpora import TEXTS_SCHEMA, generate_text, make_texts_df


def get_validated_shard_sizes(rows) -> list[int]:
    """Assert that shard and slot numbers are contiguous from 0, then return each shard's size in bytes."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return [sum(row.size for row in shard_rows) for shard_rows in shards.values()]


def test_assigns_all_documents_to_balanced_shards(spark, sample):
    rows = document_shards(spark, sample).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(sample, "documents")
    }
    assert_rows(
        [row[:4] for row in rows],
        [
            (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
            for doc_id, text in texts.items()
        ],
    )
    sizes = get_validated_shard_sizes(rows)
    assert len(sizes) == 40
    assert max(abs(size - sum(sizes) / 40) for size in sizes) <= max(
        row.size for row in rows
    )


def test_splits_hot_key_and_colocates_small_duplicate_groups(spark):
    texts = [
        generate_text(n // 2, 1 + n // 2 % 40) + f" {n // 2}" for n in range(6000)
    ] + [generate_text(0, 20)] * 3000
    rows = assign_shards(make_texts_df(spark, texts), 8).collect()
    sizes = get_validated_shard_sizes(rows)
    assert len(sizes) == 8 and max(sizes) < 1.06 * min(sizes)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        generate_text(0, 20)
    ]


def test_shard_assignment_is_independent_of_partitioning(spark):
    docs_df = make_texts_df(spark, [generate_text(n, n % 30) for n in range(300)])
    assert_rows(
        assign_shards(docs_df, 5, 4),
        assign_shards(docs_df.repartition(7), 5, 4).toArrow(),
    )


def test_oversized_document_leaves_no_empty_shards(spark):
    rows = assign_shards(
        make_texts_df(spark, ["é" * 1_000_000, *map(str, range(20))]), 6
    ).collect()
    assert len(get_validated_shard_sizes(rows)) == 6
    assert max(row.size for row in rows) == 2_000_016


def test_fewer_rows_than_shards_with_nulls_and_duplicates(spark):
    rows = assign_shards(
        make_df(spark, [(None, None), (None, None), (1, ""), (1, "a")], TEXTS_SCHEMA),
        10,
    ).collect()
    assert sorted(get_validated_shard_sizes(rows)) == [16, 17, 32]


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        make_texts_df(spark, [generate_text(n, 9) for n in range(60)]),
        str(tmp_path / "shards"),
        3,
        ranges_per_shard=4,
    )
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert len(slots_per_file) == 3 and sum(map(len, slots_per_file)) == 60
    assert all(slots == list(range(len(slots))) for slots in slots_per_file)
