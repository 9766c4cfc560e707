from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from eventlake.storage import files, scratch
from eventlake.storage.store import MAX_PARTS, ConcurrentCommitError, Store
from tests.helpers import assert_rows, make_df


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def create_key_value_df(spark, *rows):
    return make_df(spark, rows, "key string, value int")


def test_tables_become_visible_atomically_on_commit(spark, store):
    draft = store.begin()
    draft.write("a", spark.range(1))
    draft.write("b", spark.range(2))
    with pytest.raises(LookupError):
        store.read("a")
    draft.commit()
    assert [store.read(name).count() for name in "ab"] == [1, 2]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    original_df = store.replace("t", spark.range(3))
    store.replace("t", original_df.filter("id > 0"))
    assert (
        original_df.count(),
        store.read("t").count(),
        store.snapshot(1).read("t").count(),
    ) == (3, 2, 3)


def test_snapshot_defaults_to_latest_version(store):
    for version in range(1, 20):
        store.begin().commit(number=version)
        assert (store.snapshot().version, store.snapshot().notes) == (
            version,
            {"number": version},
        )


def test_only_one_concurrent_commit_succeeds(store):
    def try_commit(draft) -> bool:
        try:
            return bool(draft.commit())
        except ConcurrentCommitError:
            return False

    drafts = [store.begin() for _ in range(8)]
    with ThreadPoolExecutor(8) as pool:
        assert sum(pool.map(try_commit, drafts)) == 1


def test_append_supports_schema_evolution(spark, store):
    draft = store.begin()
    draft.append("t", create_key_value_df(spark, ("a", 1)))
    draft.append("t", make_df(spark, [("b", True)], "key string, extra boolean"))
    assert_rows(draft.commit().read("t"), [("a", 1, None), ("b", None, True)])


def test_upsert_replaces_all_rows_for_key_without_rewriting_files(spark, store):
    original_files = store.replace(
        "t",
        create_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)),
    ).inputFiles()
    draft = store.begin()
    draft.upsert(
        "t", create_key_value_df(spark, ("a", 6), (None, 7), ("d", 8)), ["key"]
    )
    draft.upsert(
        "t",
        create_key_value_df(spark),
        ["key"],
        replaced=create_key_value_df(spark, ("c", 0), ("d", 0)),
    )
    result_df = draft.commit().read("t")
    assert_rows(result_df, [("a", 6), ("b", 3), (None, 7)])
    assert set(original_files) <= set(result_df.inputFiles())


def test_repeated_upserts_trigger_compaction(spark, store):
    draft = store.begin()
    for i in range(MAX_PARTS + 2):
        draft.upsert("t", create_key_value_df(spark, ("last", i), (str(i), i)), ["key"])
    assert len(draft.tables["t"]["parts"]) == 2
    assert_rows(
        draft.read("t"),
        [("last", MAX_PARTS + 1), *((str(n), n) for n in range(MAX_PARTS + 2))],
    )


def test_compaction_merges_small_parts_without_rewriting_base_files(spark, store):
    def create_id_value_df(*rows):
        return make_df(spark, rows, "id bigint, value bigint")

    base_files = store.replace(
        "t", spark.range(100_000).selectExpr("id", "xxhash64(id) AS value")
    ).inputFiles()
    draft = store.begin()
    for i in range(10):
        draft.upsert(
            "t",
            create_id_value_df((0, i)),
            ["id"],
            replaced=create_id_value_df((0, 0), (i + 1, 0)),
        )
        draft.append("t", create_id_value_df((i, -1)))
        assert len(draft.tables["t"]["parts"]) <= MAX_PARTS
    result_df = draft.commit().read("t")
    assert set(base_files) <= set(result_df.inputFiles())
    assert_rows(
        result_df.filter("id <= 10"), [(0, 9), *((i, -1) for i in range(1, 10))]
    )


def test_interim_table_cleanup_preserves_materialized_result(spark):
    with scratch.interim_tables(spark) as materialize_interim:
        interim_df = materialize_interim(spark.range(5))
        result_df = scratch.materialize(interim_df.groupBy().count())
    assert result_df.first()[0] == 5
    assert not any(files.exists(spark, path) for path in interim_df.inputFiles())
    assert spark.conf.get(scratch.FREE_SHUFFLES_SETTING) == "false"


def test_work_folder_uses_configured_checkpoint_dir(spark):
    assert scratch.work_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_work_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.work_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "x")
