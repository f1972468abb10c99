"""Test write/read round trips and idempotent retries for stores and tables.

The JDBC store is tested against the embedded, in-memory Derby database bundled with Spark.
"""

import math
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock, patch
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, run_sql
from tillstream import files, sql_specs, workspace
from tillstream.operators.ranges import DisjointRanges
from tillstream.operators.sales import SALES_SCHEMA
from tillstream.plans.loading.history import load_history
from tillstream.sinks.stores import CassandraStore, FolderStore, JdbcStore
from tillstream.sinks.tables import KeyedTable, ReplaceableTable, open_summing_table
from tillstream.sinks.versions import Batch
from tillstream.sources.tables import read_table

SCHEMA = "mall string, amount double"


def database_url() -> str:
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture(params=["folder", "jdbc"])
def store(request, spark, tmp_path):
    if request.param == "folder":
        return FolderStore(spark, str(tmp_path), "sales", SCHEMA)
    return JdbcStore(spark, database_url(), "sales", SCHEMA, {"numPartitions": "2"})


def test_store_preserves_duplicate_rows_and_skips_replayed_batches(spark, store):
    first = [("a", 1.0), ("a", 1.0), (None, None)]
    second = [("a", 1.0)]
    for rows, label in ((first, "one"), (second, "two"), (first, "one")):
        store.append(create_df(spark, rows, SCHEMA), Batch(label))
    assert_same_rows(store.read(), first + second)
    assert_same_rows(store.read(Batch("two")), second)


def test_jdbc_retry_inserts_only_missing_rows(spark):
    store = JdbcStore(spark, database_url(), "sales", SCHEMA, {"numPartitions": "2"})
    rows = [("a", 1.0), ("a", 1.0), ("b", math.nan)]
    store.append(create_df(spark, rows[:1], SCHEMA), Batch("one"))
    store.append(create_df(spark, rows, SCHEMA), Batch("one"))
    assert_same_rows(store.read(), [*rows[:2], ("b", None)])


def test_history_round_trips_through_jdbc_with_partitioned_read(spark, awkward_tables):
    store = JdbcStore(
        spark, database_url(), "shopping_data", SALES_SCHEMA, {"numPartitions": "4"}
    )
    loaded_df = load_history(
        read_table(spark, awkward_tables, "shopping_history"), store
    )
    # The only difference: JDBC's calendar lacks 5 to 14 October 1582 and maps them to the 15th.
    expected_sql = f"""
        SELECT * REPLACE (
            if(invoice_date = '1582-10-10', DATE '1582-10-15', invoice_date) AS invoice_date)
        FROM ({sql_specs.build_statement("shopping_history_load")})"""
    assert_same_rows(loaded_df, run_sql(expected_sql, awkward_tables))
    assert loaded_df.select(F.spark_partition_id()).distinct().count() == 4


def test_jdbc_append_drops_columns_missing_from_existing_table(spark, caplog):
    url = database_url()
    create_df(spark, [("old",)], "MALL string").write.jdbc(url, "sales")
    store = JdbcStore(spark, url, "sales", SCHEMA)
    store.append(create_df(spark, [("new", 1.0)], SCHEMA), Batch())
    assert_same_rows(store.read(), [("old", None), ("new", None)])
    assert "no columns for ['amount']" in caplog.text


def test_cassandra_store_passes_keyspace_and_table_to_connector(spark):
    session = MagicMock()
    df = create_df(spark, [("a", 1.0)], SCHEMA)
    session.read.format.return_value.load.return_value = df
    store = CassandraStore(session, "sales_ks", "orders_tbl", SCHEMA, {"ttl": "60"})
    with patch.object(DataFrameWriter, "save") as mock_save:
        store.append(df, Batch())
    session.read.format.assert_called_with("org.apache.spark.sql.cassandra")
    mock_save.assert_called_once_with(
        mode="append", keyspace="sales_ks", table="orders_tbl", ttl="60"
    )


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    table = ReplaceableTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    table.replace(create_df(spark, [("old", 1.0)], SCHEMA))
    table.replace(create_df(spark, [("new", 2.0)], SCHEMA))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("mall", F.raise_error("disk full").cast("string"))
        )
    assert_same_rows(table.read(), [("new", 2.0)])


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    table = ReplaceableTable(spark, str(tmp_path), SCHEMA, divided_by="mall")
    table.replace_partitions(
        create_df(spark, [("a", 1.0), ("b", 1.0), (None, 1.0)], SCHEMA)
    )
    table.replace_partitions(create_df(spark, [("b", 2.0), (None, 2.0)], SCHEMA))
    assert_same_rows(table.read(), [("a", 1.0), ("b", 2.0), (None, 2.0)])


@pytest.mark.parametrize("is_large", [False, True])
def test_keyed_table_merge_is_idempotent(spark, tmp_path, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(KeyedTable, "MAX_FOLD_BYTES_PER_CORE", 0)
    upsert_table = KeyedTable(spark, f"{tmp_path}/latest", SCHEMA, ["mall"])
    sum_table = open_summing_table(spark, f"{tmp_path}/sums", SCHEMA, ["mall"])
    batches = {
        "0": [("a", 5.0), (None, 1.0)],
        "1": [("a", 2.0), ("b", None)],
        "2": [(None, 3.0)],
    }
    for table in (upsert_table, sum_table):
        for label in "0112":
            table.merge(create_df(spark, batches[label], SCHEMA), Batch(label))
    assert len(sum_table.log.live()) == (3 if is_large else 1)
    assert_same_rows(upsert_table.read(), [("a", 2.0), ("b", None), (None, 3.0)])
    assert_same_rows(sum_table.read(), [("a", 7.0), ("b", None), (None, 4.0)])
    assert_same_rows(
        sum_table.read(only=create_df(spark, batches["2"], SCHEMA)), [(None, 4.0)]
    )


def test_small_batches_are_compacted_without_rewriting_base_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "SMALL_BYTES", 0)
    table = open_summing_table(spark, str(tmp_path), "id bigint, amount bigint", ["id"])
    table.merge(spark.range(50_000).withColumn("amount", F.lit(1)), Batch("base"))
    base_files = set(table.read().inputFiles())
    for batch_id in range(12):
        table.merge(
            create_df(spark, [(batch_id % 2, 1)], table.schema), Batch(str(batch_id))
        )
        assert (
            base_files < set(table.read().inputFiles()) and len(table.log.live()) <= 3
        )
    assert_same_rows(table.read().filter("amount > 1"), [(0, 7), (1, 7)])
    table.compact()
    assert (
        len(table.log.live()) == 1
        and table.read().agg(F.sum("amount")).first()[0] == 50_012
    )


def test_key_range_read_prunes_files_between_old_and_new_keys(large_spark, tmp_path):
    table = KeyedTable(large_spark, str(tmp_path), "id bigint, amount bigint", ["id"])
    table.SMALL_BYTES = 0
    table.replace(large_spark.range(30_000).withColumn("amount", F.col("id")))
    ids = [
        (None,),
        (-(2**63),),
        (7,),
        *((n,) for n in range(29_990, 30_010)),
        (2**63 - 1,),
    ]
    result_df = table.read(
        within=DisjointRanges.covering(create_df(large_spark, ids, "id bigint"), "id")
    )
    assert (len(result_df.inputFiles()), len(table.read().inputFiles())) == (2, 3)
    assert_same_rows(result_df.select("id"), ids[2:13])


def test_replaced_folder_contains_only_new_files_and_survives_failed_write(
    spark, tmp_path
):
    def make_writer(filename: str, should_fail: bool = False):
        def write(folder: str) -> None:
            Path(folder).mkdir()
            Path(folder, filename).touch()
            if should_fail:
                raise OSError("the disk is full")

        return write

    files.ReplaceableFolder(spark, f"{tmp_path}/export").replace(
        make_writer("of-an-earlier-run")
    )
    folder = files.ReplaceableFolder(spark, f"{tmp_path}/export")
    folder.replace(make_writer("first"))
    with pytest.raises(OSError, match="disk"):
        folder.replace(make_writer("broken", should_fail=True))
    assert files.list_folder(spark, folder.path) == ["first"]
    folder.replace(make_writer("second"))
    assert files.list_folder(spark, folder.path) == ["second"]
    assert sorted(file.name for file in tmp_path.glob("*/*")) == [
        "of-an-earlier-run",
        "second",
    ]


def test_table_cleans_up_only_versions_from_current_run(spark, tmp_path):
    df = create_df(spark, [("a", 1.0)], SCHEMA)
    KeyedTable(spark, str(tmp_path), SCHEMA, ["mall"]).merge(df, Batch("earlier-run"))
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["mall"])
    for label in "abc":
        table.merge(df, Batch(label))
    assert [version.label for version in table.log.versions()] == [
        "earlier-run",
        "b",
        "c",
    ]


def test_write_once_does_not_overwrite_existing_folder(spark, tmp_path):
    assert files.write_once(spark, str(tmp_path), pytest.fail) is None


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = Path(spark.conf.get(workspace.SHARED_FOLDER_SETTING))
    assert Path(workspace.resolve_output_dir(spark)).parent == shared_dir
    assert all(
        str(shared_dir) in file
        for file in workspace.materialize_to_parquet(spark.range(3)).inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_when_unconfigured():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
