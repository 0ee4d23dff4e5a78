"""Tests for catalog tables: lifecycle, failure recovery, partition pruning and bucketed joins."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from duecast.features.loan_parts import LoanParts
from duecast.jobs.master import get_model_master
from duecast.sources.catalog import Catalog, NamedTable
from duecast.sources.metadata import create_small_df
from duecast.sources.publishing import (
    append_published,
    truncate_published,
    publish,
    get_published_table,
)
from duecast.sources.sql_sources import query_window
from tests.helpers import (
    Stopped,
    day,
    override_lake_tables,
    get_physical_plan,
    collect_sorted,
    settings,
    stop,
)

ROWS = [
    (1, 0.5, day(1)),
    (1, 0.5, day(1)),
    (2, None, day(2)),
    (3, float("inf"), day(3)),
    (None, 0.1, None),
]


@pytest.fixture
def catalog(spark):
    return Catalog.scratch(spark)


@pytest.fixture
def scores(spark):
    return create_small_df(spark, ROWS, "loan_id int, score double, full_date date")


@pytest.fixture
def place(catalog):
    return catalog, "scores", "Daily", "full_date"


def list_table_names(catalog):
    return [
        row.tableName
        for row in catalog.spark.sql(f"SHOW TABLES IN {catalog.database}").collect()
        if row.namespace
    ]


def test_published_table_supports_create_append_self_overwrite_and_truncate(
    spark, catalog, scores, place
):
    table_name = f"{catalog.database}.scores_daily_duecast_v1"
    truncate_published(*place)
    assert list_table_names(catalog) == []
    append_published(scores, *place)
    append_published(scores.select("full_date", "score", "loan_id"), *place)
    assert spark.table(table_name).dtypes == [
        ("LOAN_ID", "bigint"),
        ("SCORE", "double"),
        ("FULL_DATE", "date"),
    ]
    assert collect_sorted(spark.sql(f"SELECT * FROM {table_name}")) == collect_sorted(
        scores.union(scores)
    )
    publish(
        spark.sql(f"SELECT * FROM {table_name} WHERE full_date = '2023-06-02'"), *place
    )
    assert collect_sorted(spark.table(table_name)) == [ROWS[2]] * 2
    assert collect_sorted(spark.sql(f"SHOW PARTITIONS {table_name}")) == [
        ("FULL_DATE=2023-06-02",)
    ]
    truncate_published(*place)
    assert collect_sorted(spark.table(table_name)) == [] and spark.table(
        table_name
    ).columns == ["LOAN_ID", "SCORE", "FULL_DATE"]
    append_published(scores, *place)
    assert collect_sorted(spark.table(table_name)) == collect_sorted(
        scores
    ) and list_table_names(catalog) == ["scores_daily_duecast_v1"]


def test_failed_publish_raises_preserves_existing_rows_and_cleans_up(
    catalog, scores, place
):
    failing_df = scores.withColumn(
        "score", F.expr("IF(loan_id = 3, raise_error('spoilt row'), score)")
    )
    for existing_rows in (None, collect_sorted(scores)):
        with pytest.raises(Exception, match="spoilt row"):
            publish(failing_df, *place)
        table = get_published_table(*place)
        assert (
            collect_sorted(table.read()) if table.exists() else None
        ) == existing_rows
        assert list_table_names(catalog) == [table.name] * bool(existing_rows)
        publish(scores, *place)


def test_next_write_rolls_back_crash_between_table_renames(
    catalog, scores, place, monkeypatch
):
    table = publish(scores, *place)
    original_rename = NamedTable._rename_to
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            NamedTable,
            "_rename_to",
            lambda source, target: (stop if target == table else original_rename)(
                source, target
            ),
        )
        publish(scores.limit(1), *place)
    assert not table.exists()
    table_with_schema = catalog.dated_table(
        table.name, "full_date", "loan_id bigint, score double, full_date date"
    )
    assert (
        collect_sorted(table.read())
        == collect_sorted(table_with_schema.read())
        == collect_sorted(scores)
    )
    append_published(scores, *place)
    assert collect_sorted(table.read()) == collect_sorted(
        scores.union(scores)
    ) and list_table_names(catalog) == [table.name]


def test_replace_allows_new_schema_and_empty_input_but_append_enforces_schema(
    catalog, scores
):
    table = catalog.table("plain")
    table.replace(scores)
    table.replace(scores.select("score").filter("false"))
    assert (table.read().columns, table.read().count()) == (["score"], 0)
    with pytest.raises(ValueError, match="has the columns"):
        table.append(scores)
    with pytest.raises(ValueError, match="only letters"):
        catalog.table("plain; DROP TABLE plain")


def test_date_window_query_prunes_partitions(spark, scores, place):
    table = publish(scores, *place)
    for file in table.read().inputFiles():
        if "2023-06-02" not in file:
            # Corrupt the file so that any attempt to read it fails.
            Path(urlparse(file).path).write_bytes(b"not parquet")
    query = f"SELECT * FROM {table.sql_name} WHERE full_date >= :start_date AND full_date < :end_date"
    assert collect_sorted(query_window(spark, query, day(2), day(3))) == [ROWS[2]]


MERGE_KEYS = ["loan_id", "full_date"]
EXISTING_ROWS = [(1, day(1), 0.1), (1, day(2), 0.2), (2, day(2), 0.3), (3, None, 0.4)]
BATCH_ROWS = [(1, day(2), 0.5), (1, day(3), 0.6), (4, None, 0.7)]
EXPECTED_MERGED_ROWS = [
    (1, day(1), 0.1),
    (1, day(2), 0.5),
    (1, day(3), 0.6),
    (2, day(2), 0.3),
    (3, None, 0.4),
    (4, None, 0.7),
]
MASTER_SCHEMA = "loan_id bigint, full_date date, score double"


@pytest.fixture
def master(spark, catalog):
    table = catalog.dated_table("master", "full_date", MASTER_SCHEMA)
    assert collect_sorted(table.read()) == [] and not table.exists()
    table.upsert(create_small_df(spark, EXISTING_ROWS, MASTER_SCHEMA), MERGE_KEYS)
    return table


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_upsert_skips_unaffected_partitions_and_cleans_up(spark, catalog, master, mode):
    (unaffected_file,) = [
        Path(urlparse(file).path)
        for file in master.read().inputFiles()
        if "2023-06-01" in file
    ]
    original_bytes = unaffected_file.read_bytes()
    # Temporarily corrupt the file so that any attempt to read it fails.
    unaffected_file.write_bytes(b"not parquet")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        for batch in BATCH_ROWS, []:
            master.upsert(create_small_df(spark, batch, MASTER_SCHEMA), MERGE_KEYS)
    assert unaffected_file.exists()
    unaffected_file.write_bytes(original_bytes)
    assert collect_sorted(master.read()) == EXPECTED_MERGED_ROWS and list_table_names(
        catalog
    ) == ["master"]
    assert [path.name for path in unaffected_file.parents[2].iterdir()] == ["master"]


def test_upsert_is_idempotent_with_null_keys(spark, master):
    null_key_rows = [(None, day(2), 0.9)]
    for _ in range(2):
        master.upsert(
            create_small_df(spark, BATCH_ROWS + null_key_rows, MASTER_SCHEMA),
            MERGE_KEYS,
        )
        assert collect_sorted(master.read()) == null_key_rows + EXPECTED_MERGED_ROWS


def test_schema_evolution_adds_new_columns_and_preserves_retired_column_values(
    spark, catalog, master
):
    evolved_schema = "loan_id bigint, full_date date, `call note` string"
    evolved_table = catalog.dated_table("master", "full_date", evolved_schema)
    original_files = master.read().inputFiles()
    assert collect_sorted(evolved_table.read()) == [
        (loan_id, full_date, None) for loan_id, full_date, _ in EXISTING_ROWS
    ]
    evolved_table.upsert(
        create_small_df(spark, [(1, day(2), "again")], evolved_schema), MERGE_KEYS
    )
    evolved_table.append(create_small_df(spark, [(5, day(4), "first")], evolved_schema))
    assert collect_sorted(
        spark.table(evolved_table.sql_name), *MERGE_KEYS, "score", "call note"
    ) == [
        (1, day(1), 0.1, None),
        (1, day(2), None, "again"),
        (2, day(2), 0.3, None),
        (3, None, 0.4, None),
        (5, day(4), None, "first"),
    ]
    assert {file for file in original_files if "2023-06-02" not in file} < set(
        evolved_table.read().inputFiles()
    )
    with pytest.raises(ValueError, match="has the columns"):
        evolved_table.append(create_small_df(spark, BATCH_ROWS, MASTER_SCHEMA))


def test_failed_partition_overwrite_leaves_table_unchanged(master):
    with pytest.raises(Exception, match="spoilt row"):
        master.replace_days(
            master.read().withColumn(
                "score", F.expr("IF(loan_id = 2, raise_error('spoilt row'), 1D)")
            )
        )
    master.recover()
    assert collect_sorted(master.read()) == EXISTING_ROWS


def test_next_write_completes_upsert_interrupted_during_partition_overwrite(
    spark, master, monkeypatch
):
    def drop_partition_and_fail(table, df):
        spark.sql(
            f"ALTER TABLE {table.sql_name} DROP PARTITION (full_date = '2023-06-02')"
        )
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(NamedTable, "_overwrite_days", drop_partition_and_fail)
        master.upsert(create_small_df(spark, BATCH_ROWS, MASTER_SCHEMA), MERGE_KEYS)
    appended_rows = [(5, day(2), 0.8)]
    master.append(create_small_df(spark, appended_rows, MASTER_SCHEMA))
    master.recover()
    assert collect_sorted(master.read()) == EXPECTED_MERGED_ROWS + appended_rows


def test_unpartitioned_table_supports_only_full_table_upsert(spark, catalog):
    unpartitioned_table = catalog.table("plain")
    batch_df = create_small_df(spark, BATCH_ROWS, MASTER_SCHEMA)
    unpartitioned_table.replace(create_small_df(spark, EXISTING_ROWS, MASTER_SCHEMA))
    with pytest.raises(ValueError, match="isn't stored by day"):
        catalog.dated_table("plain", "full_date").upsert(batch_df, MERGE_KEYS)
    with pytest.raises(ValueError, match="must include full_date"):
        catalog.dated_table("plain", "full_date").upsert(batch_df, ["loan_id"])
    unpartitioned_table.upsert(batch_df, MERGE_KEYS)
    assert collect_sorted(unpartitioned_table.read()) == EXPECTED_MERGED_ROWS


def test_scheduled_commands_write_tables_to_catalog_database(catalog, warehouse, run):
    for command in (
        "score-into-master --model ANL --start 2023-06-28",
        "score-combined --start 2023-06-28",
        "score-models --models DS --start 2023-06-28",
        "refresh-and-score --model ANL --start 2023-06-28",
        "monitor --master-of ANL --known-until 2023-06-30",
    ):
        run(f"{command} --database {catalog.database}")
    result_tables = [f"results_{name}_duecast_v1" for name in ("anl", "combined", "ds")]
    assert list_table_names(catalog) == [
        "master_anl",
        "master_combined",
        *result_tables,
    ]
    assert not any(warehouse.table(name).exists() for name in list_table_names(catalog))
    assert set(
        collect_sorted(get_model_master(catalog, "ANL").read(), "is_new", "run_no")
    ) == {(False, None), (True, 1)}
    assert warehouse.table("monitoring_report").read().count()


def test_loan_feature_tables_join_without_shuffle_and_rebuild_independently(
    spark, lake, catalog, run, tmp_path
):
    run(f"store-loan-parts --database {catalog.database} --buckets 3")
    feature_tables = LoanParts(catalog, 3)
    history_files = sorted(feature_tables.table("history").read().inputFiles())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        features_df = feature_tables.assemble(day(1), day(20))
        assert any(features_df.toArrow()["was_called"].to_pylist())
        assert "Exchange" not in get_physical_plan(
            features_df
        ) and "Bucketed: false" not in get_physical_plan(features_df)

    lake_without_calls = override_lake_tables(
        lake, tmp_path / "quiet", collection_calls=lake["collection_calls"].limit(0)
    )
    with pytest.raises(ValueError, match="Store all parts"):
        LoanParts(catalog, 5).store(lake_without_calls, ["calls"])
    LoanParts(catalog).store(lake_without_calls, ["calls"])
    assert feature_tables.table(
        "calls"
    ).stored_buckets() == 3 and "Exchange" not in get_physical_plan(
        feature_tables.assemble()
    )
    assert (
        sorted(feature_tables.table("history").read().inputFiles()) == history_files
        and len(history_files) == 3
    )
    assert set(
        collect_sorted(
            feature_tables.assemble(day(1), day(20)), "was_called", "disposition"
        )
    ) == {(False, None)}
