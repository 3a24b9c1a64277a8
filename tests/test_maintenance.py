"""Jobs that modify stored data are resumable and idempotent, and delete only files they own."""

from datetime import date
from pathlib import Path

import pytest

from flowloom.operators.upkeep import drop_duplicate_flows
from flowloom.plans.export import route_records
from flowloom.plans.histories import update_device_inventory, update_passive_dns
from flowloom.plans.maintenance import (
    append_by_date,
    compact_date_partitions,
    expire_date_partitions,
)
from flowloom.queries import records_sql, sightings_sql
from flowloom.queries.inspection import stored_inspector
from flowloom.sources.sinks import BatchId, append_once
from flowloom.sources.storage import (
    Storage,
    make_archiver,
    scratch_scope,
    get_shared_dir,
)
from flowloom.sources.tables import load_table, materialize
from flowloom.sources.versioned import VersionedTable
from flowloom.streaming.state import KeyedState
from tests.support import (
    get_file_sizes,
    assert_io_is_incremental,
    assert_same_rows,
    timestamp_at,
    measure_io,
    crash_when_moving_to,
    make_flow,
    collect_rows,
    run_sql,
    table,
    list_visible_files,
    write_lines,
)


def test_storage_deletes_only_paths_it_created(spark, tmp_path):
    write_lines(tmp_path / "theirs", "text")
    storage = Storage(spark)
    owned_dir = storage.new_folder(str(tmp_path), "own")
    storage.write_text(f"{owned_dir}/note", "text")
    for path in (tmp_path, tmp_path / "theirs", f"{owned_dir}/../theirs"):
        with pytest.raises(PermissionError):
            storage.remove(str(path))
    with pytest.raises(FileExistsError):
        storage.move(f"{owned_dir}/note", f"{tmp_path}/theirs")
    storage.remove(owned_dir)
    assert list_visible_files(tmp_path) == ["theirs"]


def test_empty_batch_writes_no_files(spark, tmp_path):
    append_once(spark.range(3).filter("id > 5"), str(tmp_path))
    assert list_visible_files(tmp_path) == []


def test_batch_series_keeps_single_commit_marker(spark, tmp_path):
    for batch_number in (0, 1, 1, 2, 0):
        append_once(
            spark.range(batch_number, batch_number + 1, numPartitions=1),
            str(tmp_path),
            BatchId("feed", batch_number),
        )
    assert sorted(row.id for row in spark.read.parquet(str(tmp_path)).collect()) == [
        0,
        1,
        2,
    ]
    assert len(list_visible_files(tmp_path / "_batches")) == 1 and not get_file_sizes(
        tmp_path / "_temporary"
    )


def test_archiver_keeps_both_files_on_name_collision(spark, tmp_path):
    for text in ("first", "second"):
        write_lines(tmp_path / "north/flow.json", text)
        make_archiver(spark, f"{tmp_path}/archive")(f"{tmp_path}/north/flow.json")
    assert list_visible_files(tmp_path) == [
        "archive/north/flow.json",
        "archive/north/flow.json.1",
    ]


def test_scratch_tables_stay_in_shared_dir_until_scope_exits(spark):
    with scratch_scope():
        (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            get_shared_dir(spark).removeprefix("file:")
        )
    assert not path.parent.exists()


def test_versioned_table_upsert_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    def open_table():
        return VersionedTable(
            spark, str(tmp_path), "day int, total bigint", part_by="day"
        )

    def upsert_counts(target, batch_id, *days):
        updates_df = spark.range(len(days)).selectExpr(
            f"array{days + (0,)}[id] AS day", "1L AS total"
        )
        return target.upsert(
            updates_df,
            batch_id,
            lambda df: df.groupBy("day").sum("total").toDF("day", "total"),
        )

    writer = open_table()
    assert upsert_counts(writer, BatchId("first"), 1, 2)
    initial_files = list_visible_files(tmp_path / "data")
    assert all(
        upsert_counts(writer, BatchId("later", batch_number), 2)
        for batch_number in range(6)
    )
    assert not upsert_counts(
        open_table(), BatchId("first"), 1, 2
    ) and not upsert_counts(open_table(), BatchId("later", 3), 2)
    assert dict(open_table().read().collect()) == {1: 1, 2: 7}
    assert (
        set(initial_files) <= set(list_visible_files(tmp_path / "data"))
        and len(list(tmp_path.glob("data/*"))) == 4
    )


def test_keyed_state_applies_updates_and_deletes_with_bounded_layer_count(
    spark, tmp_path
):
    state = KeyedState(spark, str(tmp_path), "id bigint, step int", ["id"])
    expected = {}
    for step, (start, end) in enumerate(
        [(0, 30), (0, 4), (2, 6), (4, 8), (6, 10), (0, 9), (5, 12), (20, 35)]
    ):
        keys_df = spark.range(start, end, numPartitions=1)
        fetched_df = state.fetch(keys_df)
        assert dict(fetched_df.collect()) == {
            key: expected[key] for key in range(start, end) if key in expected
        }
        updated_df = keys_df.selectExpr("id", f"{step} AS step").filter(
            "(id + step) % 3 > 0"
        )
        state.update(fetched_df, updated_df, BatchId("steps", step))
        for key in range(start, end):
            expected[key] = step
            if (key + step) % 3 == 0:
                del expected[key]
    assert dict(state.read().collect()) == expected and len(state.current.folders) <= 4


def test_small_update_io_stays_incremental_with_10x_state(spark, tmp_path):
    def measure_update_io(state_size):
        state = KeyedState(
            spark, f"{tmp_path}/{state_size}", "id bigint, content string", ["id"]
        )
        initial_df = spark.range(state_size).selectExpr(
            "id", "sha2(string(id), 512) AS content"
        )
        state.update(state.fetch(initial_df), initial_df, BatchId("steps", 0))

        def update_keys():
            fetched_df = state.fetch(spark.range(3))
            state.update(fetched_df, fetched_df, BatchId("steps", 1))

        return measure_io(spark, f"{tmp_path}/{state_size}", update_keys)

    assert_io_is_incremental(measure_update_io(30_000), measure_update_io(300_000))


@pytest.mark.parametrize(
    "target", ["/part-", "/replaced/"], ids=["publishing", "retiring"]
)
def test_retention_recovers_from_crash_and_is_idempotent(spark, tmp_path, target):
    flows = [
        make_flow(10 * day + n, seconds=86400 * day + n)
        for day in range(-3, 2)
        for n in range(3)
    ]
    flows_dir = f"{tmp_path}/flows"
    for n in range(3):
        append_by_date(table(spark, "flows", flows[n::3]), flows_dir)
    retained_rows = [
        row | {"flow_date": row["stime"].date()}
        for row in flows
        if row["stime"].day >= 9
    ]

    def expire_and_compact():
        expired = expire_date_partitions(
            spark,
            flows_dir,
            date(2024, 3, 10),
            make_archiver(spark, f"{tmp_path}/expired"),
            days=2,
        )
        return expired, compact_date_partitions(
            spark, flows_dir, make_archiver(spark, f"{tmp_path}/replaced")
        )

    with crash_when_moving_to(target, after=1):
        expire_and_compact()
    assert {row.flow_id for row in spark.read.parquet(flows_dir).collect()} == {
        row["flow_id"] for row in retained_rows
    }
    expire_and_compact()
    files = list_visible_files(flows_dir)
    assert expire_and_compact() == ([], 0)
    assert list_visible_files(flows_dir) == files and len(files) == 3
    assert_same_rows(spark.read.parquet(flows_dir), retained_rows)
    assert spark.read.parquet(f"{tmp_path}/expired/flows").count() == len(flows) - len(
        retained_rows
    )


@pytest.mark.parametrize(
    "update, source, statement",
    [
        (update_device_inventory, "flows", records_sql.DEVICE_INVENTORY),
        (update_passive_dns, "dns_sightings", sightings_sql.PASSIVE_DNS),
    ],
    ids=["devices", "dns"],
)
def test_daily_merges_are_resumable_and_idempotent(
    spark, folders, tmp_path, update, source, statement
):
    source_df = load_table(spark, folders["odd"], source)
    initial_rows = update(source_df, str(tmp_path), before=date(2024, 3, 9)).collect()
    assert max(row.last_seen for row in initial_rows).date() <= date(2024, 3, 9)
    with crash_when_moving_to("/versions/", after=1):
        update(source_df, str(tmp_path))
    update(source_df, str(tmp_path))
    files = list_visible_files(tmp_path)
    assert_same_rows(
        update(source_df, str(tmp_path)).drop("last_flow_id"),
        run_sql(statement, folders["odd"]),
    )
    assert list_visible_files(tmp_path) == files


def test_late_arriving_rows_for_merged_day_are_counted(spark, tmp_path):
    def make_dns_responses(rr_name, *days):
        return [
            dict(
                ts=timestamp_at(86400 * day),
                rr_name=rr_name,
                rr_type=1,
                rr_value="",
                is_response=True,
            )
            for day in days
        ]

    def merge_and_get_counts(rows, **kwargs):
        merged_df = update_passive_dns(
            table(spark, "dns_sightings", rows), str(tmp_path), **kwargs
        )
        return {row.rr_name: (row.hits, row.days_seen) for row in merged_df.collect()}

    assert merge_and_get_counts(make_dns_responses("a", *range(10))) == {"a": (10, 10)}
    assert list_visible_files(tmp_path / "total")
    assert merge_and_get_counts(
        make_dns_responses("a", 0, 0, 9, 9) + make_dns_responses("b", 0)
    ) == {"a": (12, 10), "b": (1, 1)}
    assert merge_and_get_counts(make_dns_responses("c", 0)) == {
        "a": (12, 10),
        "b": (1, 1),
        "c": (1, 1),
    }
    assert merge_and_get_counts(make_dns_responses("a", 0), feed="increment") == {
        "a": (13, 10),
        "b": (1, 1),
        "c": (1, 1),
    }


def test_daily_merge_io_stays_incremental_with_10x_history(spark, tmp_path):
    def measure_merge_io(subdir, day, num_names):
        sightings_df = spark.range(num_names).selectExpr(
            f"timestamp_seconds({day * 86400}) AS ts",
            *[
                "md5(string(id)) AS rr_name",
                "1 AS rr_type",
                "'' AS rr_value",
                "id AS ttl",
                "true AS is_response",
            ],
        )
        return measure_io(
            spark,
            f"{tmp_path}/{subdir}",
            lambda: update_passive_dns(sightings_df, f"{tmp_path}/{subdir}"),
        )

    measure_merge_io("short", 0, 2_000)
    measure_merge_io("long", 0, 20_000)
    assert_io_is_incremental(
        measure_merge_io("short", 1, 10), measure_merge_io("long", 1, 10)
    )


def test_routing_replayed_batch_writes_no_files(spark, folders, tmp_path):
    input_dfs = [
        load_table(spark, folders["odd"], name)
        for name in ("flows", "payloads", "dns_sightings", "cert_sightings")
    ]
    file_listings = []
    for _ in range(2):
        route_records(
            *input_dfs,
            stored_inspector(spark, folders["odd"]),
            str(tmp_path),
            batch="monday",
        )
        file_listings.append(list_visible_files(tmp_path))
    assert file_listings[0] == file_listings[1]
    assert {name.split("/")[0] for name in file_listings[0]} == {
        "flow",
        "dns",
        "tls",
        "dpi",
    }


def test_flow_deduplication_is_idempotent(spark, folders):
    flows_df = load_table(spark, folders["odd"], "flows")
    deduplicated_df = drop_duplicate_flows(flows_df)
    retained_rows = collect_rows(flows_df.join(deduplicated_df, "flow_id", "left_semi"))
    assert len(retained_rows) < flows_df.count()
    assert_same_rows(
        drop_duplicate_flows(deduplicated_df).select(*flows_df.columns), retained_rows
    )
