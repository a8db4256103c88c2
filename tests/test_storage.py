import os
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rationcast.errors import MissingForecastError
from rationcast.plans.ingest import replace_typed_history
from rationcast.sources import commits, files, snapshots, workspace
from rationcast.sources.commits import CommitLog
from tests.builders import (
    forecast,
    line,
    lines,
    build_raw_df,
    saved_forecast_row,
    settings,
)
from tests.compare import assert_same_rows

FIXED_TIMESTAMP = datetime(2025, 9, 28, 10, 0, 0)


def inject_task_failure(df, column: str, value):
    """Simulate an interrupted job by failing any task that processes a row where `column` equals `value`."""
    error_expr = F.raise_error(F.lit("stopped"))
    return df.repartition(2).withColumn(
        column, F.when(F.col(column) == value, error_expr).otherwise(F.col(column))
    )


def test_publishing_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "taken").write_text("kept")
    with pytest.raises(FileExistsError), files.publishing(
        spark, str(tmp_path / "taken")
    ):
        pass
    assert [path.read_text() for path in tmp_path.iterdir()] == ["kept"]


def test_scratch_table_is_deleted_on_context_exit(spark):
    with workspace.scratch_table(spark.range(3)) as scratch_df:
        file_path = scratch_df.inputFiles()[0]
        assert scratch_df.count() == 3
    assert not files.exists(spark, file_path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    def make_fake_session(conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        workspace.shared_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_fake_session({}))


def test_upserts_keep_latest_row_and_are_periodically_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_CHANGE_SETS", 2)
    log = CommitLog(spark, str(tmp_path / "a log"))
    expected = {}
    for version, num_change_sets in enumerate([0, 1, 2, 0, 1, 2, 0]):
        with log.commit(f"v{version}") as commit:
            commit.upsert(
                "t",
                spark.range(version, version + 3).withColumn("version", F.lit(version)),
                ["id"],
            )
        expected |= dict.fromkeys(range(version, version + 3), version)
        assert len(log.change_sets("t")) == num_change_sets
        assert_same_rows(log.merged("t", ["id"]), expected.items())
    assert sorted(path.name[-2:] for path in tmp_path.glob("a log/commit=*")) == [
        "v3",
        "v4",
        "v5",
        "v6",
    ]
    assert "v0" in log and "v7" not in log


def test_commit_sequence_continues_from_latest_commit(spark, tmp_path):
    (tmp_path / "commit=00000007_kept").mkdir()
    with CommitLog(spark, str(tmp_path)).commit("next_one"):
        pass
    assert max(path.name for path in tmp_path.iterdir()) == "commit=00000008_next_one"


def test_rerun_overwrites_typed_history(spark, tmp_path):
    replace_typed_history(lines(spark, [line("old", 1, 1)]), str(tmp_path))
    stored_df = replace_typed_history(
        lines(spark, [line("C1", 2, "2.5"), line("C2", None, "x")]), str(tmp_path)
    )
    assert_same_rows(
        stored_df.select("card_no", "qty", "allotment_month"),
        [("C1", 2.5, 2), ("C2", None, None)],
    )
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_large_input_partition_is_split_across_output_files(spark, tmp_path):
    input_df = lines(
        spark, [line(f"C{n}", 1, n, txn=f"T{n}") for n in range(2000)]
    ).coalesce(1)
    size_conf_keys = [
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ]
    with settings(spark, {f"spark.sql.adaptive.{key}": "2k" for key in size_conf_keys}):
        stored_df = replace_typed_history(input_df, str(tmp_path))
    rows_per_file = [
        count for _, count in stored_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 2000 and max(rows_per_file) < 1000


@pytest.fixture
def deliveries(spark):
    rows = [
        line(f"C{n}", 2, n, batch_date=date(2025, 2, day))
        for n, day in enumerate([3, 2, 2, 1], start=1)
    ]
    return build_raw_df(spark, "new_txns", rows)


def test_snapshot_round_trip_preserves_keys(spark, tmp_path):
    keys = [
        "007",
        " 7 ",
        "",
        None,
        "a,b",
        'say "x"',
        '"',
        "two\nlines",
        "back\\slash",
        "#1",
        "card_no",
        "कार्ड",
    ]
    forecast_df = forecast(spark, [saved_forecast_row(key, 1 / 3) for key in keys * 2])
    snapshots.write_forecast(forecast_df, "card", str(tmp_path / "f.csv"))
    assert_same_rows(
        snapshots.read_forecast(spark, str(tmp_path / "f.csv")),
        forecast_df,
        tolerance=0,
    )


def test_read_forecast_raises_on_level_mismatch(spark, tmp_path):
    snapshots.write_forecast(
        build_raw_df(spark, "shop_forecasts", [saved_forecast_row("S1", 1.0)]),
        "fps",
        str(tmp_path / "f.csv"),
    )
    with pytest.raises(Exception, match="header"):
        snapshots.read_forecast(spark, str(tmp_path / "f.csv"), "card").collect()


def test_latest_snapshot_is_selected_by_modification_time(spark, tmp_path):
    def write_snapshot(df, level, timestamp):
        snapshots.write_forecast(
            df, level, snapshots.snapshot_path(spark, str(tmp_path), level, timestamp)
        )

    write_snapshot(
        forecast(spark, [saved_forecast_row("C1", 1.0)]), "card", datetime(2030, 1, 1)
    )
    write_snapshot(forecast(spark, []), "card", FIXED_TIMESTAMP)
    write_snapshot(
        build_raw_df(spark, "shop_forecasts", [saved_forecast_row("S1", 1.0)]),
        "fps",
        datetime(2031, 1, 1),
    )
    (tmp_path / "predictions_card_level_20320101_000000.csv").mkdir()

    latest_snapshot = snapshots.find_latest_snapshot(spark, str(tmp_path))
    assert latest_snapshot.name == "predictions_card_level_20250928_100000"
    assert snapshots.read_forecast(spark, latest_snapshot.path).isEmpty()


def test_single_csv_file_is_recognized_as_snapshot(spark, tmp_path):
    for age, timestamp in enumerate(["20250101_000000", "20250202_000000"]):
        path = tmp_path / f"predictions_card_level_{timestamp}.csv"
        path.write_text(
            f"card_no,predicted_qty_kg,prediction_month\r\n0{age},2.5,2025-10\r\n"
        )
        os.utime(path, (1000 - age, 1000 - age))
    latest_snapshot = snapshots.find_latest_snapshot(spark, str(tmp_path))
    assert_same_rows(
        snapshots.read_forecast(spark, latest_snapshot.path), [("00", 2.5, "2025-10")]
    )


def test_export_keeps_latest_run_within_same_second(spark, tmp_path):
    runs = [
        saved_forecast_row(f"C{n}", 1.0, at=FIXED_TIMESTAMP.replace(microsecond=n))
        for n in (2, 0, 1)
    ]
    snapshots.export_runs(
        {"card": build_raw_df(spark, "card_forecasts", runs)}, str(tmp_path)
    )
    latest_snapshot = snapshots.find_latest_snapshot(spark, str(tmp_path))
    assert latest_snapshot.name == "predictions_card_level_20250928_100000"
    assert_same_rows(
        snapshots.read_forecast(spark, latest_snapshot.path).select("card_no"),
        [("C2",)],
    )


def test_failed_write_leaves_no_snapshot(spark, tmp_path):
    failing_df = inject_task_failure(
        forecast(spark, [saved_forecast_row(f"C{n}", 1.0) for n in range(9)]),
        "card_no",
        "C5",
    )
    with pytest.raises(Exception, match="stopped"):
        snapshots.write_forecast(
            failing_df, "card", snapshots.snapshot_path(spark, str(tmp_path), "card")
        )
    assert not list(tmp_path.iterdir())
    with pytest.raises(MissingForecastError):
        snapshots.find_latest_snapshot(spark, str(tmp_path))


def test_forecast_is_overwritten_only_when_write_succeeds(spark, tmp_path):
    def overwrite_forecast(df):
        snapshots.write_forecast(
            df, "card", str(tmp_path), refused=spark.range(1), replace=True
        )

    for card in ("C1", "C2"):
        overwrite_forecast(forecast(spark, [saved_forecast_row(card, 1.0)]))
    with pytest.raises(Exception, match="stopped"):
        overwrite_forecast(
            inject_task_failure(
                forecast(spark, [saved_forecast_row(f"C{n}", 1.0) for n in range(9)]),
                "card_no",
                "C5",
            )
        )
    for current_df in (
        snapshots.read_forecast(spark, str(tmp_path)),
        spark.read.csv(str(tmp_path), header=True),
    ):
        assert_same_rows(current_df.select("card_no"), [("C2",)])
