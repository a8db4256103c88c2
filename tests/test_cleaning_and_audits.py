"""Tests for cleaning, missed months, entitlements and linked cards, using synthetic rows and hand-computed results."""

from datetime import date, datetime

from rationcast import cli
from rationcast.operators.cleaning import repair_card_numbers
from rationcast.queries import history, loading
from rationcast.sources.snapshots import read_forecast
from rationcast.sources.tables import read_table
from tests.builders import (
    line,
    member,
    month,
    registered,
    monthly_lines,
    settings,
    write_data_folder,
)
from tests.compare import assert_same_rows


def test_cleaning_repairs_card_numbers_and_quarantines_invalid_rows(spark, tmp_path):
    txn_rows = [
        line(card, 1, 5)
        for card in ["007", "7", " 07 ", "\t7", "8", "08", "0", "x", None]
    ]
    txn_rows += [line("7", None, "junk"), line("007", 1, "junk"), line("007", 1, -1)]
    card_rows = [registered(card) for card in ["007", "007", "08", "008", " 000", "0x"]]
    data_dir = write_data_folder(tmp_path, ration_txns=txn_rows, ration_cards=card_rows)
    cleaned_dir = str(tmp_path / "out")
    expected = [
        ("007", "clean", 4, 2, 14),
        ("007", "no_month", 1, 1, 0),
        ("007", "bad_qty", 1, 0, 0),
        (" 000", "clean", 1, 1, 5),
        (None, "no_card", 1, 0, 5),
        *((card, "clean", 1, 0, 5) for card in ["\t7", "8", "08", "x"]),
    ]
    for _ in range(2):
        assert_same_rows(
            loading.clean_transaction_history(spark, data_dir, cleaned_dir), expected
        )
    assert read_table(spark, cleaned_dir, "quarantined_txns").count() == 3
    repairs_df = (
        read_table(spark, cleaned_dir, "ration_txns")
        .select("delivered_card_no", "card_no")
        .dropna()
    )
    assert_same_rows(repairs_df, [("7", "007"), (" 07 ", "007"), ("0", " 000")])

    read_table(spark, data_dir, "ration_cards").write.parquet(
        f"{cleaned_dir}/ration_cards.parquet"
    )
    unchanged = [
        (card, status, n_lines, 0, kg)
        for card, status, n_lines, _, kg in expected
        if status == "clean"
    ]
    assert_same_rows(loading.clean_transaction_history(spark, cleaned_dir), unchanged)


def test_few_repairs_avoid_shuffling_transactions_with_large_card_table(spark, capsys):
    cards_df = spark.range(1, 20_001).selectExpr("concat('0', id) AS card_no")
    txns_df = spark.range(1, 20_001).selectExpr(
        "id", "concat(if(id = 7, '', '0'), id) AS card_no"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        repaired_df = repair_card_numbers(txns_df, cards_df)
        repaired_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(repaired_df.dropna(), [(7, "07", "7")])
    assert repaired_df.count() == 20_000


def test_forecast_runs_on_cleaned_history(spark, tmp_path):
    txn_rows = monthly_lines("007", [5, None] * 4) + monthly_lines("7", [None, 5] * 4)
    tables = {
        "ration_txns": txn_rows,
        "ration_cards": [registered("007")],
        "ration_members": [member("007", 30)],
    }
    data_dir = write_data_folder(tmp_path, **tables)
    cleaned_dir = str(tmp_path / "cleaned")
    output = str(tmp_path / "forecast")
    cli.main(["clean", "--data-dir", data_dir, "--output", cleaned_dir])
    options = ["--model", "linear", "--no-report", "--output", output]
    cli.main(
        ["forecast", "--data-dir", data_dir, "--cleaned-dir", cleaned_dir, *options]
    )
    assert_same_rows(read_forecast(spark, output), [("007", 5, "2025-09")])


def test_missed_month_is_assigned_first_matching_cause(spark, tmp_path):
    txn_rows = [
        *monthly_lines("steady", [10, 10, None, 10, 10]),
        *monthly_lines("mover", [4, 0, None, None]),
        line("mover", 4, 8, shop="S2"),
        *monthly_lines("shopless", [None, 3], shop=None),
        line(None, 3, 1),
    ]
    assert_same_rows(
        history.missed_month_causes(
            spark, write_data_folder(tmp_path, ration_txns=txn_rows)
        ),
        [
            ("S1", month(2), "paused", 1, 4),
            ("S1", month(3), "system_gap", 2, 14),
            ("S2", month(5), "shop_idle", 1, 6),
            ("UNKNOWN", month(3), "system_gap", 1, 3),
            ("UNKNOWN", month(4), "stopped", 1, 3),
            ("UNKNOWN", month(5), "stopped", 1, 3),
        ],
    )


def test_entitlement_rates_per_member_per_card_and_with_undefined_regression(
    spark, tmp_path
):
    households = [
        ("PH", 2, 11),
        ("PH", 4, 21),
        ("A", 1, 35),
        ("A", 6, 35),
        ("S", 3, 12),
        ("S", 3, 18),
        ("S", 0, 99),
    ]
    txn_rows = [
        row
        for n, (*_, kg) in enumerate(households)
        for row in monthly_lines(f"C{n}", [kg, 0])
    ]
    card_rows = [
        registered(f"C{n}", card_type, size)
        for n, (card_type, size, _) in enumerate(households)
    ]
    card_rows.append(registered("C1", "PH", "4.0"))
    data_dir = write_data_folder(tmp_path, ration_txns=txn_rows, ration_cards=card_rows)
    assert_same_rows(
        history.entitlement_rates(spark, data_dir),
        [
            ("PH", 41, 2, 2, 16, 32 / 6, 1, 5, 1),
            ("A", 41, 2, 2, 35, 10, 35, 0, None),
            ("S", 41, 2, 2, 15, 5, None, None, None),
        ],
    )


def test_linked_card_groups_handle_chain_and_star_graphs(spark, tmp_path):
    chain = [
        member(f"C{n:02d}", 30, member_id=f"M{n + step}")
        for n in range(20)
        for step in (0, 1, 1)
    ]
    star = [member(f"D{n:03d}", 30, member_id="everyone's") for n in range(300)]
    unlinked = [
        member("E", 30, member_id=None),
        member("F", 30, member_id=None),
        member(None, 30, member_id="M0"),
    ]
    tables = {
        "ration_members": chain + star + unlinked,
        "ration_txns": [line("C00", None, 4)] * 2,
    }
    assert_same_rows(
        history.linked_card_groups(spark, write_data_folder(tmp_path, **tables)),
        [
            (f"C{n:02d}", "C00", 20, 21, 2, 1 if n in (0, 19) else 2, 0 if n else 8)
            for n in range(20)
        ]
        + [(f"D{n:03d}", "D000", 300, 1, 1, 1, 0) for n in range(300)],
    )


def test_latest_shop_preserves_date_and_microsecond_timestamp(spark, tmp_path):
    days = [None, date(1, 1, 1), date(1969, 12, 31), date(9999, 12, 31)]
    timestamps = [
        None,
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime.max,
    ]
    visits = [(day, timestamp) for day in days for timestamp in timestamps]
    txn_rows = [
        line(f"C{last_index}", day, 1, shop=f"S{99 - n}", txn_ts=timestamp)
        for last_index in range(len(visits))
        for n, (day, timestamp) in enumerate(visits[: last_index + 1])
    ]
    latest_df = history.latest_shop(
        spark, write_data_folder(tmp_path, ration_txns=txn_rows)
    )
    assert_same_rows(
        latest_df, [(f"C{n}", f"S{99 - n}", *visit) for n, visit in enumerate(visits)]
    )
