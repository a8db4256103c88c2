import os
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from rationcast.errors import SchemaMismatchError
from rationcast.plans import ingest
from rationcast.plans.ingest import DeliveryStore
from rationcast.queries import loading
from rationcast.sources import deliveries
from rationcast.sources.schemas import CARDS_LAYOUT, conform
from rationcast.sources.workspace import create_small_df
from tests import brute_force
from tests.builders import build_raw_df, settings, write_data_folder
from tests.compare import assert_same_rows

# All file contents in this module, including the corrupted ones, are synthetic test data.
TXN_HEADER = "TXN_NO,card_no,TXNDATETIME2,home_fps,card_category,ALLOTMENT_MONTH,COMMODITY_CODE,qty\n"
CARD_HEADER = "card_no,CARD_TYPE,NO_OF_MEMBERS\n"
EDGE_CASE_HEADER = '\ufeff\r\n\n"NO_OF_MEMBERS",x,card_no,CARD_TYPE,card_no\r\n'
EDGE_CASE_FILES = [
    (
        "ok",
        "transactions",
        TXN_HEADER
        + "1,007,2025-03-09 02:30:00,S1,A,2024-02-29,4.1e1, 5 \n2,007,,,,,41.5,abc\n3",
    ),
    ("ok", "cards", EDGE_CASE_HEADER + '"4",," 0""1, ",A,9\r\n\r\n"",,"""",\r\n \n'),
    ("ok", "cards", CARD_HEADER),
    ("ok", "cards", CARD_HEADER + f'"{'a,""' * 30_000}",a\rb,NaN\n' + CARD_HEADER),
    (
        "ok",
        "members",
        "card_no,slno,age,gender,member_id\n1,3000000000,1e400,नारी,M\n1,2.0,-1,,\n",
    ),
    ("unknown_kind", "invoices", 'a"\n1\n2'),
    ("empty", "cards", ""),
    ("empty", "members", "\ufeff\r\n\n"),
    ("broken_quoting", "cards", 'card_no\n1,2\n"open'),
    ("broken_quoting", "cards", CARD_HEADER + '1,a"b,2'),
    ("broken_quoting", "cards", CARD_HEADER + '1,"A" ,2'),
    ("broken_quoting", "cards", CARD_HEADER + '1,"two\nlines",2'),
    ("broken_quoting", "cards", '"' + CARD_HEADER),
    ("missing_column", "cards", "card_no,card_type,NO_OF_MEMBERS\n1,A,2,3"),
    ("long_line", "cards", CARD_HEADER + "1,A,2,"),
    ("long_line", "transactions", TXN_HEADER + "1,1,never\n1,,,,,,,,"),
    *(
        ("bad_date", "transactions", f"{TXN_HEADER}1,1,{timestamp},S1,A,{day},41,5")
        for timestamp, day in [
            ("", "2025-02-29"),
            ("", "2025-2-01"),
            ("", " 2025-02-01"),
            ("", "0000-01-01"),
            ("", "2025-02-01 00:00:00"),
            ("2025-02-01", ""),
            ("2025-02-01T10:00:00", ""),
            ("2025-02-01 24:00:00", ""),
            ("2025-02-01 23:59:60", ""),
        ]
    ),
]
LOADERS = {
    "transactions": loading.load_transactions_csv,
    "members": loading.load_members_csv,
    "cards": loading.load_cards_csv,
}


def build_file_rows(files) -> list[dict]:
    return [
        {"file_id": n, "kind": kind, "content": content}
        for n, (*_, kind, content) in enumerate(files)
    ]


def get_expected_file_statuses(files) -> list[tuple]:
    return [
        (f["file_id"], f["kind"], *brute_force.load_csv(f["kind"], f["content"])[0])
        for f in files
    ]


def get_expected_records(files, kind) -> list[tuple]:
    return [
        (file["file_id"], record_no, *row)
        for file in files
        if file["kind"] == kind
        for record_no, row in enumerate(
            brute_force.load_csv(kind, file["content"])[1], start=1
        )
    ]


@pytest.fixture(params=["generated", "odd"])
def delivered(request, medium_data, tmp_path) -> tuple[str, list[dict]]:
    if request.param == "generated":
        return (
            medium_data,
            pq.read_table(f"{medium_data}/csv_files.parquet").to_pylist(),
        )
    rng = random.Random(7)
    fuzzed_files = [
        ("cards", CARD_HEADER + "".join(rng.choices('"",,1 \n', k=7)))
        for _ in range(1500)
    ]
    files = build_file_rows(EDGE_CASE_FILES + fuzzed_files)
    return write_data_folder(tmp_path, csv_files=files), files


def test_validation_reports_expected_status_for_each_edge_case(spark, tmp_path):
    status_df = loading.validate_csv_files(
        spark, write_data_folder(tmp_path, csv_files=build_file_rows(EDGE_CASE_FILES))
    )
    assert [row.status for row in status_df.orderBy("file_id").collect()] == [
        status for status, *_ in EDGE_CASE_FILES
    ]


def test_file_statuses_match_reference_parser(spark, delivered):
    data_dir, files = delivered
    assert_same_rows(
        loading.validate_csv_files(spark, data_dir), get_expected_file_statuses(files)
    )


@pytest.mark.parametrize("kind", LOADERS)
def test_records_match_reference_parser(spark, delivered, kind):
    data_dir, files = delivered
    assert_same_rows(LOADERS[kind](spark, data_dir), get_expected_records(files, kind))


def test_load_preserves_leading_zeros_and_wall_clock_time(spark, tmp_path):
    records_df = loading.load_transactions_csv(
        spark,
        write_data_folder(tmp_path, csv_files=build_file_rows(EDGE_CASE_FILES[:1])),
    )
    expected_row = (
        0,
        1,
        "1",
        "007",
        None,
        None,
        datetime(2025, 3, 9, 2, 30),
        "S1",
        "A",
        date(2024, 2, 29),
        41,
        5,
    )
    assert_same_rows(records_df.filter("record_no = 1"), [expected_row])


def test_folder_load_with_small_input_splits_matches_whole_file_parsing(
    spark, tmp_path
):
    long_file = (
        "cards",
        "\n" * 5000
        + CARD_HEADER
        + "".join(f"{n},A,{n % 7}\r\n\n" for n in range(3000)),
    )
    files = [
        file | {"file_id": f"{file['kind']}/office+100% {file['file_id']}.csv"}
        for file in build_file_rows([*EDGE_CASE_FILES, long_file])
    ]
    input_dir = tmp_path / "card office"
    for file in files:
        (input_dir / file["kind"]).mkdir(parents=True, exist_ok=True)
        (input_dir / file["file_id"]).write_bytes(file["content"].encode())

    store = DeliveryStore(spark, str(tmp_path / "store"))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "512",
        },
    ):
        store.load_folder(str(input_dir))
    # Folder loads infer the file kind only from a valid header, so no file is rejected as unknown_kind.
    expected = get_expected_file_statuses(
        [file | {"kind": file["kind"].replace("invoices", "cards")} for file in files]
    )
    assert_same_rows(
        store.verdicts().drop("kind"),
        [(file_id, *result) for file_id, _, *result in expected],
    )
    for kind in LOADERS:
        assert_same_rows(store.records(kind), get_expected_records(files, kind))


def test_incremental_folder_load_ingests_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store = DeliveryStore(spark, str(tmp_path / "store"))
    input_dir.mkdir()
    with pytest.raises(FileNotFoundError):
        store.load_folder(str(input_dir))
    for name in ("cards 1.csv", "cards 2.csv", "cards 2.csv"):
        (input_dir / name).write_text(CARD_HEADER + "7,A,2")
        store.load_folder(str(input_dir))
    assert_same_rows(
        store.records("cards").select("file_id", "card_no"),
        [("cards 1.csv", "7"), ("cards 2.csv", "7")],
    )


def test_small_files_are_packed_into_few_partitions(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    store = DeliveryStore(spark, str(tmp_path / "store"))
    input_dir.mkdir()
    for n in range(320):
        (input_dir / f"{n}.csv").write_text(f"{CARD_HEADER}{n},A,2")
    partition_counts = []
    original_scratch_table = deliveries.scratch_table

    def record_partition_count(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_scratch_table(df)

    monkeypatch.setattr(deliveries, "scratch_table", record_partition_count)
    spark.conf.unset("spark.sql.files.openCostInBytes")
    with settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
        store.load_folder(str(input_dir))
    assert (
        partition_counts[0] <= 3
        and spark.conf.get("spark.sql.files.openCostInBytes", None) is None
    )
    assert_same_rows(
        store.records("cards").select("card_no"), [(str(n),) for n in range(320)]
    )


def test_file_kind_is_inferred_from_header_not_path(spark, tmp_path):
    cases = {
        "card_transactions.csv": (TXN_HEADER, "transactions", "ok"),
        "smart_card/transactions.csv": (TXN_HEADER, "transactions", "ok"),
        "members.csv": (CARD_HEADER, "cards", "ok"),
        "both.csv": (f"CARD_TYPE,NO_OF_MEMBERS,{TXN_HEADER}", "transactions", "ok"),
        "txn.csv": ("card_no,qty\n", None, "missing_column"),
    }
    (tmp_path / "inbox/smart_card").mkdir(parents=True)
    for name, (header, *_) in cases.items():
        (tmp_path / "inbox" / name).write_text(f"{header}1,2")
    store = DeliveryStore(spark, str(tmp_path / "store"))
    store.load_folder(str(tmp_path / "inbox"))
    expected = [(name, *result) for name, (_, *result) in cases.items()]
    assert_same_rows(store.verdicts().select("file_id", "kind", "status"), expected)


def test_modified_file_replaces_its_rows_or_drops_them_if_rejected(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store = DeliveryStore(spark, str(tmp_path / "store"))
    input_dir.mkdir()
    (input_dir / "steady.csv").write_text(CARD_HEADER + "0,A,1")
    for mtime, rows, expected_cards in [
        (1, "1,A,1", "01"),
        (1, "1,A,1\n2,A,1", "012"),
        (2, '1,A,1\n2,",1', "0"),
    ]:
        (input_dir / "growing.csv").write_text(CARD_HEADER + rows)
        os.utime(input_dir / "growing.csv", (mtime, mtime))
        store.load_folder(str(input_dir))
        assert_same_rows(store.records("cards").select("card_no"), zip(expected_cards))
    expected_statuses = [("steady.csv", "ok"), ("growing.csv", "broken_quoting")]
    assert_same_rows(store.verdicts().select("file_id", "status"), expected_statuses)


def test_every_rejected_file_is_logged(spark, tmp_path, caplog):
    DeliveryStore(spark, str(tmp_path)).load_table(
        build_raw_df(spark, "csv_files", build_file_rows([("cards", "")] * 30)), "cards"
    )
    assert all(f"Refused file {n}: empty" in caplog.text for n in range(30))


def test_load_is_idempotent_across_failures_and_reruns(spark, tmp_path, monkeypatch):
    files = build_file_rows(
        [
            ("cards", CARD_HEADER + "1,A,2"),
            ("cards", 'broken"'),
            ("cards", CARD_HEADER + "2,S,1"),
        ]
    )

    def load(input_files):
        store = DeliveryStore(spark, str(tmp_path))
        store.load_table(build_raw_df(spark, "csv_files", input_files), "cards")
        return store

    load(files[:2])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "typed_records", lambda *_: 1 / 0)
        load(files)
    load(files)
    store = load(files)
    assert_same_rows(store.records("cards"), get_expected_records(files, "cards"))
    assert_same_rows(
        store.refused().select("file_id", "status"), [(1, "broken_quoting")]
    )


def test_conform_resolves_columns_by_name_or_header(spark):
    rows = [
        {"extra": 1, "NO_OF_MEMBERS": float("nan"), "CARD_TYPE": "A", "card_no": 42}
    ]
    df = create_small_df(
        spark, rows, "extra int, NO_OF_MEMBERS double, CARD_TYPE string, card_no long"
    )
    assert_same_rows(conform(df, CARDS_LAYOUT), [("42", None, None, "A", None)])
    with pytest.raises(SchemaMismatchError, match="card_type"):
        conform(df.drop("CARD_TYPE"), CARDS_LAYOUT)
