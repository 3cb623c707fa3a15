"""Tests for parsing and loading import files. All files are synthetic, and some are intentionally malformed."""

import csv
import io
import zipfile
from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clubstats.etl import jobs
from clubstats.etl.layouts import FIELDS, LAYOUTS
from clubstats.functions.parsing import split_csv
from clubstats.session import prepare
from clubstats.sources import workbooks
from clubstats.sources.database import Database
from clubstats.sources.landing import LandingFolder, read_import_directory
from clubstats.sources.stored import StoredTable
from clubstats.sources.warehouse import Warehouse
from clubstats.streaming.jobs import import_payments_stream
from tests.support.expected import assert_matches_reference
from tests.support.stops import stopped_before_commit
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    read_table,
    tuples,
    utc,
    write_tables,
)
from tests.support.workbooks import make_workbook_from_xml, make_workbook


def file(
    file_id: int, target: str, file_format: str, content: bytes, **extra_fields
) -> dict:
    return extra_fields | dict(
        file_id=file_id,
        file_name=f"{target}-{file_id}.{file_format}",
        target_table=target,
        file_format=file_format,
        received_at=utc("2025-01-02"),
        content=content,
    )


@given(
    st.lists(st.text('a é",;\\|', min_size=1, max_size=10), min_size=60),
    st.sampled_from(",;|"),
)
def test_split_csv_matches_python_csv_reader(spark, lines, sep):
    fields_df = spark.createDataFrame(pa.table({"line": lines})).select(
        "line", split_csv(F.col("line"), F.lit(sep))
    )
    assert_same_rows(
        fields_df, [(line, next(csv.reader([line], delimiter=sep))) for line in lines]
    )


def test_invalid_rows_are_quarantined_with_first_validation_error(spark, tmp_path, out):
    cases = [
        ("1,1,15/01/2024, 25.505", "loaded"),
        ("2,1,31/02/2024,10.00", "bad_type"),
        ("2,1,,", "loaded"),
        ("3,1,45306,10.00", "bad_type"),
        (",1,15/01/2024,10.00", "missing_required"),
        ("4,1,15/01/2024,10.00", "duplicate_key"),
        ("4,99,15/01/2024,10.00", "duplicate_key"),
        ("5,1,15/01/2024,10.00,extra", "malformed"),
        ("6,99,15/01/2024,10.00", "orphan"),
        ("50,1,15/01/2024,10.00", "duplicate_key"),
    ]
    content = "\r\n".join(["header", *(line for line, _ in cases)]).encode()
    data_dir = write_tables(
        tmp_path / "data",
        members=[dict(member_id=1)],
        payments=[dict(payment_id=50, concept="dues")],
        import_files=[file(1, "payments", "csv", content)],
    )
    jobs.migrate_payments_csv(spark, data_dir, out)
    quarantine_df = (
        StoredTable(spark, f"{out}/quarantine/payments")
        .read()
        .select("file_name", "raw_text", "reason")
    )
    assert_same_rows(
        quarantine_df,
        [("payments-1.csv", *case) for case in cases if case[1] != "loaded"],
    )
    assert tuples(Warehouse(spark, out)["payments"]) == [
        (1, 1, date(2024, 1, 15), Decimal("25.51"), None, None),
        (2, 1, None, None, None, None),
        (50, None, None, None, None, "dues"),
    ]


def test_csv_parsing_is_consistent_across_charsets_and_delimiters(spark, tmp_path):
    fields = [
        "1",
        'Natación; "avanzada", 2',
        " padded ",
        "\x85\xa0ÿ",
        "#",
        '"' * 40_000,
    ]

    def make_csv_file(
        file_id: int, codec: str, charset: str | None, sep: str | None
    ) -> dict:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=sep or ",").writerows([["Nº"], fields])
        return file(
            file_id,
            "members",
            "csv",
            buffer.getvalue().encode(codec),
            charset=charset,
            sep=sep,
        )

    files = [
        make_csv_file(1, "utf-8-sig", "UTF-8", ";"),
        make_csv_file(2, "latin-1", "ISO-8859-1", ","),
        make_csv_file(3, "utf-8", None, None),
    ]
    staged_df = jobs.ingest_csv(spark, write_tables(tmp_path, import_files=files))
    assert tuples(staged_df.select(*FIELDS)) == [tuple(fields)] * 3


def test_large_csv_is_split_across_partitions_and_only_header_is_dropped(
    spark, tmp_path
):
    session = prepare(spark.newSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    content = "".join(f"{n},1,15/01/2024,{n}.50\r\n" for n in range(3000)).encode()
    data_dir = write_tables(
        tmp_path / "data", import_files=[file(1, "payments", "csv", content)]
    )
    landing = LandingFolder(session, str(tmp_path / "landing zone"))
    landing.deliver(Database(session, data_dir)["import_files"])
    assert (
        landing.csv_lines(["payments"])
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 10
    )
    assert_matches_reference(
        "ingest_csv",
        jobs.ingest_csv(session, data_dir, landing_dir=landing.path).toArrow(),
        data_dir,
    )


def test_ingest_xlsx_preserves_cell_positions_and_quarantines_unreadable_workbooks(
    spark, tmp_path, out
):
    rows_xml = """
        <row><c t="s"><v>0</v></c></row>
        <row><c><v>7</v></c><c t="s"><v>1</v></c><c t="str"><f>A2</f><v>formula</v></c></row>
        <row r="5"><c r="B5" s="1"/><c r="D5" t="inlineStr"><is><t> in line </t></is></c><c r="AA5"><v>1</v></c></row>
        <row r="6"><c r="A6" t="s"><v>2</v></c><c r="E6"><v>beyond the layout</v></c></row>
    """
    shared_strings = [
        "<t>header</t>",
        "<r><t>two </t></r><r><t>runs</t></r><rPh><t>reading aid</t></rPh>",
        "<t/>",
    ]
    contents = [
        make_workbook_from_xml({"Notas": "", "Datos": rows_xml}, shared_strings),
        make_workbook_from_xml({"Datos": rows_xml + "<row><c"}, shared_strings),
        make_workbook_from_xml({"Datos": rows_xml}, shared_strings[:2]),
        make_workbook([["1"]], sheet="datos"),
        make_workbook([["1"]])[:-30],
        b"",
    ]
    files = [file(n, "payments", "xlsx", content) for n, content in enumerate(contents)]
    staged_df = jobs.ingest_xlsx(
        spark, write_tables(tmp_path / "data", import_files=files), out
    )
    assert tuples(staged_df.select("file_id", "row_no", *FIELDS[:5])) == [
        (0, 2, "7", "two runs", "formula", None, None),
        (0, 5, None, None, None, " in line ", None),
    ]
    unreadable_df = (
        StoredTable(spark, f"{out}/quarantine/unreadable_files")
        .read()
        .where("reason <> ''")
    )
    assert tuples(unreadable_df.select("file_name")) == [
        (f"payments-{n}.xlsx",) for n in range(1, 6)
    ]


def test_import_directory_is_delivered_idempotently_and_migrated(
    spark, tmp_path, empty_dir, out
):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "socios 1.CSV").write_bytes(
        "header\n1;Núñez;;;;\n".encode("latin-1")
    )
    (exports_dir / "more.xlsx").write_bytes(make_workbook([["2", "Øle"]]))
    (exports_dir / "notes.txt").write_text("not an import file")
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    for _ in range(2):
        landing.deliver(
            read_import_directory(spark, str(exports_dir), "members", "ISO-8859-1", ";")
        )
    assert tuples(landing.files(["members"]).select("file_name")) == [
        ("more.xlsx",),
        ("socios 1.CSV",),
    ]
    jobs.migrate_database(spark, empty_dir, out, landing.path)
    assert tuples(
        Warehouse(spark, out)["members"].select("member_id", "member_name")
    ) == [(1, "Núñez"), (2, "Øle")]


def test_foreign_keys_resolve_to_members_loaded_in_same_run(spark, tmp_path):
    files = [
        file(1, "payments", "csv", b"header\n1,500,,\n2,501,,\n"),
        file(2, "members", "xlsx", make_workbook([["500"], ["501"]])),
        file(3, "members", "csv", b"header\n501,,,,,\n"),
    ]
    report_df = jobs.migrate_database(spark, write_tables(tmp_path, import_files=files))
    assert tuples(
        report_df.select("file_id", "n_loaded", "n_duplicate_key", "n_orphan")
    ) == [
        (1, 1, 0, 1),
        (2, 1, 1, 0),
        (3, 0, 1, 0),
    ]


def test_interrupted_migration_resumes_with_same_report_and_no_duplicates(
    spark, awkward_dir, out
):
    with stopped_before_commit("finance/payments", after=1):
        jobs.migrate_database(spark, awkward_dir, out)
    report = jobs.migrate_database(spark, awkward_dir, out).toArrow()
    assert_matches_reference("migrate_database", report, awkward_dir)
    loaded_counts = Counter()
    rejected_counts = Counter()
    for row in report.to_pylist():
        loaded_counts[row["target_table"]] += row["n_loaded"]
        rejected_counts[row["target_table"]] += row["n_records"] - row["n_loaded"]
    for target in LAYOUTS:
        assert loaded_counts[target]
        assert (
            Warehouse(spark, out)[target].count()
            == len(read_table(awkward_dir, target)) + loaded_counts[target]
        )
        assert (
            StoredTable(spark, f"{out}/quarantine/{target}").read().count()
            == rejected_counts[target]
        )


def test_migration_is_independent_of_delivery_order_and_batching(
    spark, pool, empty_dir, tmp_path
):
    first_batch = [
        file(1, "members", "csv", b"h\n500,,,,,\n501,,,,,"),
        file(2, "payments", "csv", b"h\n7,501,,\n8,500,,\n9,502,,"),
    ]
    second_batch = [
        file(3, "members", "csv", b"h\n500,,,,,\n502,,,,,"),
        file(4, "payments", "csv", b"h\n7,501,,"),
    ]

    def run_migration(run_id: int, batches: list[list[dict]]) -> list[list[tuple]]:
        out_dir = str(tmp_path / str(run_id))
        landing = LandingFolder(spark, f"{out_dir}/landing")
        for files in batches:
            landing.deliver(
                spark.createDataFrame(make_arrow_table("import_files", files))
            )
            report_df = jobs.migrate_database(spark, empty_dir, out_dir, landing.path)
        key_dfs = [
            Warehouse(spark, out_dir)[target].select(fields[0])
            for target, fields in LAYOUTS.items()
        ]
        quarantine_dfs = [
            StoredTable(spark, f"{out_dir}/quarantine/{target}").read()
            for target in LAYOUTS
        ]
        return [tuples(df) for df in (*key_dfs, *quarantine_dfs, report_df)]

    single_batch_result, *incremental_results = pool.map(
        run_migration,
        range(3),
        [
            [first_batch + second_batch],
            [first_batch, second_batch],
            [second_batch, first_batch],
        ],
    )
    assert single_batch_result[:3] == [[(501,), (502,)], [(9,)], []]
    assert incremental_results == [single_batch_result, single_batch_result]


def test_batch_and_streaming_handle_blank_headers_and_unknown_charsets_consistently(
    spark, tmp_path, out
):
    files = [
        file(1, "payments", "csv", b"\n7,1,,\n8,1,,\n"),
        file(2, "payments", "csv", b" \r\n\r\n9,1,,\r\n"),
        file(3, "payments", "csv", b"header\n10,1,,\n", charset="windows-1252"),
    ]
    data_dir = write_tables(tmp_path / "data", import_files=files)
    assert tuples(jobs.ingest_csv(spark, data_dir, out).select("field_1")) == [
        ("7",),
        ("8",),
        ("9",),
    ]
    assert tuples(
        import_payments_stream(spark, data_dir, out).select("payment_id")
    ) == [(7,), (8,), (9,)]
    for table in ("quarantine/unreadable_files", "import_payments_stream/quarantine"):
        quarantine_df = (
            StoredTable(spark, f"{out}/{table}").read().select("file_id", "reason")
        )
        assert tuples(quarantine_df) == [(3, "unknown charset windows-1252")]


def test_large_workbook_is_parsed_in_bounded_batches(monkeypatch):
    buffer = io.BytesIO(make_workbook([[str(n)] for n in range(24)]))
    with zipfile.ZipFile(buffer, "a") as archive:
        archive.writestr("xl/media/image1.png", b"")
        archive.getinfo("xl/media/image1.png").file_size = 2**40
    monkeypatch.setattr(workbooks, "ROWS_PER_BATCH", 10)
    batches = list(
        workbooks._parse_workbook_batches(
            [pa.record_batch({"file_id": [1], "content": [buffer.getvalue()]})],
            "Datos",
            1,
        )
    )
    assert [(batch.num_rows, batch["problem"].null_count) for batch in batches] == [
        (10, 10),
        (10, 10),
        (5, 5),
    ]
