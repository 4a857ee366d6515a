"""Parsing export files written by the test, and resumable ingest after a stop."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import zipfile

import pytest

from routewise.plans import ingest_jobs
from routewise.sources import exports
from routewise.sources.csv_lines import parse_csv_files
from routewise.sources.export_format import parse_xlsx

# Made-up export text: BOM, CRLF, reordered columns, quotes, bad lines.
CSV_TEXT = (
    "\ufeff,country,tmsp,amount,success,PSP,3D_secured,card\r\n"
    "0,Germany,2025-03-01 10:00:00,100,0,UK_Card,0,Alpha\r\n"
    '1," Deutschland ",2025-03-01 10:00:05.25,"12,00",1,UK_Card,0,Alpha\r\n'
    '2,"Say ""hi""",2025-03-01 10:00:09,7.5,,Moneycard,1,\r\n'
    "3,Germany,31/02/2025 25:61,100,0,UK_Card,0,Alpha\r\n"
    "4,Germany,2025-03-01 11:00:00\r\n"
    "5,Austria,2025-03-01 12:00:00,n/a,0,Goldcard,0,Beta\r\n"
    "6,Austria,,3,1,Goldcard ,0,Beta\r\n"
)


def _xlsx(rows: list[list], notes: bool = True) -> bytes:
    """A minimal workbook: first sheet 'attempts' with inline and shared strings, a 'notes' sheet."""
    shared = ["PSP", "Simplecard"]

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, str) and v in shared:
            return f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>'
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    body = ""
    for r, values in enumerate(rows, start=1):
        body += f'<row r="{r}">' + "".join(cell(f"{chr(65 + i)}{r}", v) for i, v in enumerate(values)) + "</row>"
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="attempts" sheetId="1" r:id="rId1"/><sheet name="notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>',
        )
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


XLSX_ROWS = [
    [None, "tmsp", "country", "amount", "success", "PSP", "3D_secured", "card"],
    [0, 45738.39129629629, "Germany", 89, 0, "Simplecard", 0, "Nova"],
    [1, 0, "Germany", 100, None, "Simplecard", 1, None],
    [2, 45738.5, "Austria", "n/a", 1, "UK_Card", 0, "Nova"],
]


def _csv_file(spark, content: bytes):
    return spark.createDataFrame([("a.csv", content)], "file_name string, content binary")


def test_csv_lines(spark):
    out = parse_csv_files(_csv_file(spark, CSV_TEXT.encode("utf-8"))).collect()
    good = {r.line_no: r for r in out if r.kind == "row"}
    bad = {r.line_no: r for r in out if r.kind == "bad"}
    assert sorted(good) == [0, 2, 6] and sorted(bad) == [1, 3, 4, 5]
    assert good[0].tmsp == dt.datetime(2025, 3, 1, 10, 0) and good[0].country == "Germany"
    assert good[2].country == 'Say "hi"' and good[2].success is None and good[2].card is None
    assert good[6].tmsp is None and good[6].PSP == "Goldcard "
    assert bad[4].raw == "4,Germany,2025-03-01 11:00:00" and bad[4].reason == "expected 8 fields, found 3"
    assert bad[5].reason == "bad amount: n/a" and bad[5].country is None


def test_csv_fields_survive_writing_and_reading(spark):
    # Made-up texts with every character that matters to the format, and one very long field.
    rng = random.Random(5)
    texts = ["".join(rng.choices('ab ",\r\u00e9\u4e2d', k=rng.randint(1, 9))) for _ in range(500)] + ['"' * 100_000]
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, lineterminator="\r\n")
    writer.writerow(["", "card", "other", "country"])
    writer.writerows([i, text, "x", text[::-1]] for i, text in enumerate(texts))
    rows = parse_csv_files(_csv_file(spark, buffer.getvalue().encode())).collect()
    assert {r.row_label: (r.kind, r.card, r.country) for r in rows} == {i: ("row", t, t[::-1]) for i, t in enumerate(texts)}


def test_csv_files_without_lines(spark):
    for content in (b"", b"\xef\xbb\xbf", b",tmsp,country", b",tmsp,country\r\n"):
        assert parse_csv_files(_csv_file(spark, content)).count() == 0


def test_xlsx_rows():
    out = list(parse_xlsx(_xlsx(XLSX_ROWS)))
    good = {item[1]: item[2] for item in out if item[0] == "row"}
    assert sorted(good) == [0, 1] and [i[1] for i in out if i[0] == "bad"] == [2]
    assert good[0]["tmsp"] == dt.datetime(2025, 3, 22, 9, 23, 28) and good[0]["PSP"] == "Simplecard"
    assert good[1]["tmsp"] == dt.datetime(1899, 12, 30) and good[1]["success"] is None and good[1]["card"] is None


def _files(spark):
    rows = [
        ("exports/a.csv", "csv", dt.datetime(2025, 3, 2), CSV_TEXT.encode("utf-8")),
        ("exports/b.xlsx", "xlsx", dt.datetime(2025, 3, 1), _xlsx(XLSX_ROWS)),
        ("exports/a-resent.csv", "csv", dt.datetime(2025, 3, 5), CSV_TEXT.encode("utf-8")),
    ]
    return spark.createDataFrame(
        [(n, t, r, len(c), c) for n, t, r, c in rows],
        "file_name string, file_type string, received_at timestamp_ntz, size_bytes long, content binary",
    )


def test_spark_parse_and_resume_after_stop(spark, tmp_path):
    files = _files(spark)
    parsed = exports.parse_export_files(files)
    full = sorted(tuple(r) for r in exports.good_rows(parsed).collect())
    assert len(full) == 3 + 2 + 3
    assert exports.bad_lines(parsed).count() == 4 + 1 + 4
    table = str(tmp_path / "table")
    assert ingest_jobs.ingest_run(spark, files, table, max_files=1) == 1
    with pytest.raises(RuntimeError):
        ingest_jobs.ingest_run(spark, files, table, max_files=1, fail_before_commit=True)
    while ingest_jobs.ingest_run(spark, files, table, max_files=1):
        pass
    resumed = sorted(tuple(r) for r in ingest_jobs.committed_rows(spark, table).collect())
    assert resumed == full


def test_unreadable_input_is_kept_apart(spark):
    # Deliberately broken input, made up for the test: each bad line or file must leave the others alone.
    lines = [
        b",tmsp,country,amount,success,PSP,3D_secured,card",
        b"0,2025-03-01 10:00:00,Ger\rmany,1,0,UK_Card,0,A",  # a lone carriage return is text
        b"1,2025-03-01 10:00:00,X,1,4294967296,UK_Card,0,A",
        b"2,9999-12-31 23:59:59,X,1,0,UK_Card,0,A",
        b"3,2025-03-01 10:00:00,\xff\xfe,1,0,UK_Card,0,A",
        b"4,2025-03-01 10:00:00,X,1,0,UK_Card,0,A",
    ]
    whole = _xlsx(XLSX_ROWS)
    contents = {"a.csv": b"\n".join(lines), "b.xlsx": b"no workbook", "c.xlsx": whole[: len(whole) // 2], "d.xlsx": whole}
    files = spark.createDataFrame(
        [(n, n[-4:].strip("."), dt.datetime(2025, 3, 2), len(c), c) for n, c in contents.items()],
        "file_name string, file_type string, received_at timestamp_ntz, size_bytes long, content binary",
    )
    parsed = exports.parse_export_files(files).cache()
    good = {(r.file_name, r.line_no): r for r in exports.good_rows(parsed).collect()}
    assert sorted(good) == [("a.csv", 0), ("a.csv", 2), ("a.csv", 4), ("d.xlsx", 0), ("d.xlsx", 1)]
    assert good["a.csv", 0].country == "Ger\rmany" and good["a.csv", 2].tmsp == dt.datetime(9999, 12, 31, 23, 59, 59)
    bad = exports.bad_lines(parsed).collect()
    assert sorted((r.file_name, r.line_no or 0) for r in bad) == [("a.csv", 1), ("a.csv", 3), ("b.xlsx", 0), ("c.xlsx", 0), ("d.xlsx", 2)]
    assert all(r.reason for r in bad)


def test_from_files_to_expected_fees(spark, small_dir):
    row = ingest_jobs.evaluate_export_files(spark, small_dir).first()
    assert row.attempts == ingest_jobs.ingest_export_files(spark, small_dir).count()
    assert 0 < row.test_rows <= row.attempts / 5 + 1 and 0 <= row.accuracy <= 1
    assert 0.5 * row.test_rows <= row.total_expected_cost <= row.test_rows
