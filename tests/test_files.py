"""Tests for reading workbooks and text files from disk and writing CSV reports."""

import csv
from pathlib import Path

from paytally.sources.csv_reports import write_monthly_csv
from paytally.sources.text_files import scan_text_lines
from paytally.sources.workbooks import scan_workbooks
from tests.support import parse_date, values, write_workbook


def test_scan_workbooks_converts_all_cell_types_to_strings(spark, tmp_path):
    write_workbook(
        tmp_path / "pay office" / "año 50%+1.xlsx",
        {"S": """
            <row r="2"><c r="B2" t="s"><v>1</v></c><c r="D2" t="s"><v>0</v></c><c r="F2"/></row>
            <row r="3"><c r="A3" t="inlineStr"><is><t> </t></is></c></row>
            <row r="7"><c><v>17</v></c><c><v>4836.8299999999999</v></c><c><v>1.5E-7</v></c>
                <c s="3"><v>-2.50</v></c><c t="b"><v>1</v></c><c t="str"><f>A1</f><v>x</v></c></row>
            <row><c s="1"><v>45351</v></c><c s="2"><v>45351.75</v></c>
                <c t="d"><v>2024-03-01T00:00:00</v></c></row>"""},
        sharedStrings="""<si><t>007 &amp; a_x000D_b</t></si>
            <si><r><t>PE</t></r><r><t>ÑA </t></r><rPh><t>hint</t></rPh></si>""",
        styles="""<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yy hh:mm"/>
            <numFmt numFmtId="165" formatCode="[Red]0.00 &quot;days&quot;"/></numFmts>
            <cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>""",
    )
    rows_df = scan_workbooks(spark, str(tmp_path)).rows
    assert set(values(rows_df, "ruta", "hoja")) == {("pay office/año 50%+1.xlsx", "S")}
    assert values(rows_df, "fila", "celdas") == [
        (2, [None, "PEÑA", None, "007 & a\rb"]),
        (7, ["17", "4836.83", "0.00000015", "-2.5", "TRUE", "x"]),
        (8, ["2024-02-29", "2024-02-29 18:00:00", "2024-03-01"]),
    ]


def test_scan_workbooks_selects_sheet_by_name_or_index_and_skips_rows(spark, tmp_path):
    write_workbook(
        tmp_path / "a.xlsx", {"ONE": [["x"], ["y"]], "TWO": [["banner"], ["data"]]}
    )
    for sheet in ("TWO", 2):
        rows_df = scan_workbooks(spark, str(tmp_path), sheet, skip=1).rows
        assert values(rows_df, "hoja", "fila", "celdas") == [("TWO", 2, ["data"])]


def test_corrupt_workbooks_are_reported_and_yield_no_rows(spark, tmp_path):
    # Both kinds of corruption are synthetic.
    (tmp_path / "no_archive.xlsx").write_bytes(b"not a workbook")
    write_workbook(tmp_path / "cut.xlsx", {"ONE": [["x"]], "TWO": "<row><c>"})
    write_workbook(tmp_path / "good.xlsx", {"ONE": [["y"]]})
    scan = scan_workbooks(spark, str(tmp_path))
    assert values(scan.rows, "ruta") == ["good.xlsx"]
    assert values(scan.unreadable, "ruta") == ["cut.xlsx", "no_archive.xlsx"]


def test_latin_1_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "200")
    lines = [f"PEÑA {number}" if number % 7 else "" for number in range(150)]
    (tmp_path / "a b.txt").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode("latin-1")
    )
    (tmp_path / "c.txt").write_bytes("\n".join(lines).encode("latin-1"))
    assert values(scan_text_lines(spark, str(tmp_path))) == [
        (name, line_number, line)
        for name in ("a b.txt", "c.txt")
        for line_number, line in enumerate(lines, 1)
    ]


def test_csv_quotes_all_strings_but_not_nulls(spark, tmp_path):
    march = parse_date("2024-03-01")
    report_df = spark.createDataFrame(
        [(march, None, 1), (march, "NA", None), (march, 'A "B",\nC', 3)],
        "report_month date, name string, amount int",
    )
    folders = write_monthly_csv(report_df, str(tmp_path / "out"), [march], ["name"])
    assert [part.read_text() for part in Path(folders[march]).glob("part-*")] == [
        '"name","amount"\n"A ""B"",\nC",3\n"NA",NA\nNA,1\n'
    ]


def test_csv_part_files_are_sorted_with_one_header_each(spark, tmp_path, many_blocks):
    months = [
        parse_date("2024-01-01"),
        parse_date("2024-02-01"),
        parse_date("2024-03-01"),
    ]
    report_df = spark.range(400).selectExpr(
        "make_date(2024, 1 + id % 2, 1) AS report_month", "id"
    )
    folders = write_monthly_csv(
        report_df.repartition(5), str(tmp_path / "out"), months, ["id"]
    )
    for month, expected_ids in zip(months, (range(0, 400, 2), range(1, 400, 2), [])):
        part_files = sorted(Path(folders[month]).glob("part-*"))
        parts = [list(csv.reader(path.read_text().splitlines())) for path in part_files]
        assert len(parts) > (1 if expected_ids else 0) and all(
            part[0] == ["id"] for part in parts
        )
        assert [int(row[0]) for part in parts for row in part[1:]] == list(expected_ids)
