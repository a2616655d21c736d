"""Workbook decoding against workbooks written by the test itself."""

from __future__ import annotations

import os
import tempfile
import zipfile

from benchmart.sources import xlsx

# A minimal workbook with made-up measurement rows: shared and inline strings, numbers,
# a sparse row and a second sheet.
WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Resumo" sheetId="1" r:id="rId1"/><sheet name="Dados Brutos" sheetId="2" r:id="rId2"/></sheets>
</workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>
</Relationships>"""
STRINGS = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>algoritmo</t></si><si><t>latencia_ms</t></si><si><t>ML-KEM-512</t></si><si><r><t>RSA</t></r><r><t>-2048</t></r></si>
</sst>"""
SHEET1 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="inlineStr"><is><t>total</t></is></c></row></sheetData></worksheet>"""
SHEET2 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="D1" t="inlineStr"><is><t>operacao</t></is></c></row>
<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2"><v>0.091001</v></c><c r="D2" t="inlineStr"><is><t>encap</t></is></c></row>
<row r="4"><c r="A4" t="s"><v>3</v></c><c r="D4" t="str"><f>LOWER("SIGN")</f><v>sign</v></c></row>
</sheetData></worksheet>"""


def write_workbook(path: str) -> None:
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", WORKBOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/sharedStrings.xml", STRINGS)
        zf.writestr("xl/worksheets/sheet1.xml", SHEET1)
        zf.writestr("xl/worksheets/sheet2.xml", SHEET2)


def test_decode_raw_sheet(spark):
    folder = tempfile.mkdtemp(prefix="benchmart-test-xlsx-")
    write_workbook(os.path.join(folder, "lote_1.xlsx"))
    cells = xlsx.read_sheet_cells(spark, folder)
    rows = {r.row_index: r for r in xlsx.raw_rows_from_cells(cells).collect()}
    assert set(rows) == {2, 4}
    assert (rows[2].algoritmo, rows[2].latencia_ms, rows[2].operacao) == ("ML-KEM-512", "0.091001", "encap")
    assert (rows[4].algoritmo, rows[4].latencia_ms, rows[4].operacao) == ("RSA-2048", None, "sign")
    assert rows[2].source_file.endswith("lote_1.xlsx")
    listing = xlsx.list_workbooks(spark, folder, "raw").first()
    assert listing.sheets == ["Resumo", "Dados Brutos"] and listing.kind == "raw"
    assert xlsx.read_sheet_cells(spark, folder, "fact_benchmark").count() == 0


STAR_SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="inlineStr"><is><t>sk_benchmark</t></is></c><c r="B1" t="inlineStr"><is><t>sk_algorithm</t></is></c>
<c r="C1" t="inlineStr"><is><t>execution_time_ms</t></is></c><c r="D1" t="inlineStr"><is><t>anotacao</t></is></c></row>
<row r="2"><c r="A2"><v>1</v></c><c r="B2"><v>7</v></c><c r="C2"><v>0.25</v></c><c r="D2" t="inlineStr"><is><t>ok</t></is></c></row>
<row r="3"><c r="A3"><v>2</v></c><c r="C3"><v>bad</v></c></row>
</sheetData></worksheet>"""


def test_decode_star_fact_sheet(spark):
    folder = tempfile.mkdtemp(prefix="benchmart-test-xlsx-star-")
    with zipfile.ZipFile(os.path.join(folder, "estrela.xlsx"), "w") as zf:
        zf.writestr("xl/workbook.xml", WORKBOOK.replace("Dados Brutos", "fact_benchmark"))
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/worksheets/sheet1.xml", SHEET1)
        zf.writestr("xl/worksheets/sheet2.xml", STAR_SHEET)
    facts = xlsx.star_fact_rows(xlsx.read_sheet_cells(spark, folder, "fact_benchmark"))
    rows = {r.sk_benchmark: r for r in facts.collect()}
    assert rows[1].sk_algorithm == 7 and rows[1].execution_time_ms == 0.25 and rows[1].anotacao == "ok"
    assert rows[2].sk_algorithm is None and rows[2].execution_time_ms is None and rows[2].memory_usage_mb is None
