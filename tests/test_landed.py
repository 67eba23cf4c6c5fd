"""Files as they land: JSON documents, workbooks and a CSV export, all made up here."""

import datetime as dt
import io
import json
import zipfile

import pytest

from grainlens.plans import ingest
from grainlens.sources.files import sheet_cells
from grainlens.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 1, 1)


def fetches(spark, names):
    return spark.createDataFrame([(i, "market", "Rice", DAY + dt.timedelta(i), "success", None, 1, name) for i, name in enumerate(names)], SCHEMAS["fetch_log"])


def test_documents_give_their_records_and_the_rest_is_listed(spark, tmp_path):
    record = {"State": "punjab", "District": "Moga", "Market": "Moga", "Arrival_Date": "03/01/2026", "Modal_Price": "2,000"}
    documents = {
        "2026/01/a.json": json.dumps({"records": [record, {**record, "modalprice": "9", " MODAL_PRICE ": "2100", "Market": "Dagru"}]}),
        "2026/01/b.json": json.dumps({"count": 2, "records": [{**record, "Modal_Price": None, "modalprice": 2200.5, "market_name": "x", "Market": " ", "extra": {"a": [1]}}, None]}),
        "2026/02/empty.json": '{"records": []}', "2026/02/error.json": '{"error": "timeout"}', "cut.json": json.dumps({"records": [record]})[:60], "page.json": "<html></html>",
        "unknown.json": json.dumps({"records": [record]}),
    }
    for name, text in documents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    states = spark.createDataFrame([("Punjab", ["PB"], None, None, None, None)], SCHEMAS["state_profile"])
    log = fetches(spark, [n for n in documents if n != "unknown.json"])
    for root in (str(tmp_path), f"file://{tmp_path}/"):
        found = ingest.landed_market(spark, root, log, states).collect()
        assert sorted((r.state, r.market, r.price_rs_per_qtl) for r in found) == [("Punjab", "Dagru", 2100.0), ("Punjab", "Moga", 2000.0), ("Punjab", "X", 2200.5)]
    rejected = {r.file_path: r.problem for r in ingest.rejected_documents(spark, str(tmp_path)).collect()}
    assert rejected == {"2026/02/empty.json": "empty list of records", **{n: "no list of records" for n in ("2026/02/error.json", "cut.json", "page.json")}}


MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheets, shared=()):
    """An .xlsx file with these sheets (name -> XML of its rows); the files of the sheets are numbered from the last one."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        names = list(sheets)
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets>' + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="r{i}"/>' for i, n in enumerate(names)) + "</sheets></workbook>")
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(f'<Relationship Id="r{i}" Type="x" Target="{"/xl/" * (i % 2)}worksheets/sheet{len(names) - i}.xml"/>' for i in range(len(names))) + "</Relationships>")
        for i, rows in enumerate(sheets.values()):
            book.writestr(f"xl/worksheets/sheet{len(names) - i}.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
        if shared:
            book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>" + "".join(f"<si>{x}</si>" for x in shared) + "</sst>")
    return out.getvalue()


ROWS = (
    '<row r="8"><c r="A8" t="s"><v>0</v></c><c r="B8" t="inlineStr"><is><r><t>Pun</t></r><r><t>jab</t></r></is></c><c r="C8" t="s"><v>1</v></c><c r="D8"><v>1.5</v></c><c r="I8"><f>1+1</f><v>2</v></c><c r="N8" t="str"><v>1,300</v></c></row>'
    '<row r="11"><c r="C11" t="s"><v>1</v></c><c r="D11"><v>3</v></c></row>'
)
SHARED = ("<t>Rice</t><rPh><t>aid</t></rPh>", "<r><t>Kha</t></r><r><t>rif</t></r>")


def test_cells_keep_their_place_and_text():
    assert sheet_cells(workbook({"Notes": "", "Data": ROWS}, SHARED)) == [
        (7, ["Rice", "Punjab", "Kharif", "1.5", None, None, None, None, "2", None, None, None, None, "1,300"]), (10, [None, None, "Kharif", "3"]),
    ]
    whole = workbook({"Data (draft)": ROWS}, SHARED)
    for content, reason in ((whole, "no sheet Data"), (whole[:300], "not a whole workbook"), (b"<html>", "not a whole workbook"), (workbook({"Data": ROWS}), "missing or broken")):
        with pytest.raises(ValueError, match=reason):
            sheet_cells(content)


def test_workbooks_are_cleaned_each_on_its_own(spark, tmp_path):
    other = ROWS.replace("Pun", "Har").replace("jab", "yana")
    files = [(1, "a", workbook({"Notes": "<row/>", "Data": ROWS, "Data (draft)": other}, SHARED)), (2, "b", workbook({"Data": other, "Notes": ""}, SHARED)), (3, "c", b"<html>"), (4, "d", workbook({"Notes": ROWS}, SHARED)), (5, "e", workbook({"Data": ""}))]
    spark.createDataFrame([(i, n, bytearray(c)) for i, n, c in files], SCHEMAS["production_workbooks"]).write.parquet(f"{tmp_path}/production_workbooks.parquet")
    assert ingest.run_load_production_workbooks(spark, str(tmp_path), f"{tmp_path}/out") == 2
    found = spark.read.parquet(f"{tmp_path}/out").where("financial_year = '2021-22'").collect()
    assert sorted((r.workbook_id, r.row_no, r.state, r.crop, r.season, r.area_ha, r.production_mt, r.yield_kg_ha) for r in found) == [
        (1, 7, "Punjab", "Rice", "Kharif", 150000.0, 200000.0, 1300.0), (1, 10, "Punjab", "Rice", "Kharif", 300000.0, 0.0, 0.0),
        (2, 7, "Haryana", "Rice", "Kharif", 150000.0, 200000.0, 1300.0), (2, 10, "Haryana", "Rice", "Kharif", 300000.0, 0.0, 0.0),
    ]
    assert {r.file: r.problem for r in ingest.rejected_workbooks(spark, str(tmp_path)).collect()} == {"c": "not a whole workbook", "d": "no sheet Data"}


def test_a_price_export_is_read_from_its_file(spark, tmp_path):
    (tmp_path / "export.csv").write_text("Arrival Date,State_Name,District,Mandi, Modal Price ,Arrivals Tonnes\n03-01-2026,punjab,moga,moga,Rs 2000/-,4\n3/1/2026,Punjab,Moga,Moga,\"2,200\",\n--,a,b,c,1,1\n")
    assert ingest.run_clean_price_export_job(spark, f"{tmp_path}/export.csv", f"{tmp_path}/daily") == 1
    assert tuple(spark.read.parquet(f"{tmp_path}/daily").first()) == (dt.date(2026, 1, 3), "Punjab", "Moga", "Moga", 21.0, 4.0)
