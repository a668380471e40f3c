"""Functions that run in Python workers unpickle where the package is not importable."""

from __future__ import annotations

import subprocess
import sys
import tempfile

from pyspark import cloudpickle

from innsight.operators.briefs import plain_report
from innsight.sources.workbooks import sheet_rows

SCRIPT = """
import pickle, sys
fn = pickle.loads(sys.stdin.buffer.read())
try:
    import innsight
    print("importable")
except ImportError:
    pass
print(repr(fn(%s)))
"""


def run_elsewhere(fn, arg: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = subprocess.run([sys.executable, "-I", "-c", SCRIPT % arg], input=cloudpickle.dumps(fn),
                         capture_output=True, cwd=folder, timeout=60)
    assert out.returncode == 0, out.stderr.decode()
    return out.stdout.decode()


def test_report_writer_ships_by_value():
    text = run_elsewhere(plain_report, repr("Write:\n\na; b"))
    assert "importable" not in text and "- a" in text


def test_sheet_parser_ships_by_value():
    # An empty sheet list from a minimal workbook, parsed in the other process.
    import io
    import zipfile

    buf = io.BytesIO()
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets>'
                   '</workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   '2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1" '
                   't="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>')
    text = run_elsewhere(sheet_rows, repr(buf.getvalue()))
    assert "importable" not in text and "[(1, ['x'])]" in text
