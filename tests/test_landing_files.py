"""Landing files: encodings, CSV records, header checks and profiling, against Python's own
codecs and csv module on files built here.  All file contents are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest

from fleetrecon.sources import landing
from fleetrecon.spec import MISSING_TOKENS

CLOUD_HEADER = ("Device ID,Device name,Compliance,OS,OS version,Primary user email address,"
                "Last check-in,Model,Manufacturer,Serial number,Azure AD Device ID")
ONPREM_HEADER = ("Name,Primary User(s),Currently Logged on User,Client Activity,Last Online Time,"
                 "Operating System,Operating System Build,Resource ID,Serial Number")

TRICKY = (
    ONPREM_HEADER + "\r\n"
    '"Café, Kiosk €1",a@x.org,b@x.org,Active,1/1/2026 1:00:00 PM,OS,10.10,16777216.0,SN1\r\n'
    'host2,"said ""hi""\nsecond line",,Inactive,,OS, ,007,  SN2  \r\n'
    "host3,N/A,NULL,None,,,,123,SN3\r\n"
    "short,only two\r\n"
    "\r\n"
)

FILES = {
    "in/utf8.csv": TRICKY.encode("utf-8"),
    "in/bom.csv": b"\xef\xbb\xbf" + TRICKY.encode("utf-8"),
    "in/ansi.csv": TRICKY.encode("cp1252"),
    "in/header_only.csv": (CLOUD_HEADER + "\r\n").encode(),
    "in/broken.csv": b"\xff\xfe\x81\x00garbage",
    "in/reordered.csv": ("Serial number,Device name,Extra\nS9,h9,x\n").encode(),
    "in/nofeed.csv": ("Name,Operating System\nh,w\n").encode(),
    "in/book.xlsx": b"PK\x03\x04",
    "in/notes.txt": b"notes",
    "in/upper.CSV": TRICKY.encode("utf-8"),
}


@pytest.fixture(scope="module")
def files(spark):
    rows = [(p, dt.datetime(2026, 11, 1), len(b), b) for p, b in FILES.items()]
    return spark.createDataFrame(
        rows, "path string, modified_at timestamp_ntz, size_bytes bigint, content binary"
    )


def test_discover_and_encoding(files):
    found = {r.path: r.format for r in landing.discover_exports(files).collect()}
    assert found == {p: ("xlsx" if p.endswith(".xlsx") else "csv")
                     for p in FILES if p.endswith(".csv") or p.endswith(".xlsx")}
    enc = {r.path: (r.encoding, r.has_bom) for r in landing.detect_encoding(files).collect()}
    assert enc["in/utf8.csv"] == ("utf-8", False)
    assert enc["in/bom.csv"] == ("utf-8", True)
    assert enc["in/ansi.csv"] == ("cp1252", False)
    assert enc["in/broken.csv"] == ("unreadable", False)
    assert "in/upper.CSV" not in enc


def _python_cells(text: str):
    """Long-form cells by Python's csv module, with the job's NULL rules."""
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    header, data = rows[0], rows[1:]
    out = []
    for i, rec in enumerate(data, 1):
        for j, col in enumerate(header):
            v = rec[j] if j < len(rec) else None
            out.append((i, col, None if v is None or v in MISSING_TOKENS else v))
    return sorted(out, key=repr)


@pytest.mark.parametrize("path", ["in/utf8.csv", "in/bom.csv", "in/ansi.csv"])
def test_parse_matches_python_csv(files, path):
    got = sorted(
        ((r.record_no, r.column_name, r.value)
         for r in landing.parse_exports(files).filter(f"path = '{path}'").collect()),
        key=repr,
    )
    assert got == _python_cells(TRICKY)
    assert ("said \"hi\"\nsecond line" in [v for _, _, v in got])
    assert "Café, Kiosk €1" in [v for _, _, v in got]


def test_unreadable_and_header_only_give_no_cells(files):
    paths = {r.path for r in landing.parse_exports(files).select("path").distinct().collect()}
    assert "in/broken.csv" not in paths and "in/header_only.csv" not in paths


def test_profile(files):
    prof = {(r.Source_File, r.Source_Column): (r.Data_Type, r.Sample_Value)
            for r in landing.profile_exports(files).collect()}
    assert prof[("in/utf8.csv", "Resource ID")] == ("double", "16777216.0")
    assert prof[("in/utf8.csv", "Client Activity")] == ("string", "Active")
    assert prof[("in/header_only.csv", "Serial number")] == ("string", None)
    assert prof[("in/broken.csv", None)] == ("error", None)
    assert prof[("in/book.xlsx", None)] == ("unsupported", None)
    assert all(k[0] != "in/notes.txt" for k in prof)


def test_header_validation_and_staging(files):
    v = {r.path: r for r in landing.validate_export_headers(files).collect()}
    assert v["in/utf8.csv"].status == "ok" and v["in/utf8.csv"].feed == "onprem"
    r = v["in/reordered.csv"]
    assert (r.feed, r.status, r.unknown_columns) == ("cloud", "rejected", ["Extra"])
    assert "Device ID" in r.missing_columns and r.missing_columns == sorted(r.missing_columns)
    assert v["in/nofeed.csv"].feed is None and v["in/nofeed.csv"].status == "rejected"
    staged = {(x.path, x.record_no): x for x in landing.stage_landing_exports(files).collect()}
    s = staged[("in/ansi.csv", 2)]
    assert (s.feed, s.operating_system_build, s.resource_id, s.serial_number) == (
        "onprem", " ", 7, "  SN2  ")
    assert staged[("in/utf8.csv", 1)].resource_id == 16777216
    assert staged[("in/utf8.csv", 1)].device_name is None
    assert not any(p == "in/reordered.csv" for p, _ in staged)
