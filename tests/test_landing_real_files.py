"""The landing jobs on the landing table itself, against Python's codecs and csv module."""

from __future__ import annotations

import csv
import io
import os
import re

import pytest

from fleetrecon import jobs
from fleetrecon.spec import CLOUD_HEADERS, MISSING_TOKENS, ONPREM_HEADERS

UNDEFINED = {0x81, 0x8D, 0x8F, 0x90, 0x9D}


def _decode(content: bytes):
    try:
        text = content.decode("utf-8")
        return "utf-8", text[1:] if text.startswith("\ufeff") else text
    except UnicodeDecodeError:
        if any(b in UNDEFINED for b in content):
            return "unreadable", None
        return "cp1252", content.decode("cp1252")


def _records(text: str):
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landing(request, spark, data_dir):
    tables = os.path.join(data_dir, request.param)
    files = {r.path: bytes(r.content) for r in
             jobs.read_table(spark, tables, "landing_files").select("path", "content").collect()}
    return tables, files


def test_encodings(spark, landing):
    tables, files = landing
    got = {r.path: (r.encoding, r.has_bom) for r in jobs.detect_encoding(spark, tables).collect()}
    expected = {p: (_decode(b)[0], b.startswith(b"\xef\xbb\xbf"))
                for p, b in files.items() if p.endswith(".csv")}
    assert got == expected


def test_cells(spark, landing):
    tables, files = landing
    expected = []
    for p, b in files.items():
        enc, text = _decode(b) if p.endswith(".csv") else ("skip", None)
        if text is None:
            continue
        rows = _records(text)
        header = rows[0]
        for i, rec in enumerate(rows[1:], 1):
            for j, col in enumerate(header):
                v = rec[j] if j < len(rec) else None
                expected.append((p, i, col, None if v is None or v in MISSING_TOKENS else v))
    got = [(r.path, r.record_no, r.column_name, r.value)
           for r in jobs.parse_exports(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_header_checks_and_profile(spark, landing):
    tables, files = landing
    cloud = [h for h, _ in CLOUD_HEADERS]
    onprem = [h for h, _ in ONPREM_HEADERS]
    got = {r.path: (r.feed, r.missing_columns, r.unknown_columns, r.status)
           for r in jobs.validate_export_headers(spark, tables).collect()}
    prof = {(r.Source_File, r.Source_Column): (r.Data_Type, r.Sample_Value)
            for r in jobs.profile_exports(spark, tables).collect()}
    for p, b in files.items():
        if not p.endswith(".csv"):
            continue
        enc, text = _decode(b)
        if text is None:
            assert p not in got and prof[(p, None)] == ("error", None)
            continue
        rows = _records(text)
        header = rows[0]
        feed = "cloud" if "Serial number" in header else "onprem" if "Serial Number" in header else None
        exp = cloud if feed == "cloud" else onprem if feed == "onprem" else None
        missing = sorted(set(exp) - set(header)) if exp else []
        unknown = sorted(set(header) - set(exp)) if exp else []
        status = "rejected" if feed is None or unknown else "ok"
        assert got[p] == (feed, missing, unknown, status)
        for j, col in enumerate(header):
            vals = [r[j] for r in rows[1:] if j < len(r) and r[j] not in MISSING_TOKENS]
            if not vals:
                kind = "string"
            elif all(re.fullmatch(r"-?[0-9]+", v) for v in vals):
                kind = "bigint"
            elif all(re.fullmatch(r"-?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)", v) for v in vals):
                kind = "double"
            else:
                kind = "string"
            assert prof[(p, col)] == (kind, vals[0] if vals else None)
