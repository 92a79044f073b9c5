"""Boilerplate lines against counting in Python."""

from __future__ import annotations

from collections import defaultdict

from fleetrecon.llm.line_dedup import drop_boilerplate_lines
from tests.llm.rows import documents, odd_documents

MENU = "Home | News | About"


def surely_above(found, of, ratio):
    """Whether a share lies above the ratio with 97.5% confidence, found by search: the least true share
    whose own spread still explains what was counted."""
    low, high = 0.0, found / of
    for _ in range(60):
        p = (low + high) / 2
        low, high = (low, p) if found / of - p <= 1.96 * (p * (1 - p) / of) ** 0.5 else (p, high)
    return low > ratio


def plain(rows, ratio):
    pages, with_line = defaultdict(set), defaultdict(set)
    for r in rows:
        pages[r[3]].add(r[1])
        for line in (r[1] or "").split("\n"):
            if line.strip(" \t\n\r\v\f"):
                with_line[r[3], line].add(r[1])
    bad = {k for k, v in with_line.items() if len(v) > 1 and surely_above(len(v) - 1, len(pages[k[0]]) - 1, ratio)}
    return [
        (r[0], r[1] if r[1] is None else "\n".join(x for x in r[1].split("\n") if (r[3], x) not in bad))
        for r in rows
    ]


def site_rows():
    rows = []
    for i in range(60):
        source = ("a", "b", None)[i % 3]
        text = f"{MENU}\nunique line {i}\n\nsecond line {i}" if i % 2 or source != "b" else f"only {i}"
        rows.append((i + 100, text, None, source, 0, None, 0))
    copies = [(i + 500, "copied page\nwith two lines", None, "a", 0, None, 0) for i in range(30)]
    return [*odd_documents(), *rows, *copies, (900, MENU, None, "a", 0, None, 0)]


def test_lines_above_the_ratio_go(spark, run_dir):
    rows = site_rows()
    kept = drop_boilerplate_lines(documents(spark, rows), run_dir, max_ratio=0.2)
    got = [(r.doc_id, r.kept_text) for r in kept.select("page.doc_id", "kept_text").collect()]
    want = plain(rows, 0.2)
    assert sorted(got, key=repr) == sorted(want, key=repr)
    text = dict(want)
    assert text[900] == "" and text[101] == f"{MENU}\nunique line 1\n\nsecond line 1"
    assert text[100] == "unique line 0\n\nsecond line 0"
    assert text[500] == "copied page\nwith two lines"  # copies of one page are one page


def test_small_sites(spark, run_dir):
    # Pages made up for the test: one site with a footer, one whose pages share a line by chance.
    footer = [(i, f"page {i}\nImprint | Contact", None, "footer", 0, None, 0) for i in range(5)]
    clean = [(i, f"page {i}\n{'See below.' if i < 12 else i}", None, "clean", 0, None, 0) for i in range(10, 15)]
    kept = drop_boilerplate_lines(documents(spark, footer + clean), run_dir)
    got = {r.doc_id: r.kept_text for r in kept.select("page.doc_id", "kept_text").collect()}
    assert got == {r[0]: f"page {r[0]}" for r in footer} | {r[0]: r[1] for r in clean}


def test_braces_stay_and_the_footer_of_two_pages_goes(spark, run_dir):
    # Pages made up for the test: one in twenty holds code; another site has only two pages.
    code = [(i, f"page {i}\n}}" if i % 20 == 0 else f"page {i}", None, "code", 0, None, 0) for i in range(400)]
    small = [(i, f"page {i}\nImprint", None, "small", 0, None, 0) for i in (900, 901)]
    alone = [(902, "one page\nof its own", None, "alone", 0, None, 0)]
    kept = drop_boilerplate_lines(documents(spark, code + small + alone), run_dir)
    got = {r.doc_id: r.kept_text for r in kept.select("page.doc_id", "kept_text").collect()}
    assert got == {r[0]: r[1] for r in code + alone} | {r[0]: f"page {r[0]}" for r in small}


def test_empty_table(spark, run_dir):
    assert drop_boilerplate_lines(documents(spark, []), run_dir).count() == 0


def test_main_path_has_no_python(spark, run_dir):
    kept = drop_boilerplate_lines(documents(spark, site_rows()), run_dir)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
