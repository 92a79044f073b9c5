"""Aligned tokens against plain loops over the two tokenizers' own output."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetrecon.llm import alignment
from fleetrecon.llm.tokenizing import default_tokenizer, read_tokenizer
from fleetrecon.plans.versions import write_table
from tests.llm.rows import documents, odd_documents

ODD = ["<|endoftext|> is plain <s> text", "▁ is changed", "漢字 и \U0001f642", "a  b \t\r\n c ", "\x00", " x",
       "=" * 900, "ab" * 700, " ", "naïve café ﬁ"]


@pytest.fixture(scope="module")
def encode():
    """The (ids, bytes of each) of a text by either tokenizer."""
    first = Tokenizer.from_file(default_tokenizer())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=alignment.default_pieces())
    with open(alignment.default_pieces(), "rb") as file:
        tables = [x.token_bytes.to_pylist() for x in alignment.tokenizers_of(read_tokenizer(), file.read())]

    def run(text):
        ids = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        return [[(i, table[i]) for i in x] for x, table in zip(ids, tables, strict=True)]

    return run


def groups_of(text, encode):
    """The groups of a text as pairs of lists of ids; None if it has no tokens."""
    a, b = encode(text or "")
    whole = (" " + (text or "")).encode()
    if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return None
    groups, i, j, at, other = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at == other and groups[-1] != ([], []):
            groups.append(([], []))
        if at <= other and i < len(a):
            groups[-1][0].append(a[i][0])
            at, i = at + len(a[i][1]), i + 1
        else:
            groups[-1][1].append(b[j][0])
            other, j = other + len(b[j][1]), j + 1
    return groups


@pytest.mark.parametrize("common, crowded, chunk", [(500_000, 64, 2_000_000), (40, 2, 300), (0, 10**9, 1)])
def test_statistics_match_plain_loops(spark, run_dir, encode, monkeypatch, common, crowded, chunk):
    monkeypatch.setattr(alignment, "COMMON", common)
    rows = [*[r for r in odd_documents() if len(r[1] or "") < 10_000],
            *[(100 + i, t, None, None, 0, None, 0) for i, t in enumerate(ODD)], (None, "no id", None, None, 0, None, 0)]
    aligned = write_table(alignment.align_texts(documents(spark, rows).repartition(3)), f"{run_dir}/aligned")
    got = alignment.link_statistics(aligned, run_dir).collect()

    groups = [groups_of(r[1], encode) for r in rows]
    links = [[(a, b) for x, y in g or [] for a in x for b in y] for g in groups]
    counts, best = Counter(pair for x in links for pair in set(x)), {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    wanted = sorted((
        r[0] is None, r[0] or 0, *(sum(len(x[side]) for x in g or []) for side in (0, 1)), len(g or []), len(x),
        ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g or []),
        sum(counts[pair] == best[pair[0]] for pair in x), sum(counts[pair] for pair in x),
    ) for r, g, x in zip(rows, groups, links, strict=True))
    names = ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    assert sorted((r.doc_id is None, r.doc_id or 0, *(r[c] for c in names)) for r in got) == wanted
    assert any(g is None for g in groups) and any(len(x) > len(g or []) for x, g in zip(links, groups, strict=True))


def test_crowded_groups_and_small_chunks_change_nothing(monkeypatch, encode):
    import pyarrow as pa

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        both = alignment.tokenizers_of(read_tokenizer(), file.read())
    texts = pa.array([r[1] for r in odd_documents()] + ODD)
    results = []
    for crowded in (0, 64, 10**9):
        monkeypatch.setattr(alignment, "CROWDED", crowded)
        found = alignment._align_chunk(texts, *both)
        pairs = zip(found.pop("pairs").to_pylist(), found.pop("pair_links").to_pylist(), strict=True)
        results.append([[None if p is None else sorted(zip(p, n, strict=True)) for p, n in pairs],
                        {k: v.to_pylist() for k, v in found.items()}])
    assert results[0] == results[1] == results[2]


def test_empty_table(spark, run_dir):
    aligned = write_table(alignment.align_texts(documents(spark, [])), f"{run_dir}/aligned")
    assert alignment.link_statistics(aligned, run_dir).count() == 0
