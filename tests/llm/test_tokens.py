"""Encoding against the tokenizer itself; packing and token files against plain loops."""

from __future__ import annotations

import io
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from fleetrecon.llm import packing, token_files, tokenizing
from tests.llm.rows import documents, odd_documents

ODD = ["", "a", "  two  spaces ", "it's we'll 12 345x ", "tab\tand\r\nline\n\n\nend ", "ÀÖ×÷ øɏ ɐ",
       "漢字 и кириллица", "under_score __x", "price $5.00!!", "<|endoftext|> in a text", "nb space",
       " \n \n x", "\x00\x1f", "é", "🙂 ok", "'S 'LL don't", "a" * 5000]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizing.default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_pieces_give_the_tokenizers_ids(plain):
    encoder = tokenizing.PieceEncoder(tokenizing.read_tokenizer())
    rng = random.Random(0)
    letters = " \n'_-.,;19azAZéßÿɏ×sdt"
    made = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3000)]
    for text in [*ODD, *made]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text), repr(text)


def test_packed_pieces_rebuild_every_document(spark, run_dir, plain):
    docs = documents(spark).repartition(3)
    pieces = packing.pack_documents(docs, run_dir, length=64, with_ids=True).collect()
    filled = {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length and zlib.crc32(p.ids) == p.ids_crc32
        for i in range(p.length):
            assert filled.setdefault((p.sequence_id, p.offset + i), p) is p
    places = sorted(filled)
    assert places == [divmod(i, 64) for i in range(len(places))]
    wanted = [(r[0], plain(r[1])) for r in odd_documents()]
    assert len(places) == sum(len(ids) for _, ids in wanted)
    texts = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        texts.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
        assert p.doc_tokens == len(dict(wanted)[p.doc_id])
    repeated = odd_documents()[-1][0]
    for doc_id, ids in wanted:
        assert texts[doc_id] == ids * (2 if doc_id == repeated else 1)


def test_empty_tables(spark, run_dir):
    none = documents(spark, [])
    assert packing.pack_documents(none, run_dir).count() == 0
    manifest = token_files.write_token_files(none, f"{run_dir}/files")
    assert token_files.read_token_files(manifest, f"{run_dir}/files").count() == 0


def test_token_files_round_trip(spark, run_dir, plain):
    rows = [*odd_documents(), (None, "no id", None, None, 0, None, 0)]
    manifest = token_files.write_token_files(documents(spark, rows), run_dir)
    got = token_files.read_token_files(manifest, run_dir, with_ids=True).orderBy("start").collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [r[0] for r in order]
    start = 0
    for r, row in zip(got, order, strict=True):
        ids = plain(row[1])
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.ids_crc32 == zlib.crc32(r.ids)
        start += len(ids)


class CountedReads(io.BytesIO):
    read_bytes = 0

    def read(self, n=-1):
        self.read_bytes += n
        return super().read(n)


def test_reader_takes_only_the_documents_asked_for():
    texts = [(i, np.arange(1000 + i, dtype="<u4").tobytes()) for i in range(200)]
    out = io.BytesIO()
    assert token_files.write_file(out, iter(texts)) == (200, sum(1000 + i for i in range(200)))
    file = CountedReads(out.getvalue())
    got = list(token_files.read_file(file, len(out.getvalue()), {7, 150, 999}))
    assert [(k, ids) for k, _, ids in got] == [texts[7], texts[150]]
    assert got[0][1] == sum(1000 + i for i in range(7))
    assert file.read_bytes < len(out.getvalue()) / 10
    whole = zstandard.ZstdDecompressor().stream_reader(out.getvalue(), read_across_frames=True)
    assert whole.read() == b"".join(ids for _, ids in texts)  # plain readers skip the tables


def test_damaged_files_are_refused():
    out = io.BytesIO()
    token_files.write_file(out, iter([(1, b"\x01\x00\x00\x00" * 50)]))
    data = bytearray(out.getvalue())
    data[-token_files.FOOTER.size - 1] ^= 1  # made up: a bit of the stored checksum flips
    with pytest.raises(token_files.CorruptFile):
        list(token_files.read_file(io.BytesIO(data), len(data)))
    with pytest.raises(token_files.CorruptFile):
        list(token_files.read_file(io.BytesIO(data[:-3]), len(data) - 3))
