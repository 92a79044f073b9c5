"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into tokens of whole bytes.  Wherever a token of either ends at the same
byte, the text is cut into groups: the tokens of a group cover the same bytes, and every token of
one tokenizer is linked with every one of the other there.  The corpus then tells which links are
usual: a pair of ids counts the documents that hold it linked.

:func:`align_texts` works on Arrow columns throughout.  It flattens the token lists, adds up the
tokens' bytes within each document, and finds the common ends by a hash join on the document and
the end.  :func:`link_statistics` counts pairs in every task with ``Table.group_by`` and lets Spark
add up the partial counts.  The most frequent pairs, COMMON at most, are a table that every task
gets.  Links of all other pairs find their counts by a join, in which none of them can be a hot key.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrecon.llm.tokenizing import ID_TYPE, PieceEncoder, read_tokenizer
from fleetrecon.plans import versions

SPACE = "\u2581"  # stands for a space in the pieces of a SentencePiece model
CHUNK_BYTES = 2_000_000  # of text aligned at once
CROWDED = 64  # links of a group beyond which equal tokens are counted before they are linked
COMMON = 500_000
PAIRS_AT_ONCE = 4_000_000

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS],
    ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("pair_links", pa.list_(pa.int64())),
])


def default_pieces() -> str:
    """The file piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class ByteLevelTokens(PieceEncoder):
    """A byte-level BPE tokenizer that reads the strings of special tokens as plain text."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.tokenizer.encode_special_tokens = True
        self.added = []
        byte_of = {ord(c): b for b, c in self.bytes_as_text.items()}
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.token_bytes = pa.array([x.translate(byte_of).encode("latin-1") for x in names], pa.binary())

    def lists(self, texts: list[str]) -> pa.ListArray:
        """The ids of a space and each text."""
        ids = [self.encode(" " + x)[: -ID_TYPE.itemsize] for x in texts]
        flat = np.frombuffer(b"".join(ids), ID_TYPE).astype(np.int32)
        return _lists([len(x) // ID_TYPE.itemsize for x in ids], flat)


class PieceTokens:
    """A SentencePiece model with byte fallback, which puts a space before every text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.token_bytes = pa.array([
            bytes([int(x[3:5], 16)]) if self.model.is_byte(i) else x.replace(SPACE, " ").encode()
            for i, x in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        ], pa.binary())

    def lists(self, texts: list[str]) -> pa.ListArray:
        """The ids of a space and each text."""
        ids = self.model.encode(texts, num_threads=1)
        return _lists([len(x) for x in ids], np.concatenate([np.array(x, np.int32) for x in ids]))


@lru_cache(maxsize=1)
def tokenizers_of(definition: str, model: bytes) -> tuple[ByteLevelTokens, PieceTokens]:
    """Both tokenizers of this Python worker, kept from one task to the next."""
    return ByteLevelTokens(definition), PieceTokens(model)


@lru_cache(maxsize=2)
def _numerals(n: int) -> pa.Array:
    return pa.array(range(n)).cast(pa.string())


def _lists(sizes, values) -> pa.ListArray:
    """The values as lists of these sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def _sizes(lists: pa.ListArray) -> np.ndarray:
    return np.diff(lists.offsets.to_numpy()).astype(np.int64)


def spell(lists: pa.ListArray, strings: pa.Array, between: str | bytes) -> pa.Array:
    """Each list of ids as one string: what ``strings`` holds for them, joined."""
    parts = pa.ListArray.from_arrays(lists.offsets, strings.take(lists.values))
    return pc.binary_join(parts, between)


def _ends(lists: pa.ListArray, token_bytes: pa.Array) -> pa.Table:
    """(end, at): the document and the byte there where each token ends, and the token's place."""
    doc = pc.list_parent_indices(lists).to_numpy()
    running = np.cumsum(pc.binary_length(token_bytes).take(pc.list_flatten(lists)), dtype=np.int64)
    before = np.concatenate([[0], running])[lists.offsets.to_numpy()[:-1]]
    return pa.table({"end": (doc << 32) + running - before[doc], "at": np.arange(len(doc))})


def _grouped(lists: pa.ListArray, last: pa.ChunkedArray) -> pa.ListArray:
    """The ids in groups, given the place of each group's last."""
    ends = np.sort(last.to_numpy())
    return _lists(np.diff(ends, prepend=-1), lists.values)


def _counted(groups: pa.ListArray, links: np.ndarray, name: str) -> pa.Table:
    """(group, id, count) for the tokens of groups with several ``links``; equal tokens of a crowded
    group give one row."""
    count, group = f"n_{name}", pc.list_parent_indices(groups).to_numpy()
    several = np.flatnonzero(links[group] > 1)
    group = group[several]
    rows = pa.table({
        "group": group, name: groups.values.to_numpy()[several], count: np.ones(len(group), np.int64)
    })
    many = links[group] > CROWDED
    if not many.any():
        return rows
    by_id = rows.filter(pa.array(many)).group_by(["group", name], use_threads=False)
    by_id = by_id.aggregate([(count, "sum")]).rename_columns(["group", name, count])
    return pa.concat_tables([rows.filter(pa.array(~many)), by_id])


def align(a: pa.ListArray, b: pa.ListArray, first: pa.Array, second: pa.Array) -> dict[str, pa.Array]:
    """Aligns documents whose two lists of ids spell the same bytes.

    ``first`` and ``second`` hold the bytes of each tokenizer's tokens."""
    common = _ends(a, first).join(
        _ends(b, second), "end", join_type="inner", right_suffix="_b", use_threads=False
    )
    in_a, in_b = _grouped(a, common["at"]), _grouped(b, common["at_b"])
    doc = pc.list_parent_indices(a).to_numpy()[in_a.offsets.to_numpy()[1:] - 1]  # of each group
    links, n_groups = _sizes(in_a) * _sizes(in_b), np.bincount(doc, minlength=len(a))
    spelled = pc.binary_join_element_wise(
        spell(in_a, _numerals(len(first)), ","), spell(in_b, _numerals(len(second)), ","), "|"
    )
    linked = _counted(in_a, links, "a").join(
        _counted(in_b, links, "b"), "group", join_type="inner", use_threads=False
    )
    single = np.flatnonzero(links == 1)  # most groups: one token of either
    first_ids, second_ids = (
        np.concatenate([x.values.to_numpy()[x.offsets.to_numpy()[single]], linked[name].to_numpy()])
        for x, name in ((in_a, "a"), (in_b, "b"))
    )
    pairs = pa.table({
        "doc": doc[np.concatenate([single, linked["group"].to_numpy()])],
        "pair": (first_ids.astype(np.int64) << 32) + second_ids,
        "n": np.concatenate([np.ones(len(single), np.int64), pc.multiply(linked["n_a"], linked["n_b"])]),
    }).group_by(["doc", "pair"], use_threads=False).aggregate([("n", "sum")])
    by_doc = np.argsort(pairs["doc"].to_numpy(), kind="stable")
    n_pairs = np.bincount(pairs["doc"].to_numpy(), minlength=len(a))
    running = np.concatenate([[0], np.cumsum(links)])[np.concatenate([[0], np.cumsum(n_groups)])]
    return {
        "n_a": pa.array(_sizes(a)), "n_b": pa.array(_sizes(b)), "n_groups": pa.array(n_groups),
        "n_links": pa.array(np.diff(running)), "groups": pc.binary_join(_lists(n_groups, spelled), ";"),
        "pairs": _lists(n_pairs, pairs["pair"].to_numpy()[by_doc]),
        "pair_links": _lists(n_pairs, pairs["n_sum"].to_numpy()[by_doc]),
    }


def _align_chunk(texts: pa.Array, first: ByteLevelTokens, second: PieceTokens) -> dict[str, pa.Array]:
    """:func:`align` for all texts; those that a tokenizer does not spell as they are have no tokens."""
    texts = texts.fill_null("")
    a, b = first.lists(texts.to_pylist()), second.lists(texts.to_pylist())
    whole = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
    same = pc.and_(
        pc.equal(spell(a, first.token_bytes, b""), whole), pc.equal(spell(b, second.token_bytes, b""), whole)
    )
    same = pc.and_(same, pc.not_equal(texts, "")).to_numpy(zero_copy_only=False)
    if not same.any():
        return {}
    found = align(a.filter(pa.array(same)), b.filter(pa.array(same)), first.token_bytes, second.token_bytes)
    place = pa.array(np.cumsum(same) - 1, mask=~same)
    return {name: column.take(place) for name, column in found.items()}


def align_texts(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
    tokenizer: str | None = None, pieces: str | None = None,
) -> DataFrame:
    """One row per document: ``doc_id``; the numbers of tokens of either tokenizer, of groups and of
    links; ``groups``, the ids of each group in order as in ``a1,a2|b1;a3|b2``; and its linked
    ``pairs`` (first id << 32 | second id) with the links of each in ``pair_links``.  ``row`` is
    unique.

    The tokenizers are a byte-level BPE file and a SentencePiece model.  A text that is NULL or
    empty, or that a tokenizer changes, has no tokens: zeros, no groups and no pairs.  Repeated
    rows stay; a NULL id stays NULL."""
    definition = read_tokenizer(tokenizer)
    with open(pieces or default_pieces(), "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = tokenizers_of(definition, model)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            chunk = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
            for at, n in zip(*np.unique(chunk, return_index=True, return_counts=True)[1:], strict=True):
                part = batch.slice(at, n)
                found = _align_chunk(part["text"], first, second)
                nothing = pa.nulls(n, pa.int64())
                found |= {"row": pa.array(np.arange(row, row + n)), "doc_id": part["doc_id"]}
                for name in _ALIGNED.names:
                    column = found.get(name, nothing).cast(_ALIGNED.field(name).type)
                    empty = 0 if name in COUNTS else "" if name == "groups" else None
                    found[name] = column if empty is None else column.fill_null(empty)
                yield pa.RecordBatch.from_arrays([found[x] for x in _ALIGNED.names], schema=_ALIGNED)
                row += n

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(
        run, f"row long, doc_id long, {counts}, groups string, pairs array<long>, pair_links array<long>"
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """(pair, n, usual): the documents that hold each pair linked, and whether no other pair with
    its first id has more.  Tasks count before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def add_up(parts: list[pa.Table]) -> pa.Table:
            total = pa.concat_tables(parts).group_by("pair", use_threads=False).aggregate([("n", "sum")])
            return total.rename_columns(["pair", "n"])

        parts, n = [], 0
        for batch in batches:
            pairs = pc.list_flatten(batch["pairs"])
            parts.append(pa.table({"pair": pairs, "n": np.ones(len(pairs), np.int64)}))
            n += len(pairs)
            if n > PAIRS_AT_ONCE:
                parts = [add_up(parts)]
                n = len(parts[0])
                if n > PAIRS_AT_ONCE // 2:
                    yield from parts[0].to_batches()
                    parts, n = [], 0
        if parts:
            yield from add_up(parts).to_batches()

    partial = aligned.select("pairs").mapInArrow(count, "pair long, n long")
    counts = partial.groupBy("pair").agg(F.sum("n").alias("n"))
    of_first = Window.partitionBy(F.shiftright("pair", 32))  # at most one row for each second id
    return counts.withColumn("usual", F.col("n") == F.max("n").over(of_first))


def _common_from(counts: DataFrame) -> int:
    """The least power of two that at most COMMON pairs reach in ``n``."""
    by_digits = counts.groupBy(F.length(F.bin("n")).alias("digits")).count()
    found, least = 0, 1 << 62
    for digits, n in sorted(map(tuple, by_digits.collect()), reverse=True):  # 64 rows at most
        found += n
        if found > COMMON:
            break
        least = 2 ** (digits - 1)
    return least


def link_statistics(aligned: DataFrame, run_dir: str) -> DataFrame:
    """The rows of :func:`align_texts` without their pairs, but with ``n_best``, the links whose pair
    is held by as many documents as any pair with the same first id, and ``count_sum``, the number
    of those documents added up over all links.  ``aligned`` should be a written table."""
    counts = versions.write_table(count_pairs(aligned), f"{run_dir}/pair_counts")
    least = _common_from(counts)
    common = counts.filter(F.col("n") >= least).toArrow().sort_by("pair")  # COMMON rows at most
    known = np.append(common["pair"].to_numpy(), np.iinfo(np.int64).max)  # so every search ends inside
    n, usual = (np.append(common[c].to_numpy(), 0) for c in ("n", "usual"))
    other = [c for c in aligned.columns if c not in ("row", "pairs", "pair_links")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.list_value_length(batch["pairs"]).fill_null(0).to_numpy()
            pairs = pc.list_flatten(batch["pairs"]).to_numpy()
            links = pc.list_flatten(batch["pair_links"]).to_numpy()
            row = batch["row"].to_numpy()
            at, ends = np.searchsorted(known, pairs), np.cumsum(size)
            rest = known[at] != pairs

            def total(values: np.ndarray) -> np.ndarray:
                running = np.concatenate([[0], np.cumsum(values)])
                return running[ends] - running[ends - size]

            looked_up = links * ~rest
            yield pa.RecordBatch.from_arrays([
                # Sums get a key of their own each, so that the join spreads them.
                pa.array(np.concatenate([-1 - row, pairs[rest]])),
                pa.array(np.concatenate([row, np.repeat(row, size)[rest]])),
                pa.array(np.concatenate([np.zeros(len(row), np.int64), links[rest]])),
                pa.array(np.concatenate([total(looked_up * usual[at]), np.zeros(rest.sum(), np.int64)])),
                pa.array(np.concatenate([total(looked_up * n[at]), np.zeros(rest.sum(), np.int64)])),
            ], names=["pair", "row", "links", "n_best", "count_sum"])

    found = aligned.select("row", "pairs", "pair_links").mapInArrow(
        look_up, "pair long, row long, links long, n_best long, count_sum long"
    )
    joined = found.join(counts.filter(F.col("n") < least), "pair", "left")
    sums = joined.groupBy("row").agg(
        F.sum(F.col("n_best") + F.when(F.col("usual"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count_sum") + F.coalesce(F.col("links") * F.col("n"), F.lit(0))).alias("count_sum"),
    )
    return aligned.select("row", *other).join(sums, "row").drop("row")
