"""Packing token ids into training sequences: concatenate and cut.

All documents are laid end to end and cut every ``length`` ids, so only the last sequence is
short.  The first pass encodes the documents and writes them with their place inside their
partition.  A running sum over the partitions' totals, one row each, gives every partition its
global offset.  The second pass cuts the documents at the multiples of ``length`` and returns a
boundary record for each piece.  No document is moved or sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrecon.llm.tokenizing import ID_TYPE, encoder, read_tokenizer
from fleetrecon.plans import versions

WIDTH = ID_TYPE.itemsize
PIECES_AT_ONCE = 20_000

_ENCODED = "part int, start long, doc_id long, n_tokens long, ids binary"
_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


def encode_in_place(docs: DataFrame, doc_id: str, text: str, definition: str) -> DataFrame:
    """The ids of every document, with its partition and the ids before it in that partition."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_text, part, start = encoder(definition).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [encode_text(x) for x in batch["text"]]
            n = pd.Series([len(x) // WIDTH for x in ids], dtype="int64")
            yield pd.DataFrame({
                "part": part, "start": start + n.cumsum() - n, "doc_id": batch["doc_id"],
                "n_tokens": n, "ids": ids,
            })
            start += int(n.sum())

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(encode, _ENCODED)


def pack_documents(
    docs: DataFrame, run_dir: str, doc_id: str = "doc_id", text: str = "text",
    length: int = 1024, tokenizer: str | None = None, with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document: where it starts in the document and its ``length``; the
    CRC-32 of its ids (little-endian, 32 bits); the document's number of ids, end id included;
    its ``sequence_id`` and its ``offset`` there.  ``with_ids`` adds the piece's ``ids``.

    Every id is in exactly one piece, and every sequence but the last holds ``length`` ids without
    gaps.  A NULL or empty text is the end id alone.  Repeated rows are packed as often as they
    come; a NULL id stays NULL.  Any row order may come out, but a rerun packs every document in
    the same pieces as long as the input is split in the same way."""
    definition = read_tokenizer(tokenizer)
    encoded = versions.write_table(
        encode_in_place(docs, doc_id, text, definition), f"{run_dir}/encoded"
    )
    totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part")  # one row per partition of the input
    offsets = versions.write_table(
        totals.select("part", (F.sum("n").over(before) - F.col("n")).alias("base")),
        f"{run_dir}/offsets",
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = []
            for key, at, n, ids in zip(
                batch["doc_id"], batch["at"], batch["n_tokens"], batch["ids"], strict=True
            ):
                view, start = memoryview(ids), 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    size = min(length - offset, n - start)
                    piece = view[start * WIDTH : (start + size) * WIDTH]
                    row = (key, start, size, zlib.crc32(piece), n, sequence, offset)
                    pieces.append((*row, bytes(piece)) if with_ids else row)
                    start += size
                    if len(pieces) == PIECES_AT_ONCE:
                        yield _frame(pieces, with_ids)
                        pieces = []
            yield _frame(pieces, with_ids)

    placed = encoded.join(offsets, "part").select(
        F.col("doc_id"), (F.col("base") + F.col("start")).alias("at"), "n_tokens", "ids"
    )
    return placed.mapInPandas(cut, _PIECES + (", ids binary" if with_ids else ""))


def _frame(pieces: list[tuple], with_ids: bool) -> pd.DataFrame:
    names = [x.split()[0] for x in _PIECES.split(", ")] + ["ids"] * with_ids
    frame = pd.DataFrame(pieces, columns=names)
    frame["doc_id"] = frame["doc_id"].astype("Int64")
    return frame
