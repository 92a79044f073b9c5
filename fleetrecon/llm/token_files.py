"""Token ids in compressed files that give any document without reading the rest.

A file holds one zstandard frame per document with its ids as little-endian unsigned 32-bit
integers.  Two skippable frames follow, which plain zstandard readers pass over: the directory
(the documents' ids) and the seek table of zstandard's seekable format, with the compressed size,
the size and a checksum of every frame.  A reader takes the tables from the end of the file and
then only the frames it needs.

Writers work in parallel: the documents are range-partitioned by id and every partition becomes
one file in shared storage, under a name of its own attempt.  Only the files that the manifest
lists count, so what a lost or repeated task left behind is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrecon.llm.tokenizing import ID_TYPE, encoder, read_tokenizer
from fleetrecon.plans import versions

SKIPPABLE = struct.Struct("<II")  # magic number, size of what follows
DIRECTORY_MAGIC, SEEK_TABLE_MAGIC = 0x184D2A50, 0x184D2A5E
FOOTER = struct.Struct("<IBI")  # frames, descriptor, magic number
FOOTER_MAGIC, WITH_CHECKSUMS = 0x8F92EAB1, 0x80
FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "u1")])


class CorruptFile(ValueError):
    """A file that doesn't hold what its tables say."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_file(out, documents: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Writes (id, token bytes) pairs to a binary stream; returns the documents and tokens."""
    pack, frames, ids = zstandard.ZstdCompressor(level=3).compress, [], []
    for doc_id, tokens in documents:
        frame = pack(tokens)
        out.write(frame)
        frames.append((len(frame), len(tokens), _checksum(tokens)))
        ids.append((0, 0) if doc_id is None else (doc_id, 1))
    directory = np.array(ids, DOCUMENT).tobytes()
    table = np.array(frames, FRAME).tobytes()
    out.write(SKIPPABLE.pack(DIRECTORY_MAGIC, len(directory)) + directory)
    out.write(SKIPPABLE.pack(SEEK_TABLE_MAGIC, len(table) + FOOTER.size) + table)
    out.write(FOOTER.pack(len(frames), WITH_CHECKSUMS, FOOTER_MAGIC))
    return len(frames), sum(size for _, size, _ in frames) // ID_TYPE.itemsize


def read_file(
    file, size: int, wanted: Collection[int] | None = None
) -> Iterator[tuple[int | None, int, bytes]]:
    """(id, tokens before it in the file, token bytes) of all documents or of the ``wanted`` ids,
    in file order.  Only the tables and the frames returned are read from the seekable ``file``."""
    file.seek(size - FOOTER.size)
    n, _, magic = FOOTER.unpack(file.read(FOOTER.size))
    if magic != FOOTER_MAGIC:
        raise CorruptFile("the file doesn't end with a seek table")
    tables = n * (FRAME.itemsize + DOCUMENT.itemsize) + 2 * SKIPPABLE.size
    file.seek(size - FOOTER.size - tables)
    raw = file.read(tables)
    ids = np.frombuffer(raw, DOCUMENT, n, SKIPPABLE.size)
    frames = np.frombuffer(raw, FRAME, n, 2 * SKIPPABLE.size + n * DOCUMENT.itemsize)
    at = np.cumsum(frames["packed"], dtype=np.int64) - frames["packed"]
    before = (np.cumsum(frames["size"], dtype=np.int64) - frames["size"]) // ID_TYPE.itemsize
    chosen = range(n) if wanted is None else np.flatnonzero(
        np.isin(ids["doc_id"], list(wanted)) & (ids["has_id"] == 1)
    )
    unpack = zstandard.ZstdDecompressor().decompress
    for i in chosen:
        file.seek(int(at[i]))
        tokens = unpack(file.read(int(frames["packed"][i])))
        if len(tokens) != frames["size"][i] or _checksum(tokens) != frames["checksum"][i]:
            raise CorruptFile(f"frame {i} doesn't match its checksum")
        yield int(ids["doc_id"][i]) if ids["has_id"][i] else None, int(before[i]), tokens


def write_token_files(
    docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text",
    tokenizer: str | None = None,
) -> DataFrame:
    """Encodes every text (NULL: empty), each with the end id after it, and writes the ids in
    ascending order of ``doc_id`` to files below the new ``folder``, rows without an id first.

    Returns the manifest, which is also written there: one row per file with its ``path``,
    ``documents``, ``tokens`` and ``base``, the tokens of all files before it."""
    definition = read_tokenizer(tokenizer)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part = encoder(definition).encode, TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/files", recursive=True)
        name = f"files/{part:06d}-{uuid.uuid4().hex}.zst"
        documents = (
            (None if pd.isna(key) else int(key), encode(value))
            for batch in batches
            for key, value in zip(batch["doc_id"], batch["text"], strict=True)
        )
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            n, tokens = write_file(out, documents)
        yield pd.DataFrame({"part": [part], "path": [name], "documents": [n], "tokens": [tokens]})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    written = versions.write_table(
        rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(
            write, "part int, path string, documents long, tokens long"
        ),
        f"{folder}/written",
    )
    before = Window.orderBy("part")  # one row per file
    return versions.write_table(
        written.filter(F.col("documents") > 0).select(
            "path", "documents", "tokens",
            (F.sum("tokens").over(before) - F.col("tokens")).alias("base"),
        ),
        f"{folder}/manifest",
    )


def read_token_files(manifest: DataFrame, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per document of the files that a manifest lists: ``doc_id``, ``start`` (the tokens
    of all documents before it), ``n_tokens`` (the end id included) and ``ids_crc32``, the CRC-32
    of its ids; ``with_ids`` adds the ids themselves."""
    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, base in zip(batch["path"], batch["base"], strict=True):
                rows = []
                with store.open_input_file(f"{root}/{path}") as file:
                    for doc_id, before, ids in read_file(file, file.size()):
                        row = (doc_id, base + before, len(ids) // ID_TYPE.itemsize, zlib.crc32(ids))
                        rows.append((*row, ids) if with_ids else row)
                        if len(rows) == 1000:
                            yield _frame(rows, names)
                            rows = []
                yield _frame(rows, names)

    files = manifest.select("path", "base").repartition(max(1, manifest.count()))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    return files.mapInPandas(read, schema)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    frame["doc_id"] = frame["doc_id"].astype("Int64")
    return frame
