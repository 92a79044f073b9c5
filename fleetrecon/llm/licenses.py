"""Finding license notices in texts, slightly altered ones included.

A notice is a template.  The texts are read in overlapping windows about as long as the template;
the windows overlap so far that every occurrence lies wholly inside one.  A window whose MinHash
agrees with the template's in any band is a candidate, and the share of the template's shingles
that the window really contains decides.  The number of bands follows from the wanted certainty:
an occurrence at the lowest accepted share is found with probability CERTAINTY at least.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrecon.llm.license_notices import NOTICES

WIDTH = 5  # words in a shingle
CERTAINTY = 0.999
TEXTS_AT_ONCE = 200

# Capitals become small letters, ASCII punctuation becomes a space.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def shingles(text: str | None) -> np.ndarray:
    """64-bit hashes of all runs of WIDTH words, in order; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    columns = [words[i:] for i in range(min(WIDTH, len(words)))]
    joined = map(b" ".join, zip(*columns, strict=False))
    return np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(0)), np.uint64)


class Template:
    """A notice with the windows and bands that retrieve it."""

    def __init__(self, license_id: str, text: str, min_share: float):
        self.license_id = license_id
        self.hashes, self.places = np.unique(shingles(text), return_index=True)
        length = len(shingles(text))
        self.stride = max(1, length // 4)
        self.blocks = math.ceil((length + self.stride - 1) / self.stride)
        window = self.blocks * self.stride
        shared = min_share * length
        similarity = shared / (window + length - shared)
        self.bands = math.ceil(math.log(1 - CERTAINTY) / math.log(1 - min(similarity, 0.999)))
        self.minima = [order(self.hashes, k).min() for k in range(self.bands)]


    def occurrence(self, hashes: np.ndarray) -> tuple[float, int, int]:
        """(share, first and last + 1 place) of the template's shingles that stand in its order,
        give or take a stride.  Others belong to a similar notice before or after it."""
        at = np.flatnonzero(np.isin(hashes, self.hashes))
        own = self.places[np.searchsorted(self.hashes, hashes[at])]
        shift = at - own
        low = np.sort(shift)
        start = low[np.argmax(np.searchsorted(low, low + self.stride, "right") - np.arange(len(low)))]
        ordered = (shift >= start) & (shift <= start + self.stride)
        share = len(np.unique(own[ordered])) / len(self.hashes)
        return share, int(at[ordered][0]), int(at[ordered][-1]) + 1


def order(hashes: np.ndarray, k: int) -> np.ndarray:
    """The hashes in the k-th random order: multiplied by an odd number, modulo 2**64."""
    return hashes * np.uint64(xxhash.xxh64_intdigest(b"order", k) | 1)


def find(hashes: np.ndarray, templates: Sequence[Template], min_share: float) -> Iterator[tuple]:
    """(template, first and last + 1 shingle) of the candidate windows whose bands agree."""
    ordered: dict[int, np.ndarray] = {}
    minima: dict[tuple[int, int, int], np.ndarray] = {}
    for template in templates:
        stride, blocks = template.stride, template.blocks
        agree = np.zeros(-(-len(hashes) // stride), bool)
        for k, least in enumerate(template.minima):
            if k not in ordered:
                ordered[k] = order(hashes, k)
            if (k, stride, blocks) not in minima:
                low = np.minimum.reduceat(ordered[k], np.arange(0, len(hashes), stride))
                window = low.copy()
                for i in range(1, min(blocks, len(low))):
                    np.minimum(window[:-i], low[i:], out=window[:-i])
                minima[k, stride, blocks] = window
            agree |= minima[k, stride, blocks] == least
        for i in np.flatnonzero(agree):
            yield template, int(i) * stride, (int(i) + blocks) * stride


def best_at_each_place(matches: set[tuple], reach: int) -> dict[str, tuple[float, int]]:
    """(containment, first word) by license, from all matches in a text: (share in order, first and
    last + 1 shingle, license, containment), none of them longer than ``reach``.

    Two matches are at the same place if they share more than half of the longer one.  There the
    higher share wins, then the longer match; the other license is only similar."""
    best: dict[str, tuple[float, int]] = {}
    kept: dict[int, list[tuple]] = {}
    for _, first, last, name, share in sorted(matches, key=lambda m: (-m[0], m[1] - m[2], m)):
        near = (x for k in (-1, 0, 1) for x in kept.get(first // reach + k, ()))
        if all(
            other == name or 2 * (min(last, end) - max(first, start)) <= max(last - first, end - start)
            for start, end, other in near
        ):
            kept.setdefault(first // reach, []).append((first, last, name))
            best[name] = max(best.get(name, (0.0, 0)), (share, -first))
    return {name: (share, -first) for name, (share, first) in best.items()}


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES,
    doc_id: str = "doc_id", text: str = "text", min_share: float = 0.8,
) -> DataFrame:
    """One row per document and license found in it: ``doc_id``, ``license_id``, ``containment``
    (the largest share of a notice's shingles found together) and ``start_word``, where that
    begins, from 0.  Where notices of several licenses match the same place, the one with the
    highest containment counts.

    Case and ASCII punctuation don't matter.  Notices need WIDTH words at least.  Documents
    without a notice, NULL and empty texts give no row; repeated rows give repeated results."""
    templates = [Template(k, x, min_share) for k, texts in notices.items() for x in texts]
    reach = max((x.blocks * x.stride for x in templates), default=1)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at : at + TEXTS_AT_ONCE]
                each = [shingles(x) for x in part["text"]]
                ends = np.cumsum([len(x) for x in each])
                hashes = np.concatenate(each)
                matches: dict[int, set[tuple]] = {}
                for template, first, last in find(hashes, templates, min_share) if len(hashes) else ():
                    # A window may reach into the next text; each is judged by its own part.
                    for i in range(np.searchsorted(ends, first, "right"), len(each)):
                        start = ends[i] - len(each[i])
                        if start >= last:
                            break
                        low = max(first, start)
                        window = hashes[low : min(last, ends[i])]
                        share = np.isin(template.hashes, window).sum() / len(template.hashes)
                        if share >= min_share:
                            fit, begin, end = template.occurrence(window)
                            begin, end = (int(x + low - start) for x in (begin, end))
                            match = fit, begin, end, template.license_id, float(share)
                            matches.setdefault(i, set()).add(match)
                found = [
                    (part["doc_id"].iloc[i], name, *best)
                    for i, of_text in matches.items()
                    for name, best in best_at_each_place(of_text, reach).items()
                ]
                ids, names, shares, starts = zip(*found, strict=True) if found else ((),) * 4
                yield pd.DataFrame({
                    "doc_id": pd.array(ids, "Int64"), "license_id": pd.Series(names, dtype=object),
                    "containment": pd.Series(shares, dtype=float),
                    "start_word": pd.Series(starts, dtype="int64"),
                })

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(
        scan, "doc_id long, license_id string, containment double, start_word long"
    )
