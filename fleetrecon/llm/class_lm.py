"""Scoring texts with a class-based bigram language model (Brown et al., 1992).

Every word belongs to one class.  The probability of a word after another is that of its class
after the other's class, times that of the word within its class.  Exchange clustering finds the
classes: a word moves to the class whose neighbours are most like its own.

The work is split by how frequent a word is.  The LEXICON most frequent words, a table of fixed
size, are known to every task; their classes are exchanged in a few passes over the encoded
corpus, each of which adds up how often each word stands next to each class.  All other words then
get the class that fits their own neighbours best, from counts that Spark adds up by word.  So
every word of the corpus is counted exactly, has a class, and serves as context by that class, at
any vocabulary size.

Documents are encoded in chunks of about TOKENS_IN_CHUNK tokens.  A chunk numbers its own words
outside the lexicon, so that each is looked up once a chunk and not once a place.

A token is a lower-cased word or the end of a document, which is a class of its own.  Counts are
smoothed by ALPHA; all words that training never saw count as one more type, in the class that has
the most types.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrecon.llm.words import words_of
from fleetrecon.plans import versions

ALPHA = 0.1
LEXICON = 32_766
CLASSES = 48
PASSES, ROUNDS = 3, 10  # over the corpus; of exchange after each
END, OTHER = 0, LEXICON + 1  # ids beside those of the lexicon's words, 1 to LEXICON
END_CLASS, NO_CLASS = CLASSES, CLASSES + 1  # NO_CLASS: other words at first, unseen ones at last
NEIGHBOURS = CLASSES + 2
COUNTED_AT_ONCE = 1_000_000
TOKENS_IN_CHUNK = 1 << 20
TOKENS_IN_TASK = 1 << 25  # of an exchange pass; each task sends its own counts of all neighbours
ROWS_AT_ONCE = 200


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the column ``text``; tasks count before anything is shuffled."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words_of(text, lower=True))
                if len(seen) > COUNTED_AT_ONCE:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    partial = texts.select("text").mapInPandas(count, "word binary, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """The ``size`` most frequent words of (word, n), ties in order of the words.

    A sort with a limit sends ``size`` rows of every partition to one place.  So the words are
    counted by the number of binary digits of n first, and only those that can be among the most
    frequent are sorted."""
    by_digits = counts.groupBy(F.length(F.bin("n")).alias("digits")).count()
    found, least = 0, 0
    for digits, n in sorted(map(tuple, by_digits.collect()), reverse=True):  # 64 rows at most
        found, least = found + n, 2 ** (digits - 1)
        if found >= size:
            break
    return counts.filter(F.col("n") >= least).orderBy(F.col("n").desc(), "word").limit(size)


class Chunk:
    """Encoded documents.  ``known`` has the ids of the lexicon; other words get the id ``other``
    and a number within the chunk."""

    def __init__(self, known: dict[bytes, int], other: int):
        self.known, self.other = known, other
        self.doc_ids, self.sizes, self.ids, self.others = [], [], [], []
        self.words: dict[bytes, int] = {}
        self.tokens = 0

    def add(self, doc_id: str | None, words: list[bytes]) -> None:
        ids = np.fromiter(map(self.known.get, words, repeat(self.other)), np.uint16, len(words))
        places = np.flatnonzero(ids == self.other)
        others = [self.words.setdefault(words[i], len(self.words)) for i in places]
        self.doc_ids.append(doc_id)
        self.sizes.append(len(words) + 1)
        self.tokens += len(words) + 1
        self.ids.append(np.append(ids, np.uint16(END)))
        self.others.append(np.array(others, np.uint32))

    def row(self, number: int, held_out: bool) -> pd.DataFrame:
        return pd.DataFrame({
            "chunk": [number], "held_out": [held_out], "doc_ids": [self.doc_ids],
            "sizes": [np.array(self.sizes, np.int64).tobytes()],
            "ids": [np.concatenate(self.ids).tobytes()],
            "others": [np.concatenate(self.others).tobytes()], "words": [b" ".join(self.words)],
        })


def encode(docs: DataFrame, lexicon: list[bytes]) -> DataFrame:
    """One row per chunk: ``chunk`` (unique), ``held_out``, ``doc_ids`` and ``sizes`` (tokens) of
    its documents; ``ids``, the lexicon ids of all their tokens; ``words``, the other words in it,
    joined by spaces; ``others``, which of these stands at each place of id OTHER."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {w: i for i, w in enumerate(lexicon, 1)}
        number = TaskContext.get().partitionId() << 33
        chunks: dict[bool, Chunk] = {}
        for batch in batches:
            for doc_id, held_out, text in batch.itertuples(index=False):
                chunk = chunks.setdefault(held_out, Chunk(known, OTHER))
                chunk.add(doc_id, words_of(text, lower=True))
                if chunk.tokens >= TOKENS_IN_CHUNK:
                    yield chunks.pop(held_out).row(number, held_out)
                    number += 1
        for held_out, chunk in chunks.items():
            yield chunk.row(number, held_out)
            number += 1

    return docs.select("doc_id", "held_out", "text").mapInPandas(
        run, "chunk long, held_out boolean, doc_ids array<string>, sizes binary, ids binary, "
        "others binary, words binary",
    )


def _with_previous(now: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of several documents, and the tokens before them.  Every document ends with
    ``end``, which is also what its first word follows."""
    return now, np.concatenate([np.array([end], now.dtype), now[:-1]])


def neighbour_counts(encoded: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class stands before and after each id: (2, ids, neighbour classes)."""
    half = (OTHER + 1) * NEIGHBOURS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 * half, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                now, before = _with_previous(np.frombuffer(ids, np.uint16).astype(np.int64), END)
                total[:half] += np.bincount(now * NEIGHBOURS + classes[before], minlength=half)
                total[half:] += np.bincount(before * NEIGHBOURS + classes[now], minlength=half)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells]})

    cells = encoded.select("ids").mapInPandas(count, "cell int, n long")
    found = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()  # 2 * half rows at most
    total = np.zeros(2 * half, np.int64)
    total[found["cell"].to_numpy()] = found["n"].to_numpy()
    return total.reshape(2, OTHER + 1, NEIGHBOURS)


def class_profiles(counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """log P(neighbour's class | class), before and after: (2, CLASSES, neighbour classes)."""
    sums = np.full((2, CLASSES, NEIGHBOURS), ALPHA)
    for side in range(2):
        np.add.at(sums[side], classes[1:OTHER], counts[side, 1:OTHER])
    return np.log(sums / sums.sum(axis=2, keepdims=True))


def class_fit(counts: np.ndarray, classes: np.ndarray) -> float:
    """The part of the log-likelihood of the training tokens that depends on the classes."""
    pairs = np.zeros((NEIGHBOURS, NEIGHBOURS))
    np.add.at(pairs, classes, counts[0])
    fit, *apart = (
        (x * np.log(np.maximum(x, 1))).sum() for x in (pairs, pairs.sum(axis=0), pairs.sum(axis=1))
    )
    return float(fit - sum(apart))


def exchange(encoded: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The class of every id, and the :func:`class_profiles` that go with them.

    At first the words are dealt to the classes in order of frequency, so the most frequent words
    start apart.  Then each moves to the class that makes its neighbours likeliest.  As all move at
    once, a pass can make the whole less likely; such a pass is dropped and ends the exchange."""
    classes = np.arange(OTHER + 1) % CLASSES
    classes[END], classes[OTHER] = END_CLASS, NO_CLASS
    best_fit, best = -np.inf, None
    for turn in range(PASSES + 1):
        counts = neighbour_counts(encoded, classes)
        fit = class_fit(counts, classes)
        if best and fit <= best_fit:
            break
        best_fit, best = fit, (classes, class_profiles(counts, classes))
        classes = classes.copy()
        for _ in range(ROUNDS if turn < PASSES else 0):
            profiles = class_profiles(counts, classes)
            likeliest = sum(counts[side, 1:OTHER] @ profiles[side].T for side in range(2)).argmax(axis=1)
            if (likeliest == classes[1:OTHER]).all():
                break
            classes[1:OTHER] = likeliest
    return best


def classify_others(learned: DataFrame, classes: np.ndarray, profiles: np.ndarray) -> DataFrame:
    """(word, class, n) of every training word outside the lexicon: the class that makes its
    neighbours likeliest, and how often it occurs."""

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, others, words in zip(batch["ids"], batch["others"], batch["words"], strict=True):
                now, before = _with_previous(np.frombuffer(ids, np.uint16), END)
                at = np.flatnonzero(now == OTHER)
                around = classes[before[at]] * NEIGHBOURS + classes[now[at + 1]]
                both = np.frombuffer(others, np.uint32).astype(np.int64) * NEIGHBOURS**2 + around
                both, n = np.unique(both, return_counts=True)
                word, around = np.divmod(both, NEIGHBOURS**2)
                words = np.array([*words.split(), None], object)
                yield pd.DataFrame({"word": words[word], "around": around, "n": n})

    sides = profiles[0][:, :, None] + profiles[1][:, None, :]
    sides = sides.reshape(CLASSES, NEIGHBOURS**2)

    @F.pandas_udf("int")
    def likeliest(around: pd.Series, times: pd.Series) -> pd.Series:
        best = [np.zeros(0, int)]
        for i in range(0, len(around), ROWS_AT_ONCE):
            near, n = around.iloc[i : i + ROWS_AT_ONCE], times.iloc[i : i + ROWS_AT_ONCE]
            sizes = near.map(len).to_numpy()
            fit = sides[:, np.concatenate(near.to_list())] * np.concatenate(n.to_list())
            best.append(np.add.reduceat(fit, np.cumsum(sizes) - sizes, axis=1).argmax(axis=0))
        return pd.Series(np.concatenate(best))

    found = learned.select("ids", "others", "words").mapInPandas(places, "word binary, around int, n long")
    # One shuffle serves both sums.  Chunks have added up their own places, and a word outside the
    # lexicon is never a hot key.  In the end it has one row at most for each pair of classes.
    found = found.repartition("word").groupBy("word", "around").agg(F.sum("n").alias("n"))
    by_word = found.groupBy("word").agg(
        F.collect_list("around").alias("around"), F.collect_list("n").alias("times"), F.sum("n").alias("n")
    )
    return by_word.select("word", likeliest("around", "times").alias("class"), "n")


def classified_texts(encoded: DataFrame, word_classes: DataFrame, lexicon: pd.DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``own`` (the sum
    of log10(n + ALPHA) over its tokens) and ``classes``, one byte a token.

    ``lexicon`` has the ``class`` and count ``n`` of every id."""

    def vocabulary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, words in zip(batch["chunk"], batch["words"], strict=True):
                words = words.split()
                yield pd.DataFrame({"chunk": chunk, "code": range(len(words)), "word": words})

    kinds, counts = lexicon["class"].to_numpy(np.uint8), lexicon["n"].to_numpy(np.int64)

    def classify(chunk: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        row, others = chunk.iloc[0], others.sort_values("code")
        ids, code = np.frombuffer(row["ids"], np.uint16), np.frombuffer(row["others"], np.uint32)
        kind, n = kinds[ids], counts[ids]
        kind[ids == OTHER] = others["class"].to_numpy(np.uint8)[code]
        n[ids == OTHER] = others["n"].to_numpy(np.int64)[code]
        sizes = np.frombuffer(row["sizes"], np.int64)
        ends = np.cumsum(sizes)
        starts, kind = ends - sizes, kind.tobytes()
        return pd.DataFrame({
            "doc_id": pd.Series(list(row["doc_ids"]), dtype=object), "held_out": row["held_out"],
            "n_tokens": sizes, "n_known": np.add.reduceat((n > 0).astype(np.int64), starts),
            "own": np.add.reduceat(np.log10(n + ALPHA), starts),
            "classes": [kind[i:j] for i, j in zip(starts, ends, strict=True)],
        })

    words = encoded.select("chunk", "words").mapInPandas(vocabulary, "chunk long, code int, word binary")
    looked_up = words.join(word_classes, "word", "left").select(
        "chunk", "code", F.coalesce("class", F.lit(NO_CLASS)).alias("class"),
        F.coalesce("n", F.lit(0)).alias("n"),
    )
    return encoded.drop("words").groupBy("chunk").cogroup(looked_up.groupBy("chunk")).applyInPandas(
        classify, "doc_id string, held_out boolean, n_tokens long, n_known long, own double, classes binary"
    )


def class_pairs(texts: DataFrame) -> np.ndarray:
    """How often a token of one class (row) is followed by one of another (column)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(NEIGHBOURS**2, np.int64)
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                tokens = np.frombuffer(b"".join(batch["classes"].iloc[i : i + ROWS_AT_ONCE]), np.uint8)
                now, before = _with_previous(tokens.astype(int), END_CLASS)
                total += np.bincount(before * NEIGHBOURS + now, minlength=len(total))
        yield pd.DataFrame({"pair": range(len(total)), "n": total})

    pairs = np.zeros(NEIGHBOURS**2)
    counted = texts.select("classes").mapInPandas(count, "pair int, n long").groupBy("pair")
    for pair, n in counted.agg(F.sum("n")).collect():  # NEIGHBOURS**2 rows
        pairs[pair] = n
    return pairs.reshape(NEIGHBOURS, NEIGHBOURS)


def class_weights(pairs: np.ndarray, types: np.ndarray) -> np.ndarray:
    """log10 of P(class | class before) / (tokens in the class, smoothed), by (before, class).

    Times a word's smoothed count, that is its probability.  ``types`` has the number of different
    words in each class; the one type of all unseen words joins the largest.  What follows an
    unseen word is not known, so there each class is as likely as in all of training.  A class
    without words gets no probability, so those of all words and the end add up to 1."""
    types, pairs = types.copy(), pairs.copy()
    pairs[NO_CLASS] = pairs.sum(axis=0)
    unseen = int(types[:CLASSES].argmax())
    types[unseen] += 1
    types[END_CLASS], types[NO_CLASS] = 1, 0
    used = types > 0
    moves = np.where(used, pairs + ALPHA, 0)
    tokens = pairs[NO_CLASS] + ALPHA * types
    weights = np.zeros_like(moves)
    weights[:, used] = np.log10(moves[:, used] / moves.sum(axis=1, keepdims=True) / tokens[used])
    weights[:, NO_CLASS] = weights[:, unseen]
    return weights


def score_texts(
    docs: DataFrame, held_out: Column, run_dir: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Scores every text with a model learned from those that aren't ``held_out``.

    One row per document: ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (tokens that training has), ``train_tokens`` (all tokens of training), ``base_score`` (log10
    probability by smoothed word counts alone) and ``score`` (log10 probability by the class
    model).  A NULL text is empty; a NULL ``held_out`` counts as true.  Repeated rows stay.
    Without any training text, all words are unseen.  The folder ``run_dir`` keeps the table
    ``classes``: every training word with its class and count."""
    docs = docs.select(
        F.col(doc_id).cast("long").cast("string").alias("doc_id"),  # pandas rounds long beside NULL
        F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col(text).alias("text"),
    )
    counts = versions.write_table(count_words(docs.filter(~F.col("held_out"))), f"{run_dir}/counts")
    n_words, types = counts.agg(F.sum("n"), F.count("n")).first()
    top = [(bytes(r.word), r.n) for r in most_frequent(counts, LEXICON).collect()]  # a fixed size
    encoded = versions.write_table(encode(docs, [word for word, _ in top]), f"{run_dir}/encoded")
    learned = encoded.filter(~F.col("held_out"))
    ends = learned.agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    total, types = (n_words or 0) + ends, types + (ends > 0)

    classes, profiles = exchange(learned.coalesce(total // TOKENS_IN_TASK + 1))
    lexicon = pd.DataFrame({"class": classes, "n": 0})
    lexicon.loc[END, "n"] = ends
    lexicon.loc[1 : len(top), "n"] = [n for _, n in top]
    frequent = docs.sparkSession.createDataFrame(
        [(word, int(classes[i]), n) for i, (word, n) in enumerate(top, 1)], "word binary, class int, n long"
    )
    word_classes = versions.write_table(
        classify_others(learned, classes, profiles).union(frequent), f"{run_dir}/classes"
    )
    texts = versions.write_table(classified_texts(encoded, word_classes, lexicon), f"{run_dir}/classified")

    types_in_class = np.zeros(NEIGHBOURS, np.int64)
    for kind, n in word_classes.groupBy("class").count().collect():  # one row a class
        types_in_class[kind] = n
    weights = class_weights(class_pairs(texts.filter(~F.col("held_out"))), types_in_class)

    @F.pandas_udf("double")
    def by_class(tokens: pd.Series) -> pd.Series:
        sums = [np.zeros(0)]
        for i in range(0, len(tokens), ROWS_AT_ONCE):
            part = tokens.iloc[i : i + ROWS_AT_ONCE]
            sizes = part.map(len).to_numpy()
            now, before = _with_previous(np.frombuffer(b"".join(part), np.uint8), END_CLASS)
            sums.append(np.add.reduceat(weights[before, now], np.cumsum(sizes) - sizes))
        return pd.Series(np.concatenate(sums))

    norm = float(np.log10(total + ALPHA * (types + 1)))
    return texts.select(
        F.col("doc_id").cast("long").alias("doc_id"), "held_out", "n_tokens", "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("own") - F.col("n_tokens") * F.lit(norm)).alias("base_score"),
        (F.col("own") + by_class("classes")).alias("score"),
    )
