"""Packing documents into fixed training windows with the sum-of-squares rule.

Documents are tokenised and closed with an end id. Every full window's worth of a long document
becomes a window of its own; the rest of it is an item for online bin packing. The sum-of-squares
rule puts an item into the fill level that leaves the smallest sum of squared counts of partially
filled windows, which keeps all levels in supply so that later items close windows exactly. The
counts live in one array with an entry per level.

Each task packs its own input split, so nothing is shuffled and memory holds one batch of texts and
the open windows. At the end of a split the open windows are closed: their pieces are strung
together, cut at window ends, and the last part is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from opslens.llm.tables import python_rows

WINDOW = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
BEFORE_PUNCTUATION = r'([a-zA-Z])([!#$%&()*,./:;?=\]"-])'
CACHED_WORDS = 250_000
TEXT_BYTES = 2 << 20  # texts tokenised at a time
OUTPUT_IDS = 1 << 18  # ids handed back at a time

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
PIECE_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


class WordTokenizer:
    """Token ids of whole texts, by encoding each distinct word once.

    Right for tokenizers that fold case, drop white space, never merge across it nor between a
    letter and punctuation, and mark the last token of a run of letters with ``</w>``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Store the ids of new words. Runs of letters are encoded many at a time, the rest one by one."""
        plain = [w for w in words if w.isalpha()]
        for first in range(0, len(plain), 1000):
            some = plain[first : first + 1000]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):
                self.store(some, ids, ends)
            else:  # folding case has split one of them
                self.learn_singly(some)
        self.learn_singly([w for w in words if not w.isalpha()])

    def learn_singly(self, words: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = np.cumsum([len(ids) for ids in encoded], dtype=np.int64)
        self.store(words, np.array([i for ids in encoded for i in ids], np.uint32), ends)

    def store(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.new.append((ids, ends))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids end (with a leading 0)."""
        for blank in "\n\t\r":
            texts = pc.replace_substring(texts, blank, " ")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens keep their case
            texts = pc.ascii_lower(texts)
        texts = pc.replace_substring_regex(texts, pattern=BEFORE_PUNCTUATION, replacement=r"\1 \2")
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.places) > CACHED_WORDS:
            self.forget()
        if new := [w for w in distinct if w not in self.places]:
            self.new = []
            self.learn(new)
            last = np.cumsum([self.ends[-1], *(len(ids) for ids, _ in self.new)])
            self.ids = np.concatenate([self.ids, *(ids for ids, _ in self.new)])
            self.ends = np.concatenate([self.ends, *(at + ends for at, (_, ends) in zip(last, self.new))])
        places = np.fromiter((self.places[w] for w in distinct), np.int64, len(distinct))
        places = places[coded.indices.to_numpy(zero_copy_only=False)] if distinct else np.zeros(0, np.int64)
        starts, lengths = self.ends[places], self.ends[places + 1] - self.ends[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        offsets = words.offsets.to_numpy()
        return ids, ends[offsets - offsets[0]]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class OpenWindows:
    """Partially filled windows by fill level, chosen by the sum-of-squares rule."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)  # open windows at each level; full ones are not counted
        self.at: dict[int, list[tuple[int, list]]] = {}
        self.made = 0

    def place(self, size: int, piece: object) -> tuple[int, list] | None:
        """Put a piece shorter than a window into the best one; returns ``(number, pieces)`` if that fills it.

        Moving a window from level h to h + size changes the sum of squares by
        2 * (count[h + size] - count[h] + 1); opening one changes it by 2 * count[size] + 1.
        """
        counts = self.counts[1 : self.window - size + 1]
        change = 2 * (self.counts[1 + size :] - counts) + 2
        change[-1] -= 1  # a filled window leaves the counts
        best = int(np.where(counts > 0, change, np.iinfo(np.int64).max).argmin())
        if counts[best] and change[best] <= 2 * self.counts[size] + 1:
            level = best + 1
            number, pieces = self.at[level].pop()
            self.counts[level] -= 1
        else:
            level, number, pieces = 0, self.made, []
            self.made += 1
        pieces.append((level, piece))
        if level + size == self.window:
            return number, pieces
        self.counts[level + size] += 1
        self.at.setdefault(level + size, []).append((number, pieces))
        return None

    def rest(self) -> list[tuple[int, list]]:
        """The open windows, the fullest first."""
        return [w for level in sorted(self.at, reverse=True) for w in self.at[level]]


def closing_sizes(total: int, window: int) -> Iterator[int]:
    """Window sizes for a last run of ids: full windows, then powers of two."""
    yield from [window] * (total // window)
    left = total % window
    while left:
        size = 1 << (left.bit_length() - 1)
        yield size
        left -= size


def pack_split(batches: Iterator[pa.RecordBatch], path: str, window: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Pack the documents of one input split; see the module's description."""
    base = TaskContext.get().partitionId() << 40
    tokenizer, open_windows = word_tokenizer(path), OpenWindows(window)
    out, held = [], 0

    def emit(number: int, offset: int, piece: tuple) -> None:
        nonlocal held
        doc_id, start, ids, total = piece
        out.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, base + number, offset))
        held += len(ids)

    def flushed() -> pa.RecordBatch:
        nonlocal held
        columns = [pa.array(c, t) for c, t in zip(zip(*out), PIECE_ARROW.types)]
        out.clear()
        held = 0
        return pa.record_batch(columns, schema=PIECE_ARROW)

    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        parts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES)) + 1
        cuts = [0, *parts.tolist(), len(sizes)]
        for first, last in zip(cuts, cuts[1:]):
            part = batch.slice(first, last - first)
            ids, ends = tokenizer.encode(pc.fill_null(part.column("text"), ""))
            for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                own = np.append(ids[ends[k] : ends[k + 1]], np.uint32(end_id))
                whole = len(own) // window * window
                for start in range(0, whole, window):
                    emit(open_windows.made, 0, (doc_id, start, own[start : start + window], len(own)))
                    open_windows.made += 1
                if whole < len(own):
                    item = (doc_id, whole, own[whole:], len(own))
                    if full := open_windows.place(len(own) - whole, item):
                        for offset, piece in full[1]:
                            emit(full[0], offset, piece)
                if held >= OUTPUT_IDS:
                    yield flushed()
    left = [piece for _, pieces in open_windows.rest() for _, piece in pieces]
    sizes = closing_sizes(sum(len(piece[2]) for piece in left), window)
    number, room, offset = open_windows.made - 1, 0, 0
    for doc_id, start, ids, total in left:
        while len(ids):
            if not room:
                number, room, offset = number + 1, next(sizes), 0
            emit(number, offset, (doc_id, start, ids[:room], total))
            taken = min(room, len(ids))
            start, ids, room, offset = start + taken, ids[taken:], room - taken, offset + taken
        if held >= OUTPUT_IDS:
            yield flushed()
    if out:
        yield flushed()


def packed_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """The pieces of all documents in their training sequences, one row per piece.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers, ``start`` the
    number of its document's ids before it, ``offset`` its place in the sequence ``sequence_id``.
    A null or empty text gives the end id alone. Repeated rows are packed as often as they occur,
    and a missing ``doc_id`` stays missing. ``tokenizer_dir`` holds the tokenizer file and
    defaults to the environment variable TOKENIZER_DIR; executors read it by the same path.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    rows = python_rows(documents).selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(lambda batches: pack_split(batches, path, window, end_id), PIECE_SCHEMA)
