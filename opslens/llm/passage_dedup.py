"""Removal of passages that repeat across documents, found by windows of doubling length.

Passages are windows of 50 words. Comparing all of them would shuffle a row per word, so windows are first told apart by
short parts. Each window picks one of its 13-word parts, the one with the lowest hash: equal windows pick equal parts,
and neighbouring windows mostly share theirs, so a document has few picks, and its windows fall into runs with one
pick each. Runs whose 13 words occur in one document only are done. The others are extended to 25 words and, where
these repeat as well, to the full 50, until no candidates survive.

At full length, equal runs are settled at once: all their windows start in the first document that has the run. Only one
run of each kind goes on, and only where runs of another kind share its part. Their windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.tables import python_rows, written

LENGTHS = (13, 25, 50)  # each at most twice the one before
WINDOW = LENGTHS[-1]
TEXT_BYTES = 4 << 20

IDENTITY = ["doc_id", "text_hash"]
RUN_SCHEMA = "doc_id long, text_hash long, short long, half long, run binary, first int, last int"
WINDOW_SCHEMA = "doc_id long, text_hash long, window binary, first int"
KEPT_SCHEMA = "doc_id long, text_hash long, n_words long, n_removed long, text string"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of every word of the texts, and where each text's words end (with a leading 0)."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    hashes = np.stack([pd.util.hash_array(distinct, hash_key=key, categorize=False) for key in ("0123456789abcdef", "fedcba9876543210")])
    offsets = words.offsets.to_numpy().astype(np.int64)
    ends, kept = offsets - offsets[0], pc.greater(pc.binary_length(words.flatten()), 0).to_numpy(zero_copy_only=False)
    return hashes[:, coded.indices.to_numpy()[kept]], np.concatenate([[0], np.cumsum(kept)])[ends]


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of pairs of hashes, in order."""
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + right
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def extended(hashes: np.ndarray, length: int, target: int) -> np.ndarray:
    """Hashes of all windows of ``target`` words from those of ``length`` words, doubling it as often as needed."""
    while length < target:
        step = min(length, target - length)
        hashes, length = joined(hashes[..., : max(0, hashes.shape[-1] - step)], hashes[..., step:]), length + step
    return hashes


def lowest_places(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, the place of its lowest one, the first of equals."""
    places, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = places[: max(0, len(places) - step)], places[step:]
        places, covered = np.where(values[right] < values[left], right, left), covered + step
    return places


def in_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of bounded text size (or one text)."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES)) + 1
    for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
        if first < last:
            yield batch.slice(first, last - first)


def digests(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of 64-bit numbers."""
    size = rows.shape[1] * 8
    offsets = pa.array(np.arange(len(rows) + 1) * size, pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(rows).tobytes())])


def window_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of windows with one pick: hashes of its 13 and 25 words, a digest of the run, and its first and last window."""
    short, half, full = LENGTHS
    for batch in (part for whole in batches for part in in_slices(whole)):
        words, ends = word_hashes(batch.column("text"))
        owner = np.repeat(np.arange(len(batch)), np.diff(ends))
        starts = np.arange(len(owner))
        starts = starts[starts + full <= ends[1:][owner]]
        shorts = extended(words[0], 1, short)
        halves = extended(shorts, short, half)
        windows = extended(words, 1, full)
        picks = lowest_places(shorts, full - short + 1)[starts]
        # A pick is extended to the left in windows that begin far enough before it, else to the right.
        leftward = starts <= picks - (half - short)
        new = np.ones(len(starts), bool)
        new[1:] = (np.diff(picks) != 0) | (np.diff(leftward) != 0)
        at = np.flatnonzero(new)
        first, last, pick = starts[at], starts[np.append(at[1:], len(starts)) - 1] if len(at) else starts[at], picks[at]
        run = np.stack([*windows[:, first], *joined(windows[:, last], (last - first).astype(np.uint64))], axis=1)
        yield pa.record_batch([
            batch.column("doc_id").take(pa.array(owner[first])), batch.column("text_hash").take(pa.array(owner[first])),
            pa.array(shorts[pick].view(np.int64)), pa.array(halves[pick - leftward[at] * (half - short)].view(np.int64)), digests(run),
            pa.array(first - ends[owner[first]], pa.int32()), pa.array(last - ends[owner[first]], pa.int32()),
        ], names=["doc_id", "text_hash", "short", "half", "run", "first", "last"])


def run_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each window of the texts' listed runs."""
    for batch in (part for whole in batches for part in in_slices(whole)):
        words, ends = word_hashes(batch.column("text"))
        windows = extended(words, 1, WINDOW)
        runs = batch.column("runs")
        owner = np.repeat(np.arange(len(batch)), pc.list_value_length(runs).to_numpy())
        first, last = (runs.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
        sizes = last - first + 1
        starts = np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        owner = np.repeat(owner, sizes)
        yield pa.record_batch([
            batch.column("doc_id").take(pa.array(owner)), batch.column("text_hash").take(pa.array(owner)),
            digests(windows[:, starts + ends[owner]].T), pa.array(starts, pa.int32()),
        ], names=["doc_id", "text_hash", "window", "first"])


def repeated(rows: DataFrame, *names: str) -> DataFrame:
    """The values of the columns that stand in more than one document, and the first of these."""
    documents = rows.groupBy(*names).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    return documents.where("first_doc < last_doc").drop("last_doc")


def repeated_windows(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, first, last`` of runs of windows that also start in a document with a smaller id."""
    candidates = written(documents.where("doc_id is not null").mapInArrow(window_runs, RUN_SCHEMA), "window-runs")
    for level in ("short", "half"):
        candidates = written(candidates.join(repeated(candidates, level), level, "left_semi"), "window-runs")
    kinds = written(candidates.groupBy("run").agg(F.min("doc_id").alias("first_doc"), F.first("half").alias("half")), "run-kinds")
    mixed = kinds.groupBy("half").agg(F.count("*").alias("kinds")).where("kinds > 1")
    kinds = written(kinds.join(mixed.withColumn("open", F.lit(True)).drop("kinds"), "half", "left").drop("half"), "run-kinds")
    settled = written(candidates.join(kinds, "run").select(
        *IDENTITY, "first", "last", (F.col("doc_id") > F.col("first_doc")).alias("copied"), "open"
    ).where("copied or open"), "settled-runs")
    single = settled.where("not copied").groupBy(*IDENTITY).agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    windows = written(documents.join(single, IDENTITY).mapInArrow(run_windows, WINDOW_SCHEMA), "windows")
    later = windows.join(repeated(windows, "window"), "window").where("doc_id > first_doc")
    return settled.where("copied").select(*IDENTITY, "first", "last").unionByName(
        later.select(*IDENTITY, "first", F.col("first").alias("last"))
    )


def kept_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts without the words that the listed runs of windows cover."""
    for batch in batches:
        rows = []
        for doc_id, text_hash, text, runs in zip(batch["doc_id"], batch["text_hash"], batch["text"], batch["runs"]):
            words = (text or "").encode().split()
            count = len(words)
            if runs is not None:
                covered = np.zeros(count + 1, np.int64)
                np.add.at(covered, [run["first"] for run in runs], 1)
                np.add.at(covered, [run["last"] + WINDOW for run in runs], -1)
                words = [words[k] for k in np.flatnonzero(covered.cumsum()[:count] == 0)]
            rows.append((doc_id, text_hash, count, count - len(words), b" ".join(words).decode()))
        yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "n_words", "n_removed", "text"])


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document with what is left of it: ``doc_id, text_hash, n_words, n_removed, text``.

    A word goes if a window of 50 consecutive words that covers it also starts in a document with a smaller ``doc_id``. Words
    are separated by ASCII white space and joined by one space. Null texts have no words. Documents without an id, and
    repeats within one document or between rows of one id, lose nothing. ``text_hash`` tells apart texts under one id.
    """
    texts = python_rows(documents).select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    runs = written(repeated_windows(texts), "repeated-windows").groupBy(*IDENTITY).agg(
        F.collect_set(F.struct("first", "last")).alias("runs")
    )
    return texts.join(runs, IDENTITY, "left").mapInPandas(kept_texts, KEPT_SCHEMA)
