"""A byte-level convolutional network that scores the quality of whole documents.

A text is cut into overlapping chunks that together cover all its bytes. In each chunk, learned
filters slide over embedded bytes and are max-pooled; a small dense layer turns the pools into
a chunk's logit, and the mean over the chunks gives one probability. The network sees bytes only, so
it needs no language, vocabulary or metadata. It is written and trained in numpy.

Training uses a bounded sample: up to ``TRAIN_DOCUMENTS`` labelled documents of each class, chosen
by hash, with up to ``TRAIN_CHUNKS`` chunks each from anywhere in the text. Scoring always reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.tables import python_rows

CHUNK = 512  # bytes
WIDTH = 8  # bytes under a filter
STRIDE = 4
STEP = CHUNK - WIDTH + STRIDE  # the next chunk starts where the last filter of this one would move to
EMBEDDING, FILTERS, HIDDEN = 4, 24, 16
POSITIONS = (CHUNK - WIDTH) // STRIDE + 1
BATCH_CHUNKS = 512

TRAIN_DOCUMENTS = 3000
TRAIN_CHUNKS = 6
EPOCHS = 14
THRESHOLD = 0.7

Network = dict[str, np.ndarray]


def chunks_of(text: str) -> np.ndarray:
    """The text's bytes in overlapping chunks, the last one padded with zeros; one chunk at least."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    count = max(1, -(-(len(data) - CHUNK + STEP) // STEP))
    padded = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


def new_network(seed: int = 3) -> Network:
    rng = np.random.default_rng(seed)

    def normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * np.sqrt(2 / shape[0])).astype(np.float32)

    return {
        "bytes": rng.standard_normal((256, EMBEDDING)).astype(np.float32),
        "filters": normal(WIDTH * EMBEDDING, FILTERS), "filter_bias": np.zeros(FILTERS, np.float32),
        "dense": normal(FILTERS, HIDDEN), "dense_bias": np.zeros(HIDDEN, np.float32),
        "out": normal(HIDDEN, 1), "out_bias": np.zeros(1, np.float32),
    }


def windows(net: Network, chunks: np.ndarray) -> np.ndarray:
    """The embedded bytes under each filter position: (chunks, positions, width * embedding)."""
    embedded = net["bytes"][chunks].reshape(len(chunks), CHUNK * EMBEDDING)
    views = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)
    return views[:, :: STRIDE * EMBEDDING]


def chunk_logits(net: Network, chunks: np.ndarray) -> np.ndarray:
    seen = windows(net, chunks).reshape(-1, WIDTH * EMBEDDING)
    pooled = (seen @ net["filters"]).reshape(len(chunks), POSITIONS, FILTERS).max(1) + net["filter_bias"]
    hidden = np.maximum(np.maximum(pooled, 0) @ net["dense"] + net["dense_bias"], 0)
    return (hidden @ net["out"] + net["out_bias"])[:, 0]


def gradients(net: Network, chunks: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Network:
    """Gradients of the weighted logistic loss."""
    seen, rows = windows(net, chunks), np.arange(len(chunks))[:, None]
    answers = (seen.reshape(-1, WIDTH * EMBEDDING) @ net["filters"]).reshape(len(chunks), POSITIONS, FILTERS)
    best = answers.argmax(1)
    pooled = np.take_along_axis(answers, best[:, None], 1)[:, 0] + net["filter_bias"]
    active = np.maximum(pooled, 0)
    hidden = np.maximum(active @ net["dense"] + net["dense_bias"], 0)
    logits = (hidden @ net["out"] + net["out_bias"])[:, 0]
    d_logit = ((1 / (1 + np.exp(-logits)) - labels) * weights / weights.sum())[:, None].astype(np.float32)
    d_hidden = d_logit @ net["out"].T * (hidden > 0)
    d_pooled = d_hidden @ net["dense"].T * (pooled > 0)
    picked = seen[rows, best]  # (chunks, filters, width * embedding)
    d_bytes = np.zeros_like(net["bytes"])
    under = chunks[rows[..., None], (best * STRIDE)[..., None] + np.arange(WIDTH)]
    np.add.at(d_bytes, under, (d_pooled[..., None] * net["filters"].T).reshape(*under.shape, EMBEDDING))
    return {
        "bytes": d_bytes, "filters": np.einsum("cfw,cf->wf", picked, d_pooled), "filter_bias": d_pooled.sum(0),
        "dense": active.T @ d_hidden, "dense_bias": d_hidden.sum(0), "out": hidden.T @ d_logit, "out_bias": d_logit.sum(0),
    }


def fit(chunks: np.ndarray, labels: np.ndarray, weights: np.ndarray, epochs: int = EPOCHS, seed: int = 3) -> Network:
    """Train with Adam on chunks that carry their document's label.

    Some chunks are cut short each time they are shown, so that short texts are judged by what they hold.
    """
    net, rng = new_network(seed), np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in net.items()}
    second = {k: np.zeros_like(v) for k, v in net.items()}
    size, step = 64, 0
    steps = max(epochs * -(-len(chunks) // size), 600)
    while step < steps:
        order = rng.permutation(len(chunks))
        for start in range(0, len(order), size):
            step += 1
            rows, rate = order[start : start + size], 0.004 * max(0.02, 1 - step / steps)
            cut = np.where(rng.random(len(rows)) < 0.4, CHUNK * rng.random(len(rows)) ** 2 + WIDTH, CHUNK)
            shown = np.where(np.arange(CHUNK) < cut[:, None], chunks[rows], 0)
            for k, g in gradients(net, shown, labels[rows], weights[rows]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                net[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
    return net


def training_chunks(documents: DataFrame, labels: DataFrame, per_class: int = TRAIN_DOCUMENTS) -> pd.DataFrame:
    """Chunks of the training sample: ``doc_id, label, data``, the same for the same tables."""
    chosen = None
    for label in (0, 1):
        some = labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    rows = python_rows(documents).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text, label in zip(batch["doc_id"], batch["text"], batch["label"]):
                chunks = chunks_of(text or "")
                picks = np.random.default_rng(int(doc_id) % 2**32).permutation(len(chunks))[:TRAIN_CHUNKS]
                found += [(doc_id, label, chunks[k].tobytes()) for k in sorted(picks)]
            yield pd.DataFrame(found, columns=["doc_id", "label", "data"])

    sampled = rows.mapInPandas(sample, "doc_id long, label int, data binary").toPandas()
    return sampled.sort_values(["doc_id", "data"], ignore_index=True)


def trained_network(documents: DataFrame, labels: DataFrame) -> Network:
    """A network fitted to ``labels`` (``doc_id, label``; 1 is good). Null ids and labels are left out.

    Documents weigh the same whatever their length, and classes as often as they occur in ``labels``.
    Without any labelled document the network is untrained.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").selectExpr("cast(doc_id as long) doc_id", "cast(label as int) label")
    sample = training_chunks(documents, labels)
    if sample.empty:
        return new_network()
    share = dict(labels.groupBy("label").count().collect())
    chunks = np.frombuffer(b"".join(sample["data"]), np.uint8).reshape(-1, CHUNK)
    label = sample["label"].to_numpy()
    per_document = 1 / sample.groupby("doc_id")["doc_id"].transform("size").to_numpy()
    drawn = sample.groupby("label")["doc_id"].nunique()
    weights = per_document * np.array([share[x] / drawn[x] for x in (0, 1) if x in drawn] if len(drawn) == 2 else [1, 1])[label]
    return fit(chunks, label.astype(np.float32), weights.astype(np.float32))


def scored_documents(documents: DataFrame, network: Network) -> DataFrame:
    """Every document with its probability of being good: ``record, score``.

    ``record`` is the whole row. Every byte of a text counts; null and empty texts are scored as a chunk of zeros.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        net = shared.value
        for batch in texts:
            sums, counts = np.zeros(len(batch)), np.zeros(len(batch))
            held, owners = [], []

            def add() -> None:
                owner = np.concatenate(owners)
                np.add.at(sums, owner, chunk_logits(net, np.concatenate(held)))
                held.clear()
                owners.clear()

            waiting = 0
            for k, text in enumerate(batch):
                chunks = chunks_of(text or "")
                counts[k] = len(chunks)
                for start in range(0, len(chunks), BATCH_CHUNKS):
                    part = chunks[start : start + BATCH_CHUNKS]
                    held.append(part)
                    owners.append(np.full(len(part), k))
                    waiting += len(part)
                    if waiting >= BATCH_CHUNKS:
                        add()
                        waiting = 0
            if held:
                add()
            yield pd.Series(1 / (1 + np.exp(-sums / np.maximum(counts, 1))))

    return python_rows(documents).select(F.struct("*").alias("record"), score("text").alias("score"))


def training_labels(labels: DataFrame) -> DataFrame:
    """Quality labels outside the held-out quarter, as ``doc_id, label``."""
    return labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def held_out():
    """Whether a document is kept for testing: the CRC-32 of its id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the network accepts, all columns kept."""
    network = trained_network(documents, training_labels(labels))
    return scored_documents(documents, network).where(F.col("score") >= threshold).select("record.*")
