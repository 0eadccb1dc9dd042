"""Near-duplicate documents by Order MinHash, verified by a banded alignment.

A document is its sequence of five-word shingles, each labelled with its occurrence number so that
repeats count. One sketch entry is made by hashing all labelled shingles, taking the three smallest, and
keeping them in the order in which they stand in the text. Two texts share an entry only if they share
the shingles and their order, so entries agree for texts that are close in edit distance, not merely in content.

Documents that share an entry meet in a bucket. Every member is first compared with a few leaders of its bucket,
which joins most copies into classes at a cost that grows with the bucket's size and not its square. Where a bucket
then still holds several classes, the members outside its largest class are compared with all members of other
classes, so no pair of a bucket is left out that could join two classes.

A candidate pair is aligned: common labelled shingles are matched inside the band that the wanted similarity
allows, and the longest run of matches in increasing order is the common part. A pair is linked if that part is at
least 0.8 of all shingles of both texts. Linked documents form classes.

Words are lower-cased and separated by white space; characters of scripts that are written without spaces, such as
Chinese, count as one word each. Texts with the same words are copies, even when they are empty or null; texts under six
words are only ever linked to their copies. Copies are known by a digest of all their words. The short word codes only
serve to align texts that are compared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslens.llm.bitmaps import value_filter
from opslens.llm.graph import component_roots
from opslens.llm.tables import python_rows, written

SHINGLE = 5
KEPT = 3  # shingles in a sketch entry
ENTRIES = 16
ORDERS = 2  # each gives a bucket two leaders
SIMILARITY = 0.8
TEXT_BYTES = 2 << 20
CROWD = 512  # members of a bucket that are compared at once with as many others
CROWD_SHINGLES = 1 << 20
COLUMNS = 4096  # shingles counted at once
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"

TEXT_SCHEMA = "doc_id long, text_hash long, row long, content binary, shingles int, words binary, sketch array<long>"
TEXT_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("row", pa.int64()), ("content", pa.binary()), ("shingles", pa.int32()),
    ("words", pa.binary()), ("sketch", pa.list_(pa.int64())),
])


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def plain_texts(texts: pa.Array) -> pa.Array:
    """The texts as lower-cased words with one space between them."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    unspaced = pc.match_substring_regex(texts, UNSPACED)
    if pc.any(unspaced).as_py():
        texts = pc.replace_with_mask(texts, unspaced, pc.replace_substring_regex(texts.filter(unspaced), f"({UNSPACED})", r" \1 "))
    return pc.replace_substring_regex(pc.ascii_trim_whitespace(texts), r"[ \t\n\v\f\r]+", " ")


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit code for each word of plain texts, and where each text's words end (with a leading 0)."""
    words = pc.split_pattern(texts, " ")
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    codes = pd.util.hash_array(distinct.astype(object), categorize=False).astype(np.uint32)
    offsets = words.offsets.to_numpy()
    codes = codes[coded.indices.to_numpy(zero_copy_only=False)]
    empty = pc.equal(pc.binary_length(words.flatten()), 0).to_numpy(zero_copy_only=False)
    ends = (offsets - offsets[0]).astype(np.int64)
    if empty.any():  # an empty text splits into one empty word
        ends = ends - np.concatenate([[0], np.cumsum(empty)])[ends]
        codes = codes[~empty]
    return codes, ends


def shingles_of(codes: np.ndarray) -> np.ndarray:
    """A hash of every run of five words."""
    found = np.zeros(max(0, len(codes) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        found = mixed(found + codes[k : k + len(found)].astype(np.uint64) + np.uint64(k + 1))
    return found


def labelled(shingles: np.ndarray, text: np.ndarray | None = None) -> np.ndarray:
    """Shingle hashes that tell the first occurrence in a text from the second and so on."""
    key = shingles if text is None else mixed(shingles ^ mixed(text.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], np.diff(key[order]) != 0]) if len(key) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    occurrence = np.empty(len(key), np.uint64)
    occurrence[order] = np.arange(len(key)) - np.repeat(starts, np.diff(np.append(starts, len(key))))
    return mixed(shingles + occurrence * np.uint64(0x9E3779B97F4A7C15))


def order_sketches(codes: np.ndarray, ends: np.ndarray, entries: int = ENTRIES) -> tuple[np.ndarray, np.ndarray]:
    """Sketches of the texts that have enough shingles, and which texts these are."""
    counts = np.maximum(np.diff(ends) - SHINGLE + 1, 0)
    texts = np.flatnonzero(counts >= 2)
    counts = counts[texts]
    if not len(texts):
        return np.zeros((0, entries), np.int64), texts
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    owner = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(counts.sum()) - np.repeat(starts, counts)
    names = labelled(shingles_of(codes)[ends[texts][owner] + within], owner)
    sketches = np.zeros((len(texts), entries), np.uint64)
    for entry in range(entries):
        drawn = mixed(names ^ mixed(np.uint64([entry + 1])))
        picks = np.full((len(texts), KEPT), len(names))
        for k in range(KEPT):
            lowest = np.minimum.reduceat(drawn, starts)
            at = np.flatnonzero(drawn == lowest[owner])
            at = at[np.unique(owner[at], return_index=True)[1]]
            picks[:, k] = np.where(counts > k, at, len(names))
            drawn[at] = np.iinfo(np.uint64).max
        ordered, padded = np.sort(picks, axis=1), np.append(names, np.uint64(0))
        for k in range(KEPT):
            sketches[:, entry] = mixed(sketches[:, entry] * np.uint64(3) + padded[ordered[:, k]])
    return sketches.view(np.int64), texts


def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES)) + 1).tolist(), len(sizes)]
        for first, last in zip(cuts, cuts[1:]):
            if first == last:
                continue
            part = batch.slice(first, last - first)
            plain = plain_texts(part.column("text"))
            codes, ends = word_codes(plain)
            found, texts = order_sketches(codes, ends)
            sketches: list = [[]] * (last - first)
            for k, sketch in zip(texts, found):
                sketches[k] = sketch
            words = [codes[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            contents = [blake2b(text, digest_size=16).digest() for text in plain.cast(pa.binary()).to_pylist()]
            yield pa.record_batch([
                part.column("doc_id"), part.column("text_hash"), part.column("row"),
                pa.array(contents, pa.binary()),
                pa.array(np.maximum(np.diff(ends) - SHINGLE + 1, 0), pa.int32()), pa.array(words, pa.binary()),
                pa.array(sketches, pa.list_(pa.int64())),
            ], schema=TEXT_ARROW)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Common shingles in order over all shingles of both word sequences; exact from ``least`` upwards.

    At that similarity at most ``band`` shingles of the two texts are unmatched, so matches further off the
    diagonal belong to no alignment that counts.
    """
    a, b = labelled(shingles_of(a)), labelled(shingles_of(b))
    if not len(a) or not len(b):
        return 0.0
    band = (len(a) + len(b)) * (1 - least) / (1 + least) + 1e-6  # a whole number must not be rounded below itself
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    steps = at_b[near][np.argsort(at_a[near])]
    common = len(steps)
    if common and (np.diff(steps) < 0).any():
        tails: list[int] = []
        for step in steps.tolist():
            place = bisect_left(tails, step)
            tails[place : place + 1] = [step]
        common = len(tails)
    return common / (len(a) + len(b) - common)


def shared_entries(sketched: DataFrame) -> DataFrame:
    """The members of all buckets, ``row, shingles, entry, value, relatives``, for ``row, shingles, sketch``.

    Pairs of neighbouring entries make finer buckets within those of the single entries, which come first.
    """
    following = F.concat(F.slice("sketch", 2, ENTRIES - 1), F.slice("sketch", 1, 1))
    pairs_of_entries = F.zip_with("sketch", following, lambda one, two: F.xxhash64(one, two))
    entries = written(
        sketched.where(F.size("sketch") > 0)
        .select("row", "shingles", F.posexplode(F.concat("sketch", pairs_of_entries)).alias("entry", "value")),
        "sketch-entries",
    )
    counts = written(entries.groupBy("entry", "value").agg(F.count("*").alias("members")).where("members > 1"), "buckets")
    in_company = value_filter(counts, "value")
    shared = written(entries.where(in_company(F.col("value"))).join(counts, ["entry", "value"]), "shared-entries")
    met = written(shared.groupBy("row").agg(F.sum("members").alias("relatives")), "relatives")
    return written(shared.join(met, "row").drop("members"), "shared-entries")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Distinct pairs ``a, b`` of a bucket member and a leader.

    Pairs whose lengths rule out the wanted similarity are left out.
    """
    leaders = [F.max(F.struct("relatives", "row", "shingles"))]
    leaders += [pick(F.struct(F.xxhash64("row", "entry"), "row", "shingles")) for pick in (F.min, F.max)]
    heads = shared.groupBy("entry", "value").agg(
        F.array(*(F.struct(x["row"].alias("row"), x["shingles"].alias("shingles")) for x in leaders)).alias("heads")
    )
    return (
        shared.join(written(heads, "sketch-leaders"), ["entry", "value"])
        .select("row", "shingles", F.explode(F.array_distinct("heads")).alias("head"))
        .where(F.col("row") != F.col("head.row"))
        .where(F.least("shingles", "head.shingles") >= SIMILARITY * F.greatest("shingles", "head.shingles"))
        .select(F.greatest("row", "head.row").alias("a"), F.least("row", "head.row").alias("b")).distinct()
    )


def words_of(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """``row, words`` of the given rows."""
    members = written(rows.select("row").distinct(), "candidates")
    is_member = value_filter(members, "row")
    return written(
        texts.select("row", "words").where(is_member(F.col("row"))).join(members, "row", "left_semi"), "candidate-words"
    )


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts (``row, words``) align at the wanted similarity."""
    words = words_of(pairs.select(F.explode(F.array("a", "b")).alias("row")), texts)
    both = (
        pairs.join(words.select(F.col("row").alias("a"), F.col("words").alias("words_a")), "a")
        .join(words.select(F.col("row").alias("b"), F.col("words").alias("words_b")), "b")
    )

    @F.pandas_udf("boolean")
    def similar(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([
            aligned_similarity(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) >= SIMILARITY
            for a, b in zip(first, second)
        ], dtype=bool)

    return both.where(similar("words_a", "words_b")).select("a", "b")


def common_shingles(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """How many labelled shingles each text of ``first`` has in common with each of ``second``, in any order."""
    sides = []
    shared = np.intersect1d(np.concatenate(first), np.concatenate(second))
    for texts in (first, second):
        names, owner = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        at = np.minimum(np.searchsorted(shared, names), max(0, len(shared) - 1))
        known = shared[at] == names if len(shared) else np.zeros(len(names), bool)
        order = np.argsort(at[known], kind="stable")
        sides.append((owner[known][order], at[known][order]))
    common = np.zeros((len(first), len(second)), np.float32)
    for start in range(0, len(shared), COLUMNS):
        held = []
        for texts, (owner, at) in zip((first, second), sides):
            a, b = np.searchsorted(at, [start, start + COLUMNS])
            held.append(np.zeros((len(texts), min(COLUMNS, len(shared) - start)), np.float32))
            held[-1][owner[a:b], at[a:b] - start] = 1
        common += held[0] @ held[1].T
    return common


def joined_classes(crowd: pd.DataFrame) -> pd.DataFrame:
    """Classes ``a, b`` with a similar pair between the ``outside`` members of a crowd and the others.

    Only pairs with enough common shingles are aligned, and only while nothing has joined their classes yet.
    """
    outside, others = crowd[crowd["outside"]], crowd[~crowd["outside"]]
    found: list[tuple[int, int]] = []
    if len(outside) and len(others):
        words = [[np.frombuffer(w, np.uint32) for w in side["words"]] for side in (outside, others)]
        names = [[labelled(shingles_of(w)) for w in side] for side in words]
        sizes = np.add.outer(*([len(n) for n in side] for side in names))
        roots = [side["root"].to_numpy() for side in (outside, others)]
        possible = common_shingles(*names) * (1 + SIMILARITY) >= SIMILARITY * sizes - 1e-3
        above: dict[int, int] = {}

        def top(root: int) -> int:
            while root in above:
                root = above[root]
            return root

        for i, j in np.argwhere(possible & np.not_equal.outer(*roots)).tolist():
            a, b = top(int(roots[0][i])), top(int(roots[1][j]))
            if a != b and aligned_similarity(words[0][i], words[1][j]) >= SIMILARITY:
                above[max(a, b)] = min(a, b)
                found.append((a, b))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def class_links(shared: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of classes that members of one bucket join, though its leaders did not.

    Buckets of one class need no comparison, nor do those of up to three members, where every pair has a leader. Both
    the members outside the largest class and all members are dealt into parts, and every two parts meet in one task.
    """
    bucket = ["entry", "value"]
    members = written(
        shared.where(F.col("entry") < ENTRIES).join(roots.withColumnRenamed("node", "row"), "row", "left")
        .select(*bucket, "row", "shingles", F.coalesce("root", "row").alias("root")),
        "bucket-classes",
    )
    classes = members.groupBy(*bucket, "root").agg(F.count("*").alias("members"), F.sum("shingles").alias("shingles"))
    crowds = (
        classes.groupBy(*bucket)
        .agg(F.sum("members").alias("members"), F.sum("shingles").alias("size"), F.max(F.struct("members", "shingles", "root")).alias("main"))
        .where("members > 3 and main.members < members")
        .select(
            *bucket, F.col("main.root").alias("main"),
            F.expr(f"1 + greatest(members div {CROWD}, size div {CROWD_SHINGLES})").alias("parts"),
            F.expr(f"1 + greatest((members - main.members) div {CROWD}, (size - main.shingles) div {CROWD_SHINGLES})").alias("outside_parts"),
        )
    )
    crowded = written(members.drop("shingles").join(written(crowds, "crowds"), bucket), "crowd-members")

    def places(outside: bool) -> Column:
        """The meetings of a member: its own part on one side with every part of the other side."""
        own, other = ("outside_parts", "parts") if outside else ("parts", "outside_parts")
        part = F.pmod(F.xxhash64("row"), F.col(own))
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(other) - 1), lambda met: F.struct(
            F.lit(outside).alias("outside"), (part if outside else met).alias("outside_part"), (met if outside else part).alias("part")
        ))

    meetings = F.when(F.col("root") == F.col("main"), places(False)).otherwise(F.concat(places(False), places(True)))
    return (
        crowded.join(words_of(crowded, texts), "row").select(*bucket, "root", "words", F.explode(meetings).alias("at"))
        .select(*bucket, "root", "words", "at.*").groupBy(*bucket, "outside_part", "part")
        .applyInPandas(joined_classes, "a long, b long")
    )


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row per document with its class: ``doc_id, text_hash, class_id, class_size, kept``.

    ``class_id`` is the smallest ``doc_id`` in the class (a missing id sorts first), and one document that has it is kept.
    Documents without near copies are classes of their own. ``text_hash`` tells apart different texts under one id.
    """
    rows = python_rows(documents).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"), "text"
    )
    texts = written(rows.mapInArrow(sketch_texts, TEXT_SCHEMA), "text-sketches")
    contents = written(
        texts.groupBy("content").agg(
            F.min("row").alias("row"), F.count("*").alias("copies"), F.min(F.struct("doc_id", "row")).alias("first")
        ),
        "text-contents",
    )
    sketched = texts.select("row", "shingles", "sketch").join(contents.select("row"), "row", "left_semi")
    shared = shared_entries(sketched)
    pairs = written(candidate_pairs(shared), "candidate-pairs")
    roots = written(component_roots(similar_pairs(pairs, texts)), "class-roots")
    joined = component_roots(class_links(shared, roots, texts)).select(F.col("node").alias("root"), F.col("root").alias("lowest"))
    placed = contents.join(roots.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    placed = placed.join(joined, "root", "left").withColumn("root", F.coalesce("lowest", "root"))
    placed = written(placed.select("content", "root", "copies", "first"), "class-members")
    classes = written(
        placed.groupBy("root").agg(F.sum("copies").alias("class_size"), F.min("first").alias("first")), "classes"
    )
    labels = written(placed.select("content", "root").join(classes, "root"), "class-labels")
    return texts.select("doc_id", "text_hash", "row", "content").join(labels.drop("root"), "content").select(
        "doc_id", "text_hash", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("first.row")).alias("kept")
    )


def one_per_class(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, all columns kept.

    A document is known by its id and text, so ids may be missing or repeated; of rows equal in both one at most stays.
    Documents in a class of their own are not shuffled.
    """
    classes = near_duplicate_classes(documents).groupBy(F.struct("doc_id", "text_hash").alias("identity"))
    thinned = written(
        classes.agg(F.max("kept").alias("kept"), F.count("*").alias("copies")).where("not kept or copies > 1")
        .select("identity", "kept", F.xxhash64("identity").alias("identity_hash")),
        "thinned-documents",
    )
    maybe_thinned = value_filter(thinned, "identity_hash")
    identity = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    rows = documents.select(F.struct("*").alias("record"), identity.alias("identity"))
    rows = rows.withColumn("maybe", maybe_thinned(F.xxhash64("identity")))
    once = Window.partitionBy("identity").orderBy("identity")
    left = (
        rows.where("maybe").withColumn("place", F.row_number().over(once)).where("place = 1")
        .join(thinned.where("not kept").select("identity"), "identity", "left_anti")
    )
    return rows.where(~F.col("maybe")).select("record.*").unionByName(left.select("record.*"))
