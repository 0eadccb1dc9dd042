"""Mixing overlapping sources to target weights as a min-cost flow.

A document may belong to several sources. Documents with the same set of sources are
interchangeable for the mix, so their words are added up by that membership pattern. Words flow
from patterns to the quotas of their sources. The first use of a pattern's words is free and each
repetition costs more than the one before, so no text is repeated while another source member is
still unused. The flow says how many words each pattern gives, and a seeded draw picks its documents.

Only totals per pattern and source reach the Spark driver: a mixture names its sources, so these
are few. Picking documents needs no join with the texts, because a pattern's choice is a threshold
on the documents' draws.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslens.llm.tables import written

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
DRAW_BITS = 63
SLICE_BITS = 12  # a pattern's documents are summed in 4096 slices of their draws


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES
) -> dict[str | None, float]:
    """Words wanted of each source: ``share`` times all words, dealt by weight.

    Weights repeat over the sources in code-point order, null last. A target stops at ``most``
    times its source's size; what is above goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, open_sources, targets = share * sum(sizes.values()), list(order), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * unit > most * sizes[s]]
        for s in full or open_sources:
            targets[s] = float(most * sizes[s]) if full else weight[s] * unit
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def route_words(
    patterns: dict[str, tuple[Sequence[str | None], int]], quotas: dict[str | None, int], most: int = MOST_COPIES
) -> dict[str, int]:
    """Words each membership pattern gives so that the quotas are met at the least repetition.

    ``patterns`` maps a key to its sources and its words. The cost of a word depends only on how often
    its pattern has been used, so the cheapest flow comes from opening one more use of all patterns at a
    time and augmenting until no path is left.
    """
    given = {p: 0 for p in patterns}
    flow: dict[tuple[str, str | None], int] = {}
    members: dict[str | None, list[str]] = {}
    for p, (sources, _) in patterns.items():
        for s in sources:
            members.setdefault(s, []).append(p)
    left = dict(quotas)
    for copies in range(1, most + 1):
        for start, (_, size) in patterns.items():
            while given[start] < copies * size:
                # Breadth-first search from this pattern to a source with room, over reroutable words.
                came: dict = {("p", start): None}
                queue, end = deque([("p", start)]), None
                while queue and end is None:
                    kind, node = queue.popleft()
                    if kind == "p":
                        steps = [("s", s) for s in patterns[node][0]]
                    elif left[node] > 0:
                        end = (kind, node)
                        continue
                    else:
                        steps = [("p", p) for p in members[node] if flow.get((p, node), 0) > 0]
                    for step in steps:
                        if step not in came:
                            came[step] = (kind, node)
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]]:
                    path.append(came[path[-1]])
                back = [(p[1], s[1]) for p, s in zip(path[1::2], path[2::2])]
                words = min([copies * size - given[start], left[end[1]], *(flow[edge] for edge in back)])
                for s, p in zip(path[::2], path[1::2]):
                    flow[p[1], s[1]] = flow.get((p[1], s[1]), 0) + words
                for edge in back:
                    flow[edge] -= words
                given[start] += words
                left[end[1]] -= words
    return given


def mixed_documents(
    documents: DataFrame, sources: Column | None = None, seed: int = 11, weights: Sequence[float] = WEIGHTS,
    share: float = SHARE, most: int = MOST_COPIES,
) -> DataFrame:
    """Every document with how often the mix takes it: ``record, size, copies, shares``.

    ``sources`` is the array of sources a document belongs to, by default its ``source`` column
    alone; a null source is a source of its own. ``record`` is the whole row, ``shares`` lists the
    document's sources with their size and target in words. ``copies`` is 0 to ``most``. The
    same documents and seed give the same mix; rows equal in ``doc_id`` and text are taken alike.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.struct("*").alias("record"),
        F.to_json(F.array_sort(F.array_distinct(F.array("source") if sources is None else sources))).alias("pattern"),
        word_count(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - DRAW_BITS).alias("draw"),
    )
    sized = written(rows.select("pattern", "size", "draw"), "mixture-sizes")
    totals = sized.groupBy("pattern").agg(F.sum("size").alias("size"))
    found = {
        r.pattern: (r.sources, r.size)
        for r in totals.withColumn("sources", F.from_json("pattern", "array<string>")).collect()
    }
    sizes: dict[str | None, int] = {}
    for names, size in found.values():
        for s in names:
            sizes[s] = sizes.get(s, 0) + size
    targets = source_targets(sizes, weights, share, most)
    given = route_words(found, {s: round(t) for s, t in targets.items()}, most)
    plan = spark.createDataFrame(
        [
            (p, given[p] // size if size else 0, given[p] % size if size else 0, [(s, sizes[s], targets[s]) for s in names])
            for p, (names, size) in found.items()
        ],
        "pattern string, whole long, rest long, shares array<struct<source: string, size: long, target: double>>",
    )
    chosen = plan.join(F.broadcast(thresholds(sized, plan)), "pattern", "left")
    extra = (F.col("draw") <= F.col("last")) | F.coalesce(F.col("draw") == F.col("closer"), F.lit(False))
    return rows.join(F.broadcast(chosen), "pattern").select(
        "record", "size", (F.col("whole") + F.coalesce(extra, F.lit(False)).cast("long")).alias("copies"), "shares"
    )


def thresholds(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Which draws give each pattern's ``rest`` of words: those up to ``last``, and ``closer``.

    Whole slices of draws are taken while they fit. The slice that crosses the rest is cut between
    two documents, and the document whose size is nearest to what is still missing closes the gap.
    """
    shift = DRAW_BITS - SLICE_BITS
    wanted = F.broadcast(plan.where("rest > 0").select("pattern", "rest"))
    slices = sized.groupBy("pattern", F.shiftright("draw", shift).alias("slice")).agg(F.sum("size").alias("words"))
    by_slice = Window.partitionBy("pattern").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crossed = (
        slices.withColumn("upto", F.sum("words").over(by_slice)).join(wanted, "pattern")
        .where("upto > rest and upto - words <= rest")
        .select("pattern", "slice", (F.col("rest") - F.col("upto") + F.col("words")).alias("room"))
    )
    by_draw = Window.partitionBy("pattern").orderBy("draw")
    cut = (
        sized.withColumn("slice", F.shiftright("draw", shift)).join(F.broadcast(crossed), ["pattern", "slice"])
        .withColumn("upto", F.sum("size").over(by_draw))
        .groupBy("pattern").agg(
            F.first("slice").alias("slice"), F.first("room").alias("room"),
            F.max(F.when(F.col("upto") <= F.col("room"), F.struct("upto", "draw"))).alias("end"),
        )
        .select(
            "pattern", F.coalesce("end.draw", F.shiftleft("slice", shift) - 1).alias("last"),
            (F.col("room") - F.coalesce("end.upto", F.lit(0))).alias("gap"),
        )
    )
    cut = written(cut, "mixture-cuts")
    nearest = (
        sized.join(F.broadcast(cut), "pattern").where("draw > last and abs(size - gap) < gap")
        .groupBy("pattern").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "draw")).alias("best"))
        .select("pattern", F.col("best.draw").alias("closer"))
    )
    return cut.join(nearest, "pattern", "left").select("pattern", "last", "closer")


def mixture(documents: DataFrame, **options: object) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, all columns kept."""
    taken = mixed_documents(documents, **options).where("copies > 0")
    return taken.select("record", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("record.*")
