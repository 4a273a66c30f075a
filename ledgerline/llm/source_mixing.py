"""Mix overlapping sources to target sizes by a min-cost flow over membership patterns."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import spare_name, written

MAX_PATTERNS = 20_000  # the flow is solved where the job starts, so their number is checked
_LEVELS = (12, 12)     # bits of the seeded order that each pass over the sizes resolves


def share_targets(sizes: dict, weights: dict, most: float = 3.0) -> dict:
    """Targets that share the total size by weight, none above ``most`` times its source's size.

    What a capped source cannot take is shared by weight among the others, until none is above.
    """
    targets, open_, left = {}, {s for s in sizes if weights[s] > 0}, float(sum(sizes.values()))
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        for s in full or open_:
            targets[s] = most * sizes[s] if full else unit * weights[s]
            left -= targets[s]
        open_ = open_ - full if full else set()
    return {s: targets.get(s, 0.0) for s in sizes}


def route_flow(patterns: dict[tuple, int], targets: dict, passes: int = 3) -> dict[tuple, int]:
    """Words to take from each membership pattern so that every source comes as near its target as it can.

    ``patterns`` maps the sources that share documents to the size of those documents.  Each further
    pass over a pattern costs more than the one before (0, 1, 2, ...).  As only those arcs cost
    anything, the cheapest flow grows by filling first passes along augmenting paths, then opening the
    next pass.
    """
    room = {s: int(round(t)) for s, t in targets.items()}
    flow = {p: dict.fromkeys(p, 0) for p in patterns}
    holders: dict = {}
    for p in patterns:
        for s in p:
            holders.setdefault(s, []).append(p)
    for level in range(1, passes + 1):
        for start in patterns:
            while (free := level * patterns[start] - sum(flow[start].values())) > 0:
                came: dict = {}
                queue, ends = deque([start]), []  # a source may be None
                seen = {start}
                while queue and not ends:
                    p = queue.popleft()
                    for s in p:
                        if s in came:
                            continue
                        came[s] = p
                        if room.get(s, 0) > 0:
                            ends.append(s)
                            break
                        for other in holders[s]:  # it may give way and serve another of its sources
                            if other not in seen and flow[other][s] > 0:
                                seen.add(other)
                                came[other] = s
                                queue.append(other)
                if not ends:
                    break
                path, s = [], ends[0]
                while True:
                    p = came[s]
                    path.append((p, s))
                    if p == start:
                        break
                    s = came[p]
                step = min([free, room[ends[0]], *(flow[p][path[i + 1][1]] for i, (p, _) in enumerate(path[:-1]))])
                for i, (p, s) in enumerate(path):
                    flow[p][s] += step
                    if i + 1 < len(path):
                        flow[p][path[i + 1][1]] -= step
                room[ends[0]] -= step
    return {p: sum(f.values()) for p, f in flow.items()}


def _order(key: Column, seed: int) -> Column:
    """Place of a document in the seeded order: 48 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key.cast("string")), 16)


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Go through a pattern's next documents in order and take each one that still fits."""
    left, taken = int(rows["left"].iloc[0]) if len(rows) else 0, []
    for row in rows.sort_values("place").itertuples():
        if row.size <= left:
            left -= row.size
            taken.append((row.pattern, row.place, row.size))
    return pd.DataFrame(taken, columns=["pattern", "place", "size"])


def _close_gaps(plain: DataFrame, gaps: list[tuple[str, int, int]]) -> DataFrame:
    """``(pattern, place)`` of the documents that close each ``(pattern, left, place to start from)``.

    The outcome is that of one walk through all documents from there on that takes each one that still
    fits.  A round sums the sizes of those that fit by hash range, walks through the ranges up to the one
    that fills the gap, and leaves the rest of the order to the next round with a smaller gap.  All that
    is taken for a pattern is smaller than the one document at its cut.
    """
    spark, shape = plain.sparkSession, "pattern string, left long, start long"
    bits = 48 - _LEVELS[0]
    extra = spark.createDataFrame([], "pattern string, place long")
    while gaps := [gap for gap in gaps if gap[1] > 0]:
        fits = (plain.join(F.broadcast(spark.createDataFrame(gaps, shape)), "pattern")
                .filter("place >= start and size <= left"))
        sums = fits.groupBy("pattern", "left", F.shiftrightunsigned("place", bits).alias("part")).agg(
            F.sum("size").alias("size"))
        until = F.sum("size").over(Window.partitionBy("pattern").orderBy("part"))
        ends = {e["pattern"]: e["end"] for e in sums.withColumn("before", until - F.col("size"))
                .filter("before <= left").groupBy("pattern")
                .agg(F.shiftleft(F.max("part") + 1, bits).alias("end")).collect()}
        gaps = [gap for gap in gaps if gap[0] in ends]
        if not gaps:
            break
        stops = F.broadcast(spark.createDataFrame(list(ends.items()), "pattern string, end long"))
        taken = written(fits.join(stops, "pattern").filter("place < end").select("pattern", "left", "place", "size")
                        .groupBy("pattern").applyInPandas(_fill, "pattern string, place long, size long"), "fill")
        sizes = dict(map(tuple, taken.groupBy("pattern").agg(F.sum("size")).collect()))
        gaps = [(p, left - sizes.get(p, 0), ends[p]) for p, left, _ in gaps]
        extra = extra.unionByName(taken.drop("size"))
    return extra


def mix(docs: DataFrame, members: Column, size: Column, aim: Callable[[dict], dict], key: str = "doc_id",
        seed: int = 17, passes: int = 3) -> DataFrame:
    """Add ``times``, how often the mix takes each document, and ``taken``, the words that makes.

    ``members`` is an array of the sources that hold a document (a null entry is a source of its own),
    ``size`` its words, and ``aim`` turns the sizes of all sources into the words wanted of each.
    Sizes are summed by membership pattern, a min-cost flow routes them to the targets, and each
    pattern's share is drawn in a seeded order of keys: whole passes first, then documents up to the
    rest.  No document is taken more than
    ``passes`` times.  The cut in the order is found from sums over hash ranges, and the last gap is
    closed with the documents after it that still fit, so no source's rows are ever sorted or gathered in one place.

    The same keys, sizes and targets give the same mix.  Rows that share a key are taken together, null
    keys included; documents without words or sources are never taken.
    """
    spark = docs.sparkSession
    pattern = F.to_json(F.struct(F.array_sort(F.array_distinct(members)).alias("m")), {"ignoreNullFields": "false"})
    plain = written(docs.select(members.alias("members"), pattern.alias("pattern"), size.cast("long").alias("size"),
                                _order(F.col(key), seed).alias("place")), "sizes")
    groups = (plain.groupBy("pattern").agg(F.first("members").alias("members"), F.sum("size").alias("size"))
              .limit(MAX_PATTERNS + 1).collect())
    if len(groups) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} membership patterns; join small sources first")
    sources = {g["pattern"]: tuple(sorted(set(g["members"] or ()), key=lambda s: (s is None, s or ""))) for g in groups}
    sizes = {sources[g["pattern"]]: g["size"] for g in groups}
    totals = {s: sum(n for p, n in sizes.items() if s in p) for s in {s for p in sizes for s in p}}
    taken = route_flow(sizes, aim(totals), passes)
    plain = written(plain.filter("size > 0").groupBy("pattern", "place").agg(F.sum("size").alias("size")), "sizes")
    state = [(p, *divmod(taken[s], sizes[s]), 0) for p, s in sources.items() if sizes[s]]
    shape = "pattern string, times long, left long, cut long"
    bits = 48
    for level in _LEVELS:
        now = F.broadcast(spark.createDataFrame(state, shape))
        bits -= level
        sums = (plain.join(now, "pattern").filter(F.shiftrightunsigned("place", bits + level)
                                                 == F.shiftrightunsigned("cut", bits + level))
                .groupBy("pattern", "times", "left", F.shiftrightunsigned("place", bits).alias("part"))
                .agg(F.sum("size").alias("size")))
        until = F.sum("size").over(Window.partitionBy("pattern").orderBy("part"))
        cut = (sums.withColumn("before", until - F.col("size")).filter(F.col("before") <= F.col("left"))
               .groupBy("pattern", "times", "left")
               .agg(F.max(F.struct("part", "before")).alias("last"))
               .select("pattern", "times", (F.col("left") - F.col("last.before")).alias("left"),
                       F.shiftleft("last.part", bits).alias("cut")).collect())
        state = [tuple(row) for row in cut]
    now = F.broadcast(spark.createDataFrame(state, shape))
    extra = _close_gaps(plain, [(p, left, cut) for p, _, left, cut in state]).select(
        F.col("pattern").alias("_p"), F.col("place").alias("_o"), F.lit(1).alias("_extra"))
    quota = now.select(F.col("pattern").alias("_q"), F.col("times").alias("_times"), F.col("cut").alias("_cut"))
    place = _order(F.col(key), seed)
    more = F.when((place < F.col("_cut")) | F.col("_extra").isNotNull(), 1).otherwise(0)
    times = F.when(size > 0, F.coalesce(F.col("_times") + more, F.lit(0))).otherwise(0)
    return (docs.drop("times", "taken").withColumns({"_pattern": pattern, "_place": place})
            .join(quota, F.col("_pattern") == F.col("_q"), "left")
            .join(F.broadcast(extra), (F.col("_pattern") == F.col("_p")) & (F.col("_place") == F.col("_o")), "left")
            .withColumns({"times": times.cast("int"), "taken": size * times})
            .drop("_pattern", "_place", "_q", "_times", "_cut", "_p", "_o", "_extra"))


def mix_by_source(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
                  weights: tuple[float, ...] = (5, 2, 1), passes: int = 3) -> DataFrame:
    """Mix documents that each name one source; adds what ``mix`` does, ``source_size``, ``target``.

    Sources in code-point order, null last, get ``weights`` in turn, and their targets share the size of
    all documents, at most ``passes`` times a source's own.  Existing columns of these names are replaced.
    """
    found = {}

    def aim(sizes: dict) -> dict:
        names = sorted(sizes, key=lambda s: (s is None, s or ""))
        targets = share_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(names)}, passes)
        found.update({s: (int(sizes[s]), float(targets[s])) for s in names})
        return targets

    name = F.col(source).cast("string")
    mixed = mix(docs.drop("source_size", "target"), F.array(name), size, aim, key, passes=passes)
    own = spare_name(mixed, "_source")
    table = F.broadcast(docs.sparkSession.createDataFrame(
        [(s, *row) for s, row in found.items()], f"{own} string, source_size long, target double"))
    return mixed.join(table, name.eqNullSafe(F.col(own)), "left").drop(own)


def repeated(mixed: DataFrame) -> DataFrame:
    """One row for every time the mix takes a document."""
    time = spare_name(mixed, "_time")
    return mixed.withColumn(time, F.explode(F.array_repeat(F.lit(1), F.col("times")))).drop(time)
