"""Mix overlapping sources to target weights by a minimum-cost flow of their words.

Documents are aggregated by membership pattern (the set of sources that hold them). The words of
each pattern flow to the quotas of its sources; taking a pattern's words once more costs more
each time, so repetition is used only where a quota cannot be met otherwise. The flow is solved
on the table of patterns, never on documents. Seeded draws then choose the documents that supply
each pattern's flow.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import WORD_PATTERN

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3

#: Seeded cells that the documents of one pattern and size class are dealt into.
CELLS = 64


def quotas(sizes: dict[str | None, int], total: int, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> dict[str | None, float]:
    """Target words per source: shares of ``total`` by weight, at most ``most`` times its size.

    Weights go to the sources in code-point order, the null source last, and repeat. What a
    source cannot take is shared anew among the others until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target: dict[str | None, float] = {}
    free, left = set(names), float(total)
    while free:
        whole = sum(weight[s] for s in names if s in free)
        share = {s: left * weight[s] / whole for s in names if s in free}
        full = [s for s in share if share[s] > most * sizes[s]]
        if not full:
            return target | share
        for s in full:
            target[s] = float(most * sizes[s])
            left -= target[s]
            free.remove(s)
    return target


def route(patterns: dict[tuple, int], quota: dict[str | None, float], most: int = MOST_REPEATS) -> dict[tuple, dict[str | None, int]]:
    """Words that each pattern supplies to each of its sources, at the least repetition cost.

    All costs lie on the repetitions, so the flow is cheapest when each repetition is opened only
    after the ones before it carry as much as they can; within one, paths may reroute earlier flow.
    """
    left = {s: round(q) for s, q in quota.items()}
    flow: dict[tuple, dict[str | None, int]] = {p: defaultdict(int) for p in patterns}
    users: dict[str | None, set] = defaultdict(set)
    for _ in range(most):
        for pattern, supply in patterns.items():
            while supply > 0:
                came: dict = {}
                queue, end = deque([pattern]), None
                seen = {pattern}
                while queue and end is None:
                    p = queue.popleft()
                    for s in p:
                        if s in came:
                            continue
                        came[s] = p
                        if left[s] > 0:
                            end = (s,)
                            break
                        for q in users[s]:
                            if q not in seen and flow[q][s] > 0:
                                seen.add(q)
                                came[("back", q)] = s
                                queue.append(q)
                if end is None:
                    break
                path, s = [], end[0]
                while True:
                    p = came[s]
                    path.append((p, s, 1))
                    if p == pattern:
                        break
                    s = came[("back", p)]
                    path.append((p, s, -1))
                moved = min([supply, left[end[0]], *(flow[p][s] for p, s, sign in path if sign < 0)])
                for p, s, sign in path:
                    flow[p][s] += sign * moved
                    users[s].add(p)
                left[end[0]] -= moved
                supply -= moved
    return {p: {s: n for s, n in f.items() if n} for p, f in flow.items()}


def _chosen_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Which cells of one pattern are taken once more, so that their words come to the wanted rest.

    Cells go from large documents to small; what one size class misses, the next makes up for.
    """
    cells = cells.sort_values(["size_class", "cell"], ascending=[False, True])
    part = cells["rest"].iloc[0] / max(int(cells["words"].sum()), 1)
    wanted, taken, extra = 0.0, 0, []
    for words in cells["words"]:
        wanted += part * words
        more = wanted - taken >= words / 2
        taken += int(words) if more else 0
        extra.append(more)
    return cells.assign(extra=extra)[["pattern", "size_class", "cell", "extra"]]


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sources_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    most: int = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """How many words of each document the mix takes: ``doc_id``, ``sources``, ``size``, ``repeats``,
    ``taken`` (``size`` times ``repeats``), ``source_size`` and ``target`` of its first source.

    ``sources_col`` is a source name or an array of them. A null name, a null array and an empty
    array count as the null source. Null and blank texts have no words and are never taken. Equal
    rows draw alike. The table of membership patterns is held by the driver: it must stay as small
    as a list of sources and their overlaps.
    """
    given = F.col(sources_col)
    if docs.schema[sources_col].dataType.typeName() != "array":
        given = F.array(given)
    given = F.when(F.size(given) > 0, F.array_sort(F.array_distinct(given))).otherwise(F.array(F.lit(None).cast("string")))
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("doc_id"), given.alias("sources"), size.alias("size"))
    draw = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(CELLS)).cast("int")
    sized = stored(
        sized.select("*", F.to_json("sources").alias("pattern"), F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int").alias("size_class"), draw.alias("cell"))
    )
    cells = sized.groupBy("pattern", "size_class", "cell").agg(F.sum("size").alias("words"), F.first("sources").alias("sources"))
    found = cells.groupBy("pattern").agg(F.sum("words").alias("words"), F.first("sources").alias("sources")).collect()
    patterns = {tuple(r["sources"]): r["words"] for r in sorted(found, key=lambda r: r["pattern"])}
    keys = {tuple(r["sources"]): r["pattern"] for r in found}
    sizes: dict[str | None, int] = defaultdict(int)
    for pattern, words in patterns.items():
        for source in pattern:
            sizes[source] += words
    quota = quotas(sizes, sum(patterns.values()), weights, most)
    flow = route(patterns, quota, most)
    plan = []
    for pattern, words in patterns.items():
        whole, rest = divmod(sum(flow[pattern].values()), words) if words else (0, 0)
        plan.append((keys[pattern], whole, rest, sizes[pattern[0]], float(quota[pattern[0]])))
    spark = docs.sparkSession
    planned = spark.createDataFrame(plan, "pattern string, whole long, rest long, source_size long, target double")
    extra = cells.drop("sources").join(planned.select("pattern", "rest"), "pattern").groupBy("pattern")
    extra = extra.applyInPandas(_chosen_cells, "pattern string, size_class int, cell int, extra boolean").where("extra")
    repeats = F.when(F.col("size") > 0, F.col("whole") + F.when(F.col("extra"), 1).otherwise(0)).otherwise(0)
    return (
        sized.join(planned, "pattern")
        .join(extra, ["pattern", "size_class", "cell"], "left")
        .withColumn("repeats", repeats.cast("int"))
        .select("doc_id", "sources", "size", "repeats", (F.col("size") * F.col("repeats")).alias("taken"), "source_size", "target")
    )
