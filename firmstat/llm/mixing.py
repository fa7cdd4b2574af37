"""Mixing sources to target weights by pivotal dependent rounding.

Each source is to give a target number of words, so each of its documents
should be taken ``target / source size`` times: a whole number of copies plus
a fraction.  The fractions are rounded in pairs.  Two documents trade words,
one gaining exactly what the other loses, until one fraction reaches 0 or 1;
chance decides the direction such that every document keeps its expected
number of copies.  So a source's words stay on target at each step, and only
its very last fraction, that of one document, is rounded by a plain draw.  A
source thus misses its target by less than one document, a small one unless a
single document outweighs most of its group.

A source's documents are dealt into small groups by a hash of their id.  Each
group leaves one open fraction, and those meet in further groups, level by
level, up to one per source: a reduction tree in which no task sees more than
one group, however large a source is.  Draws are seeded by source, level and
group, so a rerun takes the same copies.

Sources are ranked by code point, a null source last, and weigh as ``WEIGHTS``
says, repeating.  Null and empty texts have size 0 and are taken as often as
the whole part of their source's factor says.  Repeated rows are mixed
separately.  Other columns are ignored, or passed through by :func:`mix`.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmstat.llm.tables import keyed, new_name, running_total
from firmstat.session import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
# Documents rounded together; also the number of open fractions that meet one level up.
GROUP_ROWS = 1000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: source, source_size, rows and target, from rows of source and size."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    ranked = running_total(
        sources.withColumn("one", F.lit(1)), [F.col("source").isNull(), F.col("source")], "one", "rank"
    ).drop("one")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int"))
    ranked = stored(ranked.withColumn("weight", weight).withColumn("most", MOST_COPIES * F.col("source_size")), "sources")
    # Words per unit of weight: what capped sources can't take goes to the others until none is above its cap.
    level = 0.0
    while True:
        capped = F.col("most") <= F.col("weight") * level
        total, taken, weights = ranked.agg(
            F.sum("source_size"), F.sum(F.when(capped, F.col("most"))), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if not weights or (higher := (total - (taken or 0)) / weights) <= level:
            break
        level = higher
    target = F.least(F.col("weight") * F.lit(level), F.col("most").cast("double"))
    return ranked.select("source", "source_size", "rows", target.alias("target"))


def _round_pairs(size: list[float], share: list[float], draws: list[float], rows: range) -> int:
    """Trade words between pairs of ``rows`` until one fraction at most is open; returns its place or -1."""
    held = -1
    for i in rows:
        if not 0 < share[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = size[held], size[i]
        up = min((1 - share[held]) * a, share[i] * b)  # words that may move to the held document
        down = min(share[held] * a, (1 - share[i]) * b)
        moved = up if draws[i] * (up + down) < down else -down
        for at, words in ((held, moved), (i, -moved)):
            share[at] += words / size[at]
            if min(share[at], 1 - share[at]) < 1e-9:
                share[at] = round(share[at])
        held = next((at for at in (held, i) if 0 < share[at] < 1), -1)
    return held


def round_group(size: np.ndarray, share: np.ndarray, seed: int) -> np.ndarray:
    """Round fractions so that the sum of size times share stays; one may stay open.

    ``size`` must fall.  In a pair the smaller document becomes whole first, so
    plain pairing would leave the largest one open.  Documents are therefore
    paired within a class of like sizes, and the one that a class leaves open
    then trades with all smaller ones together, as long as they have the room.
    """
    draws, last_draws = np.random.default_rng(seed).random((2, len(size))).tolist()
    share = share.astype(float)
    classes = np.log2(np.maximum(size, 1)).astype(int)
    ends = [*(np.flatnonzero(np.diff(classes)) + 1).tolist(), len(size)] if len(size) else []
    start, carried = 0, size.astype(float).tolist()
    for end in ends:
        part = share.tolist()
        held = _round_pairs(carried, part, draws, range(start, end))
        share = np.array(part)
        room = np.minimum(share[end:], 1 - share[end:])
        words = float((room * size[end:]).sum())
        if held >= 0 and words > size[held] * max(part[held], 1 - part[held]):
            share[held] = float(last_draws[held] < part[held])
            share[end:] -= room * (size[held] * (share[held] - part[held]) / words)
            start = end
        elif held >= 0:
            # No room below: it meets the smaller ones pair by pair.
            start = held if held < end else end
    return share


def _round_level(rows: DataFrame, level: int) -> DataFrame:
    """Round each (source, group); groups are named for the level above afterwards."""

    def round_rows(group: pd.DataFrame) -> pd.DataFrame:
        # Large documents first, so that what stays open is likely a small one.
        group = group.sort_values(["size", "key"], ascending=[False, True], kind="stable")
        seed = crc32(f"{group['source'].iloc[0]}/{level}/{group['group'].iloc[0]}".encode())
        share = round_group(group["size"].to_numpy(), group["share"].to_numpy(), seed)
        if len(group) and group["last"].iloc[0]:
            open_ones = (share > 0) & (share < 1)
            share[open_ones] = np.random.default_rng(seed + 1).random(open_ones.sum()) < share[open_ones]
        return group.assign(share=share, group=group["group"] // GROUP_ROWS)

    return rows.groupBy("source", "group").applyInPandas(round_rows, rows.schema)


def count_copies(docs: DataFrame, key: str, text: str = "text", source: str = "source") -> DataFrame:
    """Per document: key, size, source_size, target and copies."""
    words = F.regexp_count(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(WORD))
    sizes = docs.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").cast("string").alias("source"), words.cast("long").alias("size")
    )
    sizes = stored(sizes, "sizes")
    targets = stored(source_targets(sizes), "targets")
    factor = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(MOST_COPIES))))
    factor = F.coalesce(factor, F.lit(0.0))
    groups = F.ceil(F.col("rows") / GROUP_ROWS)
    # Targets hold one row per source and every document has its source there.
    factors = targets.select(F.col("source").alias("of"), "source_size", "target", "rows")
    rows = sizes.join(factors, F.col("source").eqNullSafe(F.col("of"))).select(
        "key",
        "source",
        "size",
        "source_size",
        "target",
        F.floor(factor).alias("whole"),
        F.when(F.col("size") > 0, factor - F.floor(factor)).otherwise(0.0).alias("share"),
        F.pmod(F.xxhash64("key"), groups).alias("group"),
        (groups <= 1).alias("last"),
    )
    most = (targets.agg(F.max(groups)).first()[0] or 1)
    level, rounded = 0, []
    rows = stored(_round_level(rows, level), "rounded")
    while most > 1:
        is_open = (F.col("share") > 0) & (F.col("share") < 1)
        rounded.append(rows.where(~is_open))
        most = -(-most // GROUP_ROWS)
        level += 1
        rows = stored(_round_level(rows.where(is_open).withColumn("last", F.lit(most == 1)), level), "rounded")
    for part in rounded:
        rows = rows.unionAll(part)
    copies = (F.col("whole") + F.round("share")).cast("long")
    return rows.select("key", "size", "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, or absent."""
    key, copies = new_name(docs, "key"), new_name(docs, "copies")
    rows = keyed(docs, id_column, key)
    counts = count_copies(rows, key, text, source).where("copies > 0")
    counts = counts.select(F.col("key").alias(key), F.col("copies").cast("int").alias(copies))
    repeated = F.explode(F.array_repeat(F.lit(0), F.col(copies)))
    taken = rows.join(counts, key).withColumn(copies, repeated)
    return taken.select(*[F.col(f"`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    docs = keyed(spark.read.parquet(f"{source_dir}/documents.parquet"), "doc_id", "row")
    return count_copies(docs, "row").select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
