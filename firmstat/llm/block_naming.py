"""Exact deduplication by deterministic block naming.

Every text is cut into fixed-size byte blocks.  The distinct blocks of the
whole table are sorted and numbered, so equal blocks, and only they, share an
integer name.  Then neighbouring names are paired, the distinct pairs are
numbered in the same way, and so on until each document has one name.  Two
documents with the same number of levels and the same last name hold the same
bytes; no fingerprint has to be trusted.

The text crosses the network once, to find the distinct blocks, and copies
are merged before that.  Rows find the names of their blocks by a checksum,
after a check that no two distinct blocks share one; if some do, the blocks
themselves are joined instead.

Null texts count as empty, and empty texts are copies of each other.  Of equal
texts the row with the largest id stays; of rows that share that id, or have
none, exactly one stays.  Repeated rows count as copies.  Texts of any length
are named whole.  Other columns are ignored, or passed through by
:func:`drop_copies`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmstat.llm.tables import keyed, new_name
from firmstat.session import stored

BLOCK_BYTES = 4096


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Distinct rows sorted and numbered; a number occurs once in the whole table."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def name_texts(
    docs: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES, checksum: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """One row per document: key, level, name and text_sha256.

    Texts are equal exactly when level and name are.  ``key`` must be unique.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length(content), F.lit(1)), F.lit(block_bytes))
    blocks = F.transform(starts, lambda at: F.substring(content, at, F.lit(block_bytes)))
    parts = docs.select(F.explode(blocks).alias("block"))
    distinct = parts.groupBy("block").agg(F.lit(0))
    names = stored(_numbered(distinct.select("block", checksum(F.col("block")).alias("sum")), "block").drop("block"), "names")
    if names.groupBy("sum").count().where("count > 1").isEmpty():
        on = "sum"
    else:
        names, on = stored(_numbered(distinct.select("block"), "block"), "names"), "block"
    rows = stored(
        docs.select(
            F.col(f"`{key}`").alias("key"),
            F.sha2(content, 256).alias("text_sha256"),
            F.transform(blocks, lambda block: checksum(block) if on == "sum" else block).alias("marks"),
        ),
        "marks",
    )
    level, named = 0, rows.select("key", F.posexplode("marks").alias("at", on)).join(names, on).select("key", "at", "name")
    longest = rows.agg(F.max(F.size("marks"))).first()[0] or 0
    sizes = rows.select("key", F.size("marks").alias("blocks"))
    finished = None
    while True:
        # Documents with one block left are done; the rest go up a level.
        if longest > 1:
            named = stored(named if level else named.join(sizes, "key"), "level")
            done = named.where("blocks = 1")
        else:
            done = named
        done = done.select("key", F.lit(level).alias("level"), "name")
        finished = done if finished is None else finished.unionAll(done)
        if longest <= 1:
            break
        pairs = (
            named.where("blocks > 1")
            .groupBy("key", F.expr("at div 2").alias("at"))
            .agg(
                F.expr("cast(ceil(first(blocks) / 2) as int)").alias("blocks"),
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        pairs = stored(pairs, "pairs")
        names = stored(_numbered(pairs.select("left", "right").distinct(), "left", "right"), "names")
        named = pairs.join(names, ["left", "right"]).select("key", "at", "blocks", "name")
        longest = -(-longest // 2)
        level += 1
    return finished.join(rows.select("key", "text_sha256"), "key")


def find_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, id, keep_id, group_size, kept and text_sha256."""
    key = new_name(docs, "key")
    return _copies(keyed(docs, id_column, key), key, id_column, text)


def _copies(docs: DataFrame, key: str, id_column: str, text: str) -> DataFrame:
    ids = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{id_column}`").alias("id"))
    named = stored(name_texts(docs, key, text).join(ids, "key"), "named")
    groups = named.groupBy("level", "name").agg(
        F.max(F.struct("id", "key")).alias("last"), F.count(F.lit(1)).alias("group_size")
    )
    return named.join(groups, ["level", "name"]).select(
        "key",
        "id",
        F.col("last.id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("last.key")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest id."""
    key = new_name(docs, "key")
    rows = keyed(docs, id_column, key)
    kept = _copies(rows, key, id_column, text).where("kept").select(F.col("key").alias(key))
    return rows.join(kept, key, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat another's text exactly, and which row of each group stays."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return find_copies(docs).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256"
    )
