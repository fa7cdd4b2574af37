"""Records of the register's CSV dialect, parsed from numbered text lines.

The dialect: no header, ';' between fields, '"' quotes, '""' inside quotes
for one quote, an empty field or '""' is NULL, and a quoted field may hold
';', '\\' or a line break, so one record can span several lines.  A quote
opens a quoted section only at the start of a field; after the section
closes, the rest of the field up to ';' is taken literally.

Spark's CSV reader handles this dialect only with ``multiLine``, which makes
every file a single task.  Here the lines of a file are a DataFrame and the
in-quotes state is carried across lines with a distributed scan.  Each line,
read on its own, maps the state at its start to the state at its end, and
that map is one of four: keep, flip, or force outside / inside.  So the state
before a line is the value forced by the last forcing line before it (or
"outside" at the start of the file), flipped once per flipping line in
between.  That is a "last non-NULL" plus a running count, computed in two
levels: within fixed-size blocks of line numbers (windows over at most
``block_lines`` rows), and across blocks over the small per-block table.  No
file is ever handled by one task, and only lines of records that really span
lines are grouped.  Fields are split with one native regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines per block of the two-level scan.
BLOCK_LINES = 1 << 16

# Building blocks of the line-state patterns (Java regex, possessive so they never backtrack).
_QUOTED_BODY = r'(?:[^"]|"")*+'
_CLOSED_FIELD = rf'(?:"{_QUOTED_BODY}"[^;]*+|[^";][^;]*+|(?=;|$))'
# A line read from outside quotes ends inside an open quoted field.
OPEN_FROM_OUTSIDE = rf'^(?:{_CLOSED_FIELD};)*+"{_QUOTED_BODY}$'
# A line read from inside a quoted field still ends inside one.
OPEN_FROM_INSIDE = rf'^{_QUOTED_BODY}(?:$|"[^;]*+(?:;{_CLOSED_FIELD})*+;"{_QUOTED_BODY}$)'

# One field of a record, preceded by its separator: a quoted section plus literal rest, a quoted
# section open to the end, or plain text.  The record is read with a ';' put in front, so every
# match consumes its own separator and starts where the previous one ended.
FIELD_PATTERN = rf'\G;("{_QUOTED_BODY}"[^;]*+|"{_QUOTED_BODY}\z|[^;]*+)'
# A field starting with a quote: its quoted body, then whatever follows the closing quote (if any).
_QUOTED_VALUE = rf'(?s)^"({_QUOTED_BODY})"?(.*)$'


def unquote_field(x: Column) -> Column:
    """Field text as a value: quotes removed, '""' inside them read as '"'; an empty value is NULL.

    Most fields are one quoted section without inner quotes, which plain
    string functions handle; only the rest goes through a regular expression.
    """
    inner = F.substring(x, F.lit(2), F.length(x) - 2)
    simple = (F.length(x) >= 2) & x.endswith('"') & (F.instr(inner, '"') == 0)
    body = F.replace(F.regexp_extract(x, _QUOTED_VALUE, 1), F.lit('""'), F.lit('"'))
    general = F.concat(body, F.regexp_extract(x, _QUOTED_VALUE, 2))
    value = F.when(~x.startswith('"'), x).when(simple, inner).otherwise(general)
    return F.when(value != F.lit(""), value)


def split_fields(record: Column) -> Column:
    """Array of field values of one record's text."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote_field)


def _line_states(lines: DataFrame, block_lines: int) -> DataFrame:
    """Numbered lines with ``_inside_before`` / ``_inside_after``: whether a quoted field is open."""
    # The per-line pattern matching runs once, in the scan tasks; its two flags travel through
    # the block shuffle, which every branch below reuses.
    base = lines.select(
        "file_name",
        F.col("line_number").cast("bigint").alias("line_number"),
        "line",
        F.col("line").rlike(OPEN_FROM_OUTSIDE).alias("_from_out"),
        F.col("line").rlike(OPEN_FROM_INSIDE).alias("_from_in"),
        F.floor(F.col("line_number") / F.lit(block_lines)).alias("_block"),
    )
    # flip: outside->inside and inside->outside; forcing: the same end state from either start.
    base = base.withColumn("_flip", (F.col("_from_out") & ~F.col("_from_in")).cast("int")).withColumn(
        "_forces", F.col("_from_out") == F.col("_from_in")
    )

    in_block = Window.partitionBy("file_name", "_block").orderBy("line_number")
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    base = base.withColumn("_flips_upto", F.sum("_flip").over(upto))
    forced = F.when(F.col("_forces"), F.struct(F.col("_from_out").alias("v"), F.col("_flips_upto").alias("f")))
    base = base.withColumn("_forced_before", F.last(forced, ignorenulls=True).over(before))

    # Per block: its flips, and the value forced last with the flips after it.
    blocks = base.groupBy("file_name", "_block").agg(
        F.sum("_flip").alias("_bflips"),
        F.max_by(forced, F.when(F.col("_forces"), F.col("line_number"))).alias("_bforced"),
    )
    # Flips of all blocks up to and including this one.
    through = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_flips_through", F.sum("_bflips").over(through))
    # A block with a forcing line leaves a known state: the forced value, flipped by the flips after it.
    exit_state = F.when(
        F.col("_bforced").isNotNull(),
        F.struct(
            (F.col("_bforced.v").cast("int") + F.col("_bflips") - F.col("_bforced.f")).alias("s"),
            F.col("_flips_through").alias("t"),
        ),
    )
    blocks = blocks.withColumn("_exit", exit_state).withColumn("_anchor", F.last("_exit", ignorenulls=True).over(prior))
    flips_before_block = F.col("_flips_through") - F.col("_bflips")
    entry = F.when(F.col("_anchor").isNull(), flips_before_block % 2).otherwise(
        (F.col("_anchor.s") + flips_before_block - F.col("_anchor.t")) % 2
    )
    blocks = blocks.select("file_name", "_block", entry.alias("_entry"))
    # Joined on the window's own partitioning keys, so the lines are not shuffled again;
    # adaptive execution broadcasts the per-block table when it is small.
    base = base.join(blocks, ["file_name", "_block"], "inner")
    flips_before_line = F.col("_flips_upto") - F.col("_flip")
    inside_before = F.when(
        F.col("_forced_before").isNotNull(),
        (F.col("_forced_before.v").cast("int") + flips_before_line - F.col("_forced_before.f")) % 2,
    ).otherwise((F.col("_entry") + flips_before_line) % 2) == 1
    base = base.withColumn("_inside_before", inside_before)
    return base.withColumn(
        "_inside_after", F.when(F.col("_inside_before"), F.col("_from_in")).otherwise(F.col("_from_out"))
    )


def scan_records(lines: DataFrame, block_lines: int = BLOCK_LINES, with_text: bool = False) -> DataFrame:
    """Parse numbered lines (file_name, line_number, line) into records.

    Returns one row per record: file_name, line_number of its first line,
    field_count and fields (values in order), and ``with_text`` its lines as text.  Every line belongs to exactly
    one record; a record continues on the next line of the file while a
    quoted field is open, joined by a single line feed.
    """
    base = _line_states(lines, block_lines)
    base = base.withColumn("_starts", ~F.col("_inside_before")).withColumn("_continues", F.col("_inside_after"))

    single = base.where(F.col("_starts") & ~F.col("_continues")).select(
        "file_name", "line_number", F.col("line").alias("_text")
    )

    # Lines of records spanning several lines: find each one's first line, then group.
    in_block = Window.partitionBy("file_name", "_block").orderBy("line_number")
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    multi = base.where(~F.col("_starts") | F.col("_continues"))
    last_start = F.max(F.when(F.col("_starts"), F.col("line_number")))
    multi = multi.withColumn("_start_in_block", last_start.over(upto))
    starts = multi.groupBy("file_name", "_block").agg(last_start.alias("_bstart"))
    prior = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_start_before", F.max("_bstart").over(prior)).drop("_bstart")
    multi = multi.join(starts, ["file_name", "_block"], "inner")
    multi = multi.withColumn("_record", F.coalesce("_start_in_block", "_start_before"))
    spans = multi.groupBy("file_name", "_record").agg(
        F.array_sort(F.collect_list(F.struct("line_number", "line"))).alias("_parts")
    )
    spans = spans.select(
        "file_name",
        F.col("_record").alias("line_number"),
        F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("_text"),
    )

    tokens = F.regexp_extract_all(F.concat(F.lit(";"), F.col("_text")), F.lit(FIELD_PATTERN), 1)
    text = [F.col("_text").alias("text")] if with_text else []
    records = single.unionByName(spans).select("file_name", "line_number", tokens.alias("_tokens"), *text)
    # The count comes from the raw tokens, so a query that only validates counts never unquotes values.
    return records.select(
        "file_name",
        "line_number",
        F.size("_tokens").cast("int").alias("field_count"),
        F.transform("_tokens", unquote_field).alias("fields"),
        *[F.col("text")] * with_text,
    )


def csv_scan(lines: DataFrame) -> DataFrame:
    """Records of the register dialect from numbered lines; see :func:`scan_records`."""
    return scan_records(lines)
