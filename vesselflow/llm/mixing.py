"""Mix text sources to target weights along a training curriculum.

Each source has a weight schedule, a line from its weight at the start of training
to its weight at the end. The mean of that line sets the source's share of the
mix; its shape sets when the words are used. A document takes the stretch of its
source's demand that its words fill, and its training position is the time at
which the integrated schedule has asked for that many words. Documents sorted by
position form the training order.

The mix is a stream of words: where a source's target ends inside a document, that
copy of the document is used up to there. Sources larger than their target are used
in part, smaller ones are repeated, at most `repeats` times.

Defined results: a document without text has size 0 and takes nothing, and so does a
source without any words; a missing source is a source of its own, last in order; equal
rows are separate documents; columns of the input named like a result column are
replaced; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesselflow.operators.evaluation import with_computed

WORD = r"[^\x20\x09-\x0D]+"

# Weight at the start and at the end of training, dealt to the sources in order of
# their names, repeating. The means are 5, 2 and 1: the first kind of source fades
# out, the second is steady, the third fades in.
SCHEDULES = ((7.0, 3.0), (2.0, 2.0), (0.5, 1.5))

# Documents per slice of a source. A source is summed slice by slice, so one that
# holds a large share of all documents is spread over many tasks.
SLICE_ROWS = 10_000


def measured(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per document: the given columns as the struct `document`, with its
    source, its number of words and a fixed pseudo-random order."""
    text = F.col("text")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"), "doc_id", "source", "text")
    rows = with_computed(rows, {
        "size": F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0)),
        "order": F.xxhash64("doc_id", "text"),
    })
    return rows.select("document", "source", "size", "order")


def source_targets(
    sizes: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES, share: float = 1.5, repeats: int = 2,
) -> DataFrame:
    """source, source_size, target, first_weight, last_weight for each source.

    sizes has columns source and size. The targets add up to `share` times all words
    and follow the weights, except that no source gives more than `repeats` times its
    size; what it can't give goes to the others by weight. In order of size per
    weight, the sources that are full come first, so one ordered pass over the table
    of sources (a row for each) finds the level at which the others stand.
    """
    pick = lambda k: F.element_at(F.array(*[F.lit(float(s[k])) for s in schedules]), F.col("place") + 1)
    by_name, by_level = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("full_at", "place")
    earlier, later, everything = (
        by_level.rowsBetween(Window.unboundedPreceding, -1),
        by_level.rowsBetween(0, Window.unboundedFollowing),
        Window.partitionBy(),
    )
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", ((F.row_number().over(by_name) - 1) % len(schedules)).cast("int"))
        .withColumns({"first_weight": pick(0), "last_weight": pick(1)})
        .withColumn("weight", (F.col("first_weight") + F.col("last_weight")) / 2)
        .withColumn("most", (F.col("source_size") * repeats).cast("double"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
    )
    target = F.coalesce(F.least(F.col("most"), F.col("level") * F.col("weight")), F.col("most"))
    return sources.select("source", "source_size", target.alias("target"), "first_weight", "last_weight")


def _time_of(used: Column, first: Column, last: Column) -> Column:
    """The time in [0, 1] at which a weight that runs evenly from first to last has
    given the share `used` of its total."""
    area = used * (first + last) / 2
    return F.coalesce(F.try_divide(2 * area, first + F.sqrt(first * first + 2 * (last - first) * area)), F.lit(0.0))


def mix(
    docs: DataFrame, columns: Sequence[str], schedules: Sequence[tuple[float, float]] = SCHEDULES,
    share: float = 1.5, repeats: int = 2,
) -> DataFrame:
    """A row per document: the given columns of docs as the struct `document`, and size,
    source_size, target, taken (words that the mix uses, repeats counted) and copies:
    an array of the document's uses, each with its number of words and its training
    position."""
    rows = measured(docs, columns)
    narrow = measured(docs, []).select("source", "size", "order").checkpoint()
    slices = max(64, min(4096, narrow.count() // SLICE_ROWS))
    in_slice = F.pmod(F.shiftright("order", 7), F.lit(slices)).alias("slice")

    parts = narrow.groupBy("source", in_slice).agg(F.sum("size").alias("size")).checkpoint()
    before = F.sum("size").over(Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(F.col("source").alias("of"), F.col("slice").alias("of_slice"), F.coalesce(before, F.lit(0)).alias("start"))
    targets = source_targets(parts, schedules, share, repeats)
    starts = starts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")

    within = Window.partitionBy("source", "slice").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.select("*", in_slice).withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("of_slice")))

    start = F.col("start") + F.col("within")
    copies = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda nth: F.struct(
            F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - start - nth * F.col("source_size"))).alias("words"),
            _time_of(F.try_divide(start + nth * F.col("source_size"), "target"), F.col("first_weight"), F.col("last_weight")).alias("position"),
        )),
        lambda use: use["words"] > 0,
    )
    placed = with_computed(placed, {"copies": copies})
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, use: total + use["words"])
    return placed.select("document", "size", "source_size", "target", taken.alias("taken"), "copies")


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document, in training order; unused documents last."""
    mixed = mix(docs, ["doc_id"])
    return mixed.select(
        "document.doc_id", "size", "source_size", "target", "taken", F.get("copies", F.lit(0))["position"].alias("position"),
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def training_order(docs: DataFrame) -> DataFrame:
    """The mixed corpus: a row for each use of a document, sorted by training position,
    with the columns of docs and copy_words and position. Texts are never cut: a copy in
    which its source's target ends is there as a whole if at least half of it is within
    the target, and else left out."""
    columns = [c for c in docs.columns if c not in ("copy_words", "position")]
    uses = mix(docs, columns).select("document", "size", F.inline("copies")).where(2 * F.col("words") >= F.col("size"))
    return uses.select(
        *[F.col(f"document.`{c}`") for c in columns], F.col("size").alias("copy_words"), "position",
    ).orderBy("position", "doc_id")
