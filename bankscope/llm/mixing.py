"""Mixing of sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of equally many words. Slot i goes to the source in whose share of the
unit interval the fractional part of i times the golden ratio falls. Such points are spread evenly, so that
every stretch of the mix has nearly the target shares. Each source's documents are shuffled, laid end to
end, and cut into blocks of a slot's size; the n-th slot of a source takes its n-th block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankscope.llm.keys import content_key
from bankscope.llm.words import WORD
from bankscope.session import shared_dir

#: Weights of the sources in order of their names, repeated; null comes last.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the sources, and how often a source may be repeated.
SHARE, MOST_REPEATS = 1.5, 2.0
SLOT_WORDS = 4096
GOLDEN = 0.6180339887498949
#: Rows that are numbered together; longer tables are numbered in such chunks side by side.
CHUNK = 20_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target, low, high): words that each source gives, and its part of the interval.

    Each source gets its weight's part of the mix, but no more than ``MOST_REPEATS`` times its own size;
    what is over goes to the others by weight until none is above. ``sizes`` has one row for each source.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    by_room = Window.partitionBy().orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS)).cast("double")
    most = MOST_REPEATS * F.col("source_size")
    levelled = sizes.withColumn("weight", weight).withColumn("room", most / F.col("weight")).withColumns({
        "total": SHARE * F.sum("source_size").over(everything),
        "full": F.coalesce(F.sum(most).over(before), F.lit(0.0)),
        "open": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))})
    # Sources fill up in order of their room for each unit of weight; the first that does not sets the level.
    level = (F.col("total") - F.col("full")) / F.col("open")
    levelled = levelled.withColumn("level", F.min(F.when(F.col("room") >= level, F.struct(
        "room", (-F.col("open")).alias("place"), level.alias("level")))).over(everything)["level"])
    target = F.when(F.col("level").isNull(), most).otherwise(F.least(most, F.col("level") * F.col("weight")))
    shared = levelled.withColumn("target", target).withColumn("high", F.coalesce(
        F.sum("target").over(by_name) / F.nullif(F.sum("target").over(everything), F.lit(0.0)), F.lit(0.0)))
    return shared.select("source", "source_size", "target",
                         F.coalesce(F.lag("high").over(by_name), F.lit(0.0)).alias("low"), "high")


def _running(rows: DataFrame, group: str, chunk: str, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows of the group before each row, summed chunk by chunk.

    Chunks are in the order of their number, so that no group has to be sorted in one task.
    """
    earlier = Window.partitionBy("_g").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(F.col(group).alias("_g"), F.col(chunk).alias("_c")).agg(F.sum(amount).alias("_n")).select(
        "_g", "_c", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return rows.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0))).join(
        chunks, F.col(group).eqNullSafe(F.col("_g")) & (F.col(chunk) == F.col("_c"))).withColumn(
        name, F.col("_before") + F.col("_within")).drop("_g", "_c", "_before", "_within")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The documents with what the mix takes of them, and the mix itself.

    First: doc_id, size, source_size, target, taken (all in words), slots (where the mix has it). Second: slot,
    doc_id, start, end, the pieces of documents in the order of slots; a document may be cut at the ends of blocks. Every
    source gives its target to within a word, and no document more than ``MOST_REPEATS`` times its size. Null,
    empty and blank texts have no words and are never taken. Rows with a repeated id or none are documents of their
    own. The shuffle depends on ids and seed only.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.monotonically_increasing_id().alias("row")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()
    n_docs = sized.count()

    # Each source's stream: its documents in the order of a hash, cut into chunks by that hash.
    shuffled = sized.withColumn("turn", F.xxhash64("doc_id", F.lit(seed))).withColumn(
        "chunk", F.floor((F.col("turn") / 2.0**64 + 0.5) * max(1, n_docs // CHUNK)))
    stream = _running(shuffled, "source", "chunk", [F.col("turn"), F.col("doc_id"), F.col("size"), F.col("row")], F.col("size"), "at") \
        .join(targets.select(F.col("source").alias("_s"), "source_size", "target"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s") \
        .checkpoint()

    # A source that gives more than it has starts its stream again.
    laid = stream.where("size > 0").withColumn("at", F.explode(F.array("at", F.col("at") + F.col("source_size")))).withColumn(
        "end", F.least(F.col("at") + F.col("size"), F.round("target").cast("long"))).where("at < end")
    pieces = laid.withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / SLOT_WORDS), F.floor((F.col("end") - 1) / SLOT_WORDS)))) \
        .select("row", "doc_id", "source", "block", (F.greatest("at", F.col("block") * SLOT_WORDS) - F.col("at")).alias("start"),
                (F.least("end", (F.col("block") + 1) * SLOT_WORDS) - F.col("at")).alias("end"))

    total = targets.agg(F.sum("target")).first()[0] or 0.0
    n_slots = int(total // SLOT_WORDS) + 1
    point = F.col("id") * GOLDEN - F.floor(F.col("id") * GOLDEN)
    shares = F.broadcast(targets.where("target > 0").select(F.col("source").alias("slot_source"), "low", "high"))
    drawn = spark.range(n_slots).withColumn("point", point).join(shares, (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))) \
        .withColumn("chunk", F.floor(F.col("id") / CHUNK))
    slots = _running(drawn, "slot_source", "chunk", [F.col("id")], F.lit(1), "rank").select("slot_source", "rank", F.col("id").alias("slot"))
    # Where rounding leaves a source without a slot for its last block, the block follows at the end.
    mix = pieces.join(slots, F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("block") == F.col("rank")), "left").select(
        F.coalesce("slot", F.col("block") + n_slots).alias("slot"), "row", "doc_id", "start", "end")
    taken = mix.groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("taken"), F.array_sort(F.collect_list("slot")).alias("slots"))
    result = stream.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("slots", F.array().cast("array<bigint>")).alias("slots"))
    return result, mix.drop("row")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix in the order of its slots, all columns as they are, each as often as the mix takes it.

    Texts stay whole: of the few documents that the end of a source's target cuts, all is given.
    """
    # The documents' own columns stay together in one, so that none of them clashes with a name used here.
    keyed = docs.select(content_key().alias("key"), F.col("text").cast("string").alias("text"), F.col("source").cast("string").alias("source"),
                        F.struct(*docs.columns).alias("document"))
    _, mix = mix_sources(keyed, "key")
    # Each copy has one piece that begins the document. Repeated rows share their key and so their copies.
    copies = mix.where("start = 0").select(F.col("doc_id").alias("key"), "slot")
    return keyed.select("key", "document").dropDuplicates(["key"]).join(copies, "key").orderBy("slot", "key").select("document.*")
