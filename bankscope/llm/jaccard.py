"""Groups of documents whose sets of word shingles overlap by a given Jaccard similarity.

A set that is similar to another one shares most of its members with it. So a set with too many members that nobody
else has is similar to none, which the sets' members with the lowest hashes already tell for nearly all texts. Only the others
are compared. Put their sets in one common order, rarest members first; two sets of at least ``t`` similarity then share
one within the first ``size - ceil(t * size) + 1`` of each. Passages that many texts hold come last in that order, so
they do not pair these texts.

Nothing is lost or capped, and no group is expanded into all of its pairs:

1. Documents with equal sets become one class.
2. Classes with too many members of their own are set aside.
3. Every rare shingle names the class that has it and the fewest members of its own, and each class is compared with
   the one that most of its shingles name. One comparison for each class already joins nearly all copies.
4. Only what is still in different groups is compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankscope.functions.components import connected_components
from bankscope.llm.filters import with_ids
from bankscope.llm.words import in_blocks, mix, shingle_sets
from bankscope.session import shared_dir

#: Shingles with a hash below this, three in ten, are looked at first. It must be well above the part that similar sets may lack.
LOW = np.uint64(3 * (1 << 64) // 10)
#: Documents without an id get one from their text, above all given ids, so that it never names a group.
NO_ID = 1 << 62


def _sets(texts: pd.Series, width: int) -> Iterator[np.ndarray]:
    for block in in_blocks(texts):
        yield from shingle_sets(block, width)


def _print(members: np.ndarray) -> int:
    """A fingerprint of a set, equal for equal sets."""
    return int(members.sum(dtype=np.uint64).view(np.int64))


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """For each document: the size and two fingerprints of its set, and how many low members it has."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(s), _print(s), _print(mix(s ^ np.uint64(0x5851F42D4C957F2D))), int(np.searchsorted(s, LOW)))
                    for s in _sets(batch["text"], width)]
            out = pd.DataFrame(rows, columns=["size", "print1", "print2", "low"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.mapInPandas(sign, "doc_id long, size long, print1 long, print2 long, low long")


def _low_members_shared(docs: DataFrame, width: int) -> DataFrame:
    """How many low members of each set (print1) other sets have too, added up over its copies."""

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in in_blocks(batch["text"]):
                sets = list(shingle_sets(block, width))
                low = [s[: np.searchsorted(s, LOW)] for s in sets]
                yield pd.DataFrame({"shingle": np.concatenate(low).view(np.int64),
                                    "print1": np.repeat(np.array([_print(s) for s in sets], np.int64), [len(s) for s in low])})

    same = Window.partitionBy("shingle")
    return docs.select("text").mapInPandas(members, "shingle long, print1 long").withColumns({
        "first": F.min("print1").over(same), "last": F.max("print1").over(same)}) \
        .where("first < last").groupBy("print1").agg(F.count("*").alias("shared"))


def _may_lack(size: str, percent: int) -> Column:
    """How many members of a set another one may lack and still be similar."""
    return F.col(size) - F.ceil(percent * F.col(size) / 100)


def _members(docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """The whole set of each class, once: print1, members."""

    def pack(found: pd.DataFrame) -> pd.DataFrame:
        sets = list(_sets(found["text"], width))
        return pd.DataFrame({"doc_id": found["doc_id"], "print1": [_print(s) for s in sets], "members": [s.view(np.int64) for s in sets]})

    found = with_ids(docs, classes.select(F.col("class_id").alias("id")), pack, "doc_id long, print1 long, members array<long>")
    return found.join(classes.select(F.col("class_id").alias("doc_id"), "print1"), ["doc_id", "print1"], "left_semi") \
        .groupBy("print1").agg(F.first("members").alias("members"))


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest members of each set that others have too: shingle, print1, size, shared, place.

    ``shared`` counts all members that others have, and ``place`` is the shingle's among them in the common order.
    Sets that lack too many of them to be similar to any other have no rows.
    """
    rows = sets.select("print1", F.size("members").alias("size"), F.explode("members").alias("shingle")) \
        .withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).where("n > 1")
    ordered = rows.groupBy("print1", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("members")) \
        .withColumn("shared", F.size("members").cast("long"))
    looked_at = (_may_lack("size", percent) + 1 - (F.col("size") - F.col("shared"))).cast("int")
    return ordered.where(looked_at > 0).select(
        "print1", "size", "shared", F.posexplode(F.slice("members", F.lit(1), looked_at)).alias("place", "member")) \
        .select("member.shingle", "print1", "size", "shared", "place")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough, by exact comparison."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    a = sets.select(F.col("print1").alias("a"), F.col("members").alias("set_a"))
    b = sets.select(F.col("print1").alias("b"), F.col("members").alias("set_b"))
    return pairs.join(b, "b").join(a, "a").mapInPandas(compare, "a long, b long").checkpoint()


def _enough(shared: Column, percent: int) -> Column:
    """Whether so many common members can make two sets similar."""
    return (100 + percent) * shared >= percent * (F.col("size_a") + F.col("size_b"))


def _hubs(rare: DataFrame, percent: int) -> DataFrame:
    """At most one pair (a, b) for each class b: the class that most of its shingles name."""
    central = F.min(F.struct((F.col("size") - F.col("shared")).alias("own"), F.col("print1").alias("a"), F.col("size").alias("size_a"),
                             F.col("shared").alias("shared_a"))).over(Window.partitionBy("shingle"))
    named = rare.select(F.col("print1").alias("b"), F.col("size").alias("size_b"), F.col("shared").alias("shared_b"), central.alias("hub")) \
        .select("b", "size_b", "shared_b", "hub.*").where((F.col("a") != F.col("b")) & _enough(F.least("shared_a", "shared_b"), percent))
    return named.groupBy("b", "a").agg(F.count("*").alias("n")).groupBy("b").agg(F.max(F.struct("n", "a"))["a"].alias("a"))


def _across(rare: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of different groups that share one of their rarest members and may be similar.

    Members of a shingle's commonest group are compared with those of others only. The first shingle that two sets share
    in the common order has all others that they share behind it, so that it counts only if enough members follow in both.
    """
    spans = rare.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("groups"))
    apart = rare.join(spans.where("groups > 1").select("shingle", "main"), "shingle").checkpoint()
    columns = ["print1", "component", "size", "shared", "place"]
    one = apart.where("component <> main").select("shingle", *(F.col(c).alias(f"{c}_a") for c in columns))
    other = apart.select("shingle", (F.col("component") == F.col("main")).alias("in_main"), *(F.col(c).alias(f"{c}_b") for c in columns))
    rest = F.least(F.col("shared_a") - F.col("place_a"), F.col("shared_b") - F.col("place_b"))
    return one.join(other, "shingle").where(
        (F.col("component_a") != F.col("component_b")) & (F.col("in_main") | (F.col("print1_a") < F.col("print1_b"))) & _enough(rest, percent)) \
        .select(F.least("print1_a", "print1_b").alias("a"), F.greatest("print1_a", "print1_b").alias("b")).distinct()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                   percent: int = 80) -> DataFrame:
    """Each document's group of near copies: doc_id, n_shingles, component_id.

    Words are compared in lower case (A-Z only) and taken by white space; a document is the set of its
    distinct runs of ``width`` words, or its whole sequence if it has fewer. Documents whose sets
    reach ``percent`` Jaccard similarity are linked, and component_id is the smallest id that links
    reach. Null, empty and blank texts have no shingles and are linked with nothing, themselves only.
    Documents without an id are linked like others; component_id is null if they are only linked with each other.
    Repeated rows come back as often as they were given; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    text = F.col(text_col).cast("string")
    own = F.xxhash64(text).bitwiseAND(F.lit(NO_ID - 1)) + F.lit(NO_ID)
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), own).alias("doc_id"), text.alias("text"))
    signed = _signatures(docs, width).checkpoint()

    # 1. One class for equal sets, named by its smallest id.
    keys = ["size", "print1", "print2"]
    classes = signed.where("size > 0").groupBy(*keys).agg(
        F.min("doc_id").alias("class_id"), F.first("low").alias("low"), F.count("*").alias("copies"))

    # 2. Set aside what has too many members of its own.
    shared = F.coalesce("shared", F.lit(0)) / F.col("copies")
    open_classes = classes.join(_low_members_shared(docs, width), "print1", "left").where(
        F.col("low") - shared <= _may_lack("size", percent)).select("print1", "class_id").checkpoint()
    sets = _members(docs, open_classes, width).checkpoint()
    rare = _rarest(sets, percent).checkpoint()

    # 3. Compare each class with the one that most of its rare shingles name.
    links = _similar(_hubs(rare, percent), sets, percent)
    groups = connected_components(links, "a", "b")

    # 4. Compare what shares a rare shingle and is still apart.
    grouped = rare.join(groups.withColumnRenamed("id", "print1"), "print1", "left").withColumn("component", F.coalesce("component", "print1"))
    links = links.union(_similar(_across(grouped, percent), sets, percent))
    for side in "ab":
        links = links.join(open_classes.select(F.col("print1").alias(side), F.col("class_id").alias(f"id_{side}")), side)
    groups = connected_components(links, "id_a", "id_b")

    named = classes.join(groups.select(F.col("id").alias("class_id"), "component"), "class_id", "left").select(
        *(F.col(k).alias(f"{k}_") for k in keys), F.coalesce("component", "class_id").alias("component"))
    same = [F.col(k) == F.col(f"{k}_") for k in keys]
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", *keys).join(named, same, "left").select(
        F.when(F.col("doc_id") < NO_ID, F.col("doc_id")).alias("doc_id"), F.col("size").alias("n_shingles"),
        F.when(component < NO_ID, component).alias("component_id"))
