"""Connected groups of linked items, without listing all pairs of a group.

Candidates come in buckets.  Comparing every two members of a bucket would take
time in the square of its size, so each member is first compared with one
central member only.  Whatever that leaves in separate groups is then compared
across the groups, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tables import save_table


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every id in ``edges`` (a, b): the least id it reaches.

    Each round every id takes the least label of its neighbours, and then the
    label of that label, until a round changes nothing.
    """
    links = save_table(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = links.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component"))
    labels = save_table(labels, "labels")
    while True:
        offers = (links.join(labels.select(F.col("id").alias("b"), "component"), "b")
                  .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("offer")))
        ahead = labels.select(F.col("id").alias("component"), F.col("component").alias("jump"))
        stepped = save_table(labels.join(ahead, "component").join(offers, "id").select(
            "id", F.col("component").alias("before"),
            F.least("component", "jump", "offer").alias("component")), "labels")
        if stepped.where("component < before").isEmpty():
            return labels
        labels = stepped.select("id", "component")


def joined_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """``groups`` (id, component) after more links.  Each group stands in for its
    members, so only the groups that the new links touch are walked through."""
    for end in ("a", "b"):
        edges = edges.join(groups.withColumnRenamed("id", end), end, "left").withColumn(
            end, F.coalesce("component", end)).drop("component")
    onto = components(edges).select(F.col("id").alias("component"), F.col("component").alias("wider"))
    every = groups.union(onto.select("component", "component")).distinct()
    return every.join(onto, "component", "left").select("id", F.coalesce("wider", "component").alias("component"))


def linked_groups(items: DataFrame, alike: Callable[[Column, Column], Column],
                  confirm: Callable[[DataFrame], DataFrame],
                  refine: Callable[[DataFrame], DataFrame] | None = None,
                  still_alike: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """(id, component) of every item that a confirmed link joins to another.

    ``items`` has (id, keys, sketch): an item is in the bucket of each key.
    ``alike`` compares two sketches and must let every true link pass.
    ``confirm`` keeps the true links among distinct pairs (a, b).  ``refine``
    returns (id, fine) with closer sketches for the ids in doubt after the first
    comparison, and ``still_alike`` compares those.
    """
    members = items.select("id", "sketch", F.explode("keys").alias("key"))
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = save_table(members.join(sizes, "key"), "members")
    # The item that meets most others stands in for the copies around it.
    met = members.groupBy("id").agg(F.sum("n").alias("met"))
    central = (members.join(met, "id").groupBy("key")
               .agg(F.max_by(F.struct("id", "sketch"), F.struct("met", "id")).alias("c")))
    first = (members.join(central, "key").where(F.col("id") != F.col("c.id"))
             .where(alike(F.col("sketch"), F.col("c.sketch")))
             .select(F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b")).distinct())
    found = save_table(confirm(first), "found")
    groups = components(found)

    placed = members.join(groups, "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"))
    split = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("key"))
    doubtful = save_table(placed.join(split, "key"), "doubtful")
    left = doubtful.join(items, "id")
    if refine:
        left = left.join(refine(doubtful.select("id").distinct()), "id")
    left = save_table(left, "doubtful")
    right = left.select([F.col(c).alias(f"other_{c}") for c in left.columns])
    # Two items may share many buckets; the first one that they share compares them.
    same = ((F.col("key") == F.col("other_key")) & (F.col("component") < F.col("other_component"))
            & alike(F.col("sketch"), F.col("other_sketch"))
            & (F.element_at(F.array_intersect("keys", "other_keys"), 1) == F.col("key")))
    if still_alike:
        same &= still_alike(F.col("fine"), F.col("other_fine"))
    across = left.join(right.hint("merge"), same)
    across = across.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"))
    more = save_table(confirm(across), "found")
    return groups if more.isEmpty() else joined_groups(groups, more)
