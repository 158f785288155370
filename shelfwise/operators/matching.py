"""Finds members that were registered more than once, despite differences in typing."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import new_work_dir, write_and_read

#: A letter with all accents that follow it.
CHARACTER = re.compile(r".[\u0300-\u036f]*", re.DOTALL)


def _characters(text: str | None) -> list[str] | None:
    """The characters of ``text`` without regard to case, composition of accents and spacing; None if blank."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).casefold())
    return CHARACTER.findall(" ".join(folded.split())) or None


@F.pandas_udf(T.ArrayType(T.StringType()))
def plain_characters(texts: pd.Series) -> pd.Series:
    return texts.map(_characters)


def _keys(address: Column, name: Column) -> Column:
    """Digests that a name shares with each name at the address that one edit separates from it.

    ``whole`` is the name itself.  With a gap in place of one character it equals every
    name that has another character there.  With one character left out it equals a
    shorter name, so that such a key links only to a name that stands there in full.
    """
    def digest(kind: str, characters: Column) -> Column:
        return F.md5(F.concat_ws("\x00", F.lit(kind), F.array_join(address, ""), F.array_join(characters, "\x01")))

    def without(i: Column, put: Column) -> Column:
        return F.concat(F.slice(name, 1, i), put, F.slice(name, i + 2, F.size(name)))

    gap, nothing = F.array(F.lit("\x02")), F.array().cast("array<string>")
    places = F.sequence(F.lit(0), F.size(name) - 1)
    return F.concat(
        F.array(F.struct(digest("name", name).alias("key"), F.lit(True).alias("whole"))),
        F.transform(places, lambda i: F.struct(digest("gap", without(i, gap)).alias("key"), F.lit(True).alias("whole"))),
        F.array_distinct(F.transform(places, lambda i: F.struct(digest("name", without(i, nothing)).alias("key"), F.lit(False).alias("whole")))))


def smallest_reachable(members: DataFrame) -> DataFrame:
    """``node`` and ``master``, the smallest node that shared keys reach, for rows (``node``, ``key``).

    In each round a node takes the smallest master found under its keys, and then that
    master's own one, which shortens long chains quickly.  Rounds are written, which cuts
    the lineage.
    """
    spark = members.sparkSession
    found = members.select("node", F.col("node").alias("master")).distinct()
    while True:
        least = members.join(found, "node").groupBy("key").agg(F.min("master").alias("master"))
        near = members.join(least, "key").groupBy("node").agg(F.min("master").alias("near"))
        own = near.select(F.col("node").alias("near"), F.col("near").alias("next"))
        moved = near.join(own, "near").select("node", F.least("near", "next").alias("master"))
        step = write_and_read(moved.join(found.withColumnRenamed("master", "before"), "node"), new_work_dir(spark, "groups"))
        found = step.select("node", "master")
        if step.filter("master != before").isEmpty():
            return found


def repeated_members(members: DataFrame, id_column: str, first_name: str, last_name: str, address: str) -> DataFrame:
    """The members that are registered more than once: ``customer_id``, ``master_id`` and ``group_size``.

    Two members match if their addresses are equal and their names are equal or one
    inserted, removed or replaced character apart.  Case, composed or decomposed accents
    and spacing don't matter.  A NULL or blank first name, last name or address matches
    nothing.  Matches chain into groups, which bear their smallest id.

    Equal names at one address count as one.  Names meet through shared keys, about two
    for each character, so a common address forms no pairs of all its members.
    """
    read = members.select(F.col(id_column).alias("id"), plain_characters(first_name).alias("first"),
                          plain_characters(last_name).alias("last"), plain_characters(address).alias("address"))
    filled = read.filter("id IS NOT NULL AND first IS NOT NULL AND last IS NOT NULL AND address IS NOT NULL")
    named = filled.select("id", "address", F.concat("first", F.array(F.lit(" ")), "last").alias("name"))
    spark = members.sparkSession
    own = F.md5(F.concat_ws("\x00", F.array_join("address", ""), F.array_join("name", "\x01")))
    rows = write_and_read(named.withColumn("person", own), new_work_dir(spark, "names"))
    people = rows.groupBy("person").agg(F.min("id").alias("node"), F.first("address").alias("address"), F.first("name").alias("name"))
    keys = people.select("node", F.inline(_keys(F.col("address"), F.col("name"))))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bool_or("whole").alias("real")).filter("n > 1 AND real")
    linked = write_and_read(keys.join(shared, "key", "left_semi").select("node", "key"), new_work_dir(spark, "linked"))
    groups = smallest_reachable(linked)
    nodes = people.select("person", "node").join(groups, "node", "left").select("person", F.coalesce("master", "node").alias("master_id"))
    grouped = write_and_read(rows.select("id", "person").distinct().join(nodes, "person").groupBy("id").agg(F.min("master_id").alias("master_id")),
                             new_work_dir(spark, "members"))
    sizes = grouped.groupBy("master_id").agg(F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    return grouped.join(sizes, "master_id").select(F.col("id").alias("customer_id"), "master_id", "group_size")
