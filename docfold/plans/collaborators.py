"""The people with whom each person shares most films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.operators.cursor import rank_within
from docfold.operators.links import resolve_links, restrict_to
from docfold.session import staged
from docfold.sources.tables import Catalog

LISTED = 10  # collaborators named for each person
LARGE_CAST = 1000  # people of a film from which on its pairs are not written out


def best_partners(partners: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` rows of each ``key`` with the most films, then the smallest ``other_id``, numbered by ``rank``."""
    order = Window.partitionBy(key).orderBy(F.desc("films"), "other_id")
    return partners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def partners_in_large_films(people: DataFrame, most: int) -> DataFrame:
    """For each person, those who share the most large films with them, as ``(person_id, other_id, films)``.

    ``people`` holds each person with the sorted list of their large films.  Everyone with the same list has the
    same partners, so lists are compared instead of people.  Of each list only the first ``most + 1`` people can be
    among anyone's ``most`` partners: one more than that, as nobody is their own partner.
    """
    first = Window.partitionBy("large_films").orderBy("person_id")
    members = people.withColumn("place", F.row_number().over(first)).where(F.col("place") <= most + 1)
    lists = people.select("large_films").distinct().select("large_films", F.explode("large_films").alias("film"))
    shared = lists.join(lists.withColumnRenamed("large_films", "theirs"), "film").groupBy("large_films", "theirs").agg(
        F.count(F.lit(1)).alias("films"))
    members = members.select(F.col("large_films").alias("theirs"), F.col("person_id").alias("other_id"))
    nearest = best_partners(shared.join(members, "theirs"), "large_films", most + 1).select("large_films", "other_id", "films")
    return people.join(nearest, "large_films").where("person_id <> other_id").select("person_id", "other_id", "films")


def collaborators(credits: DataFrame, most: int = LISTED, large_cast: int = LARGE_CAST) -> DataFrame:
    """``(person_id, rank, other_id, films)`` for the ``most`` people who share the most films with each person.

    ``credits`` are distinct pairs ``(person_id, filmwork_id)`` of a stored table.  Pairs of people are counted from films
    with up to ``large_cast`` people, each pair once.  A larger film would give a number of pairs that grows with
    the square of its cast; such films are added to the counts through each person's list of them.
    """
    large = credits.groupBy("filmwork_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > large_cast).select("filmwork_id")
    people = staged(credits.join(large, "filmwork_id", "left_semi").groupBy("person_id").agg(
        F.sort_array(F.collect_list("filmwork_id")).alias("large_films")), "large-casts")
    small = credits.join(large, "filmwork_id", "left_anti")
    others = small.withColumnRenamed("person_id", "other_id")
    pairs = small.join(others, "filmwork_id").where("person_id < other_id").groupBy("person_id", "other_id").agg(
        F.count(F.lit(1)).alias("films"))
    theirs = people.select(F.col("person_id").alias("other_id"), F.col("large_films").alias("theirs"))
    both_large = F.size(F.coalesce(F.array_intersect("large_films", "theirs"), F.array()))
    pairs = pairs.join(people, "person_id", "left").join(theirs, "other_id", "left").select(
        "person_id", "other_id", (F.col("films") + both_large).alias("films"))
    directed = pairs.select(F.explode(F.array(
        F.struct("person_id", "other_id", "films"),
        F.struct(F.col("other_id").alias("person_id"), F.col("person_id").alias("other_id"), "films"))).alias("p")).select("p.*")
    # Someone found both ways counts with all films, which is the greater number.
    found = best_partners(directed, "person_id", most).drop("rank").unionByName(partners_in_large_films(people, most))
    found = found.groupBy("person_id", "other_id").agg(F.max("films").alias("films"))
    return best_partners(found, "person_id", most).select("person_id", "rank", "other_id", "films")


def frequent_collaborators(spark: SparkSession, root: str) -> DataFrame:
    """The ``LISTED`` people with whom each person shares most films, for person pages.

    Credits in any role count, once for each film; those of unknown people or films don't.
    """
    c = Catalog(spark, root)
    # Pairs of people far outnumber people, so they are counted by numbers in the order of the ids.
    numbers = staged(rank_within(c.person.select("id").where("id is not null").distinct(), [], ["id"], "number"), "numbers")
    credits = c.person_filmwork.select("person_id", "filmwork_id").repartition("filmwork_id").distinct()
    credits = restrict_to(credits, c.filmwork, "filmwork_id")
    credits = resolve_links(credits, numbers, "person_id").select(F.col("number").alias("person_id"), "filmwork_id")
    found = staged(collaborators(staged(credits, "credits")), "collaborators")
    found = resolve_links(found, numbers.withColumnRenamed("id", "person"), "person_id", "number")
    # One person may be among the collaborators of nearly everyone.
    others = numbers.join(c.person.select("id", "full_name"), "id")
    named = resolve_links(found, others, "other_id", "number", split_hot=1000)
    return named.select(F.col("person").alias("person_id"), "rank", F.col("id").alias("other_id"), F.col("full_name").alias("other_name"), "films")
