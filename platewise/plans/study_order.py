"""When each course can be taken at the earliest, and which prerequisites run in circles.

Every step is a join over the whole graph, and its result is written below the shared
checkpoint folder, so plans stay short. The Spark driver only sees whether rows are left.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from platewise.sources.workspace import new_work_dir, stored

WORK = "study-order"


def _stored_counted(df: DataFrame, which: str = "true") -> tuple[DataFrame, int]:
    """The stored table and how many of its rows fulfil ``which``, counted while they are written."""
    seen = Observation()
    written = stored(df.observe(seen, F.expr(f"count_if({which})").alias("rows")), WORK)
    return written, seen.get["rows"]


def study_order(courses: DataFrame, prerequisites: DataFrame) -> DataFrame:
    """One row per course: ``num``, ``name``, ``term`` and ``on_circle``.

    A course can be taken in the term after its last prerequisite, in term 1 if it requires
    nothing. ``term`` is null for courses on a circle and for those that need one. Repeated
    edges count once, and edges from or to a number that is no course are ignored.
    """
    nums = courses.select("num").where(F.col("num").isNotNull()).distinct()
    edges = stored(prerequisites.select("course_num", "pre_req_num").distinct()
                   .join(nums.withColumnRenamed("num", "course_num"), "course_num", "left_semi")
                   .join(nums.withColumnRenamed("num", "pre_req_num"), "pre_req_num", "left_semi"), WORK)
    terms, blocked = _terms(nums, edges)
    among_blocked = (edges.join(blocked.withColumnRenamed("num", "course_num"), "course_num", "left_semi")
                     .join(blocked.withColumnRenamed("num", "pre_req_num"), "pre_req_num", "left_semi"))
    circles = courses_on_circles(among_blocked).withColumn("on_circle", F.lit(True))
    return (courses.select("num", "name").join(terms, "num", "left").join(circles, "num", "left")
            .select("num", "name", "term", F.coalesce("on_circle", F.lit(False)).alias("on_circle")))


def _terms(nums: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The term of every course that can be taken, and the courses that never can.

    Each term frees the courses whose last open prerequisite was taken in the term before.
    """
    spark = nums.sparkSession
    folder = new_work_dir(spark, WORK)
    needs = edges.groupBy("course_num").agg(F.count(F.lit(1)).alias("open"))
    state = nums.join(needs.withColumnRenamed("course_num", "num"), "num", "left").select("num", F.coalesce("open", F.lit(0)).alias("open"))
    for term in count(1):
        path, seen = f"{folder}/term={term}", Observation()
        state.observe(seen, F.count_if(F.col("open") == 0).alias("taken")).write.parquet(path)
        state = spark.read.schema("num long, open long").parquet(path)
        taken, waiting = state.where("open = 0"), state.where("open > 0")
        if not seen.get["taken"]:
            break
        met = (edges.join(taken.select(F.col("num").alias("pre_req_num")), "pre_req_num")
               .groupBy(F.col("course_num").alias("num")).agg(F.count(F.lit(1)).alias("met")))
        state = waiting.join(met, "num", "left").select("num", (F.col("open") - F.coalesce("met", F.lit(0))).alias("open"))
    history = spark.read.schema("num long, open long, term int").parquet(folder)
    return history.where("open = 0").select("num", "term"), waiting.select("num")


def courses_on_circles(edges: DataFrame) -> DataFrame:
    """``num`` of every course that requires itself, directly or through others.

    Each course takes the largest number among itself and the courses that need it. A course
    that keeps its own number is on a circle exactly if a course with that number leads back
    to it, and so are all courses on the way. These and all that kept their number are
    settled; the rest is searched again.
    """
    spark = edges.sparkSession
    found = spark.createDataFrame([], "num long")
    while (edges := _without_ends(edges)) is not None:
        marks = _largest_above(edges)
        inner = stored(edges.join(marks.select(F.col("num").alias("course_num"), "mark"), "course_num")
                       .join(marks.select(F.col("num").alias("pre_req_num"), "mark"), ["pre_req_num", "mark"]), WORK)
        fresh = marks.where("num = mark").select("num")
        members = spark.createDataFrame([], "num long")
        while True:
            fresh, n = _stored_counted(inner.join(fresh.withColumnRenamed("num", "pre_req_num"), "pre_req_num", "left_semi")
                           .select(F.col("course_num").alias("num")).distinct().join(members, "num", "left_anti"))
            if not n:
                break
            members = stored(members.unionByName(fresh), WORK)
        found = found.unionByName(members)
        settled = members.unionByName(marks.where("num = mark").select("num")).distinct()
        edges = (edges.join(settled.withColumnRenamed("num", "course_num"), "course_num", "left_anti")
                 .join(settled.withColumnRenamed("num", "pre_req_num"), "pre_req_num", "left_anti"))
    return found


def _without_ends(edges: DataFrame) -> DataFrame | None:
    """Edges left after removing, again and again, courses that nothing needs or that need nothing.

    None if no edge is left.
    """
    edges, size = _stored_counted(edges.select("course_num", "pre_req_num"))
    before = None
    while size and size != before:
        for _ in range(2):  # two steps for each table written
            needed = edges.select(F.col("pre_req_num").alias("course_num")).distinct()
            needing = edges.select(F.col("course_num").alias("pre_req_num")).distinct()
            edges = edges.join(needed, "course_num", "left_semi").join(needing, "pre_req_num", "left_semi")
        before = size
        edges, size = _stored_counted(edges)
    return edges if size else None


def _largest_above(edges: DataFrame) -> DataFrame:
    """For every course the largest number among itself and all courses that need it, as ``mark``."""
    marks = (edges.select(F.col("course_num").alias("num")).union(edges.select("pre_req_num")).distinct()
             .select("num", F.col("num").alias("mark"), F.lit(True).alias("changed")))
    while True:
        marks, n = _stored_counted(marks, "changed")
        if not n:
            return marks.select("num", "mark")
        changed = marks.where("changed").select(F.col("num").alias("course_num"), "mark")
        offers = edges.join(changed, "course_num").groupBy(F.col("pre_req_num").alias("num")).agg(F.max("mark").alias("offer"))
        marks = marks.join(offers, "num", "left").select(
            "num", F.greatest("mark", "offer").alias("mark"), F.coalesce(F.col("offer") > F.col("mark"), F.lit(False)).alias("changed"))
