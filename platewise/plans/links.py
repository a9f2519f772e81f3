"""Graph-shaped lookups: course prerequisites (one hop and transitive) and the directors an
actor has worked with.

Each lookup accepts a DataFrame of start keys, so many lookups are answered by one job;
the single-key forms are thin filters over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _keys(spark: SparkSession, values, name: str) -> DataFrame:
    return spark.createDataFrame([(int(v),) for v in values], f"{name} long")


def prerequisites_for(courses: DataFrame, prerequisites: DataFrame, course_nums: DataFrame) -> DataFrame:
    """Immediate prerequisites of every course in ``course_nums`` (column ``course_num``).

    Returns (course_num, num, name): one row per prerequisite course of each asked course.
    """
    edges = (prerequisites.join(course_nums.select("course_num").distinct(), "course_num", "left_semi")
             .select("course_num", F.col("pre_req_num").alias("num")).distinct())
    return edges.join(courses.select("num", "name"), "num").select("course_num", "num", "name")


def courses_requiring_any(courses: DataFrame, prerequisites: DataFrame, course_nums: DataFrame) -> DataFrame:
    """Courses that directly require each course in ``course_nums`` (column ``course_num``).

    Returns (course_num, num, name) where ``num`` lists ``course_num`` as a prerequisite.
    """
    asked = course_nums.select(F.col("course_num").alias("pre_req_num")).distinct()
    edges = (prerequisites.join(asked, "pre_req_num", "left_semi")
             .select(F.col("pre_req_num").alias("course_num"), F.col("course_num").alias("num")).distinct())
    return edges.join(courses.select("num", "name"), "num").select("course_num", "num", "name")


def prerequisites_of(courses: DataFrame, prerequisites: DataFrame, course_num: int) -> DataFrame:
    asked = _keys(courses.sparkSession, [course_num], "course_num")
    return prerequisites_for(courses, prerequisites, asked).select("num", "name")


def courses_requiring(courses: DataFrame, prerequisites: DataFrame, course_num: int) -> DataFrame:
    asked = _keys(courses.sparkSession, [course_num], "course_num")
    return courses_requiring_any(courses, prerequisites, asked).select("num", "name")


def transitive_prerequisites(courses: DataFrame, prerequisites: DataFrame, course_num: int,
                             max_rounds: int | None = None) -> DataFrame:
    """Every course reachable from ``course_num`` along prerequisite edges, with the fewest hops.

    Breadth-first search as a loop of distributed joins: the frontier (courses first reached
    in the last round) is joined to the edges, already reached courses are removed with an
    anti-join, and the rest become the next frontier. Every node enters once, so the loop
    ends on cyclic graphs; the start course appears only if a cycle leads back to it. The
    reached set is checkpointed each round to keep the plan from growing with the depth.
    The Spark driver only sees whether the frontier is empty.
    """
    spark = courses.sparkSession
    edges = prerequisites.select("course_num", "pre_req_num").where(
        F.col("course_num").isNotNull() & F.col("pre_req_num").isNotNull()).distinct()
    frontier = _keys(spark, [course_num], "num")
    reached = spark.createDataFrame([], "num long, depth int")
    depth = 0
    while max_rounds is None or depth < max_rounds:
        depth += 1
        step = (frontier.join(edges, frontier["num"] == edges["course_num"])
                .select(F.col("pre_req_num").alias("num")).distinct()
                .join(reached.select("num"), "num", "left_anti"))
        step = step.checkpoint(eager=True)
        if step.isEmpty():
            break
        reached = reached.unionByName(step.withColumn("depth", F.lit(depth))).checkpoint(eager=True)
        frontier = step
    return (reached.join(courses.select("num", "name"), "num", "left")
            .select("num", "name", F.col("depth").cast("int").alias("depth")))


def directors_of_actor(people: DataFrame, actors: DataFrame, acted_in: DataFrame,
                       movie_directors: DataFrame, first_name: str, last_name: str) -> DataFrame:
    """Directors of every movie acted in by any actor with this first and last name.

    One row per (movie, director) pair, with the director's names: two matching actors in
    one movie do not double it, and a director of two such movies appears twice.
    """
    named = people.where((F.col("first_name") == first_name) & (F.col("last_name") == last_name)).select(
        F.col("pid").alias("actor_id"))
    actor_ids = actors.select(F.col("pid").alias("actor_id")).join(named, "actor_id", "left_semi")
    movies = acted_in.join(actor_ids, "actor_id", "left_semi").select("mid").distinct()
    pairs = movie_directors.select("mid", "director_id").distinct().join(movies, "mid", "left_semi")
    names = people.select(F.col("pid").alias("director_id"), "first_name", "last_name").distinct()
    return pairs.join(names, "director_id").select("director_id", "first_name", "last_name")
