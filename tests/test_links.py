"""Prerequisite and collaboration lookups on small made-up graphs."""

from __future__ import annotations

from platewise.plans import links


def _graph(spark, edges):
    # Made-up courses 1..6 and prerequisite edges (course_num requires pre_req_num).
    courses = spark.createDataFrame([(i, f"course {i}") for i in range(1, 7)], "num long, name string")
    prereqs = spark.createDataFrame(edges, "course_num long, pre_req_num long")
    return courses, prereqs


def test_one_hop_lookups_are_inverse(spark):
    courses, prereqs = _graph(spark, [(3, 1), (3, 2), (4, 3), (5, 3), (5, 1)])
    assert sorted(r.num for r in links.prerequisites_of(courses, prereqs, 3).collect()) == [1, 2]
    assert sorted(r.num for r in links.courses_requiring(courses, prereqs, 3).collect()) == [4, 5]
    pairs = {(r.course_num, r.num) for r in links.prerequisites_for(
        courses, prereqs, courses.selectExpr("num AS course_num")).collect()}
    back = {(r.num, r.course_num) for r in links.courses_requiring_any(
        courses, prereqs, courses.selectExpr("num AS course_num")).collect()}
    assert pairs == back


def test_transitive_terminates_on_cycles_with_shortest_depth(spark):
    # 1 -> 2 -> 3 -> 1 is a cycle; 2 -> 4 -> 7 reaches a number that is no course.
    courses, prereqs = _graph(spark, [(1, 2), (2, 3), (3, 1), (2, 4), (4, 7), (1, 4)])
    got = {r.num: (r.name, r.depth) for r in links.transitive_prerequisites(courses, prereqs, 1).collect()}
    assert got == {2: ("course 2", 1), 4: ("course 4", 1), 3: ("course 3", 2), 1: ("course 1", 3),
                   7: (None, 2)}


def test_start_course_absent_without_cycle(spark):
    courses, prereqs = _graph(spark, [(5, 4), (4, 3)])
    got = {r.num: r.depth for r in links.transitive_prerequisites(courses, prereqs, 5).collect()}
    assert got == {4: 1, 3: 2}


def test_directors_once_per_movie_and_director(spark):
    # Made-up people: two actors share a name; director 9 directs both of their films.
    people = spark.createDataFrame([(1, "Ann", "Lee"), (2, "Ann", "Lee"), (9, "Dee", "Ray"), (8, "Bo", "Kim")],
                                   "pid long, first_name string, last_name string")
    actors = spark.createDataFrame([(1,), (2,)], "pid long")
    acted = spark.createDataFrame([(1, 100), (2, 100), (2, 200)], "actor_id long, mid long")
    directors = spark.createDataFrame([(100, 9), (200, 9), (200, 8), (300, 8)], "mid long, director_id long")
    got = sorted(tuple(r) for r in links.directors_of_actor(people, actors, acted, directors, "Ann", "Lee").collect())
    assert got == [(8, "Bo", "Kim"), (9, "Dee", "Ray"), (9, "Dee", "Ray")]
