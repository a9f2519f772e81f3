"""Surrogates of people's names; all names and sentences are made up."""

from __future__ import annotations

import re

import pytest

from platewise.llm.surrogates import replace_personal_data


@pytest.fixture(scope="module")
def changed(spark):
    texts = {"couple": "Then Mr Smith and Mrs Smith came.", "word": "Mr Will Baker asked: Will you come? Then Will Baker left with Will.",
             "initial": "Mr John Smith wrote it. J. Smith signed.", "greek": "Ο κ. Γιώργος Παπαδόπουλος ήρθε.",
             "russian": "Пришли г-н Смирнов и г-жа Смирнова.", "doctor": "We saw Dr Jones today. Jones was late.",
             "untitled": "Then Mary Jones sang.", "long": "Señora Ana Lucía Vega de la Torre Molina Ortega Ruiz came.", "clean": "The Baker will mark a rose.",
             "secret": "key " + "a1b2c3d4" * 40, "many": "Mr " + "Abel " * 20_000, "null": None, "empty": ""}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    return {r.name: r for r in replace_personal_data(docs, "key").collect()}


def test_couples_share_a_family_name(changed):
    man, woman = re.fullmatch(r"Then Mr (\w+) and Mrs (\w+) came\.", changed["couple"].text).groups()
    assert man == woman != "Smith"
    man, woman = re.fullmatch(r"Пришли г-н (\w+) и г-жа (\w+)\.", changed["russian"].text).groups()
    assert man + "а" == woman != "Смирнова"


def test_ordinary_words_stay(changed):
    given, family, again, last, alone = re.fullmatch(
        r"Mr (\S+) (\S+) asked: Will you come\? Then (\S+) (\S+) left with (\S+)\.", changed["word"].text).groups()
    assert given == again == alone != "Will" and family == last != "Baker"
    assert changed["clean"].text == "The Baker will mark a rose." and changed["clean"].n_entities == 0


def test_initials_follow_the_surrogate(changed):
    given, family, initial, again = re.fullmatch(r"Mr (\S+) (\S+) wrote it\. (\w)\. (\S+) signed\.", changed["initial"].text).groups()
    assert initial == given[0] and family == again != "Smith"


def test_names_keep_their_script(changed):
    assert re.fullmatch(r"Ο κ\. [Ͱ-Ͽἀ-῿]+ [Ͱ-Ͽἀ-῿]+ ήρθε\.", changed["greek"].text) and "Παπαδόπουλος" not in changed["greek"].text


def test_names_without_a_telling_title_are_found(changed):
    first, again = re.fullmatch(r"We saw Dr (\S+) today\. (\S+) was late\.", changed["doctor"].text).groups()
    assert first == again != "Jones"
    assert not re.search("Mary|Jones", changed["untitled"].text)


def test_length_does_not_matter(changed):
    assert not re.search("Vega|Torre|Molina|Ortega|Ruiz", changed["long"].text)
    assert "a1b2c3d4" not in changed["secret"].text and len(changed["secret"].text) == 4 + 320
    assert "Abel" not in changed["many"].text
    assert changed["null"].text is None and changed["empty"].text == ""
