"""Operators on documents: small made-up tables against brute force, and odd rows."""

from __future__ import annotations

import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from platewise.llm import (jaccard_join, kd_shards, line_dedup, multi_index, pieces, quality_rules,
                           source_mix, surrogates, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string, row string"


def invented(n: int = 120, seed: int = 1) -> list[tuple]:
    """Made-up texts: near copies, shared lines, a very long text, empty and null ones, clashing columns."""
    draw = random.Random(seed)
    syllables = ["ta", "re", "mi", "so", "lu", "ne", "ko", "va", "di", "pe"]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    texts = [" ".join(word() for _ in range(draw.randint(3, 90))) for _ in range(n // 2)]
    for k in range(n // 4):
        words = texts[k % 7].split(" ")
        words[draw.randrange(len(words))] = word()
        texts.append(" ".join(words) + ("\nThis line stands in many texts." if k % 2 else ""))
    texts += [texts[0]] * 4 + ["", None, "\n\n", "a", "word " * 30_000, "x" * 100_000, None]
    sources = ["b", "a", None, "c"]
    return [(k, text, [None, "en", "de"][k % 3], sources[k % 4], 1, "s", "z", "r") for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), SCHEMA).repartition(3).cache()


NAMES = ["surrogates", "quality", "mix", "pieces", "attention", "toxicity", "shards", "join", "lines"]


def test_join_equals_brute_force(docs):
    rows = {r.doc_id: (r.text or "").lower().split() for r in docs.collect()}
    sets = {k: {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for k, w in rows.items()}
    root = {k: k for k in sets}
    links = dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                links[a] += 1
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {k: new if v == old else v for k, v in root.items()}
    got = jaccard_join.jaccard_join(docs, shingle_words=3, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == {
        k: (len(sets[k]), root[k], links[k]) for k in sets}
    assert len(set(root.values())) < len(root) - 5


def test_blocks_of_a_large_family_find_the_same_links(docs, monkeypatch):
    whole = {tuple(r) for r in jaccard_join.jaccard_join(docs, 3, 80).collect()}
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 150)
    assert {tuple(r) for r in jaccard_join.jaccard_join(docs, 3, 80).collect()} == whole


def test_join_follows_links_through_larger_ids(spark):
    """Made-up texts: two edits of an original with the largest id, and a chain 11-15, 15-16, 16-12."""
    words = [f"w{k}" for k in range(60)]
    edit = lambda *places: " ".join("other" + w if k in places else w for k, w in enumerate(words))
    chain = [f"v{k}" for k in range(60)]
    slide = lambda k: " ".join(chain[k:k + 40])
    rows = [(1, edit(10, 20)), (2, edit(40, 50)), (3, edit()), (11, slide(0)), (15, slide(4)), (16, slide(8)), (12, slide(12))]
    got = jaccard_join.jaccard_join(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()
    assert {r.doc_id: (r.component_id, r.n_links) for r in got} == {
        1: (1, 1), 2: (1, 1), 3: (1, 2), 11: (11, 1), 15: (11, 2), 16: (11, 2), 12: (11, 1)}


def test_lines_stay_in_the_first_document(docs):
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    rows = sorted((r.doc_id, r.text) for r in docs.collect())
    first, shared = {}, set()
    for doc, text in rows:
        for line in set(map(key, (text or "").split("\n"))):
            if first.setdefault(line, doc) != doc and len(line) >= 10:
                shared.add(line)
    want = {doc: text and "\n".join(x for x in text.split("\n") if key(x) not in shared or first[key(x)] == doc) for doc, text in rows}
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == want
    assert any(want[doc] != text for doc, text in rows)


def test_mix_comes_near_its_targets(docs):
    rows = source_mix.mix_sources(docs.drop("size")).collect()
    assert all(r["size"] == len(WORD.findall(r.text or "")) and r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))


def test_shards_have_near_equal_bytes(spark):
    rows = [(k, "x" * (k % 50) + "é" * (k % 3), k) for k in range(4000)]
    got = kd_shards.kd_shards(spark.createDataFrame(rows, "doc_id long, text string, size long"), shards=5).collect()
    by_shard = {s: [r for r in got if r.shard == s] for s in range(5)}
    sizes = [sum(r["size"] for r in x) for x in by_shard.values()]
    assert max(sizes) < 1.05 * min(sizes)
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by_shard.values())
    assert all(r.text_crc32 == zlib.crc32(rows[r.doc_id][1].encode()) for r in got)


def test_pieces_equal_the_library_and_decode_exactly(docs, tokenizers):
    from sentencepiece import SentencePieceProcessor

    model = f"{tokenizers}/{pieces.MODEL}"
    library = SentencePieceProcessor(model_file=model)
    out = docs.select("text", pieces.encoded(F.col("text"), model).alias("ids")).withColumn("back", pieces.decoded(F.col("ids"), model))
    for r in out.collect():
        assert r.back == r.text and (r.text is None or r.ids == library.encode(r.text))


def test_surrogates_keep_identity_and_format(spark):
    """Made-up personal data."""
    rows = [(1, "Call +1 (988) 555-2485 or 988-555-2485, mail Bo.Li@mail.example.com"),
            (2, "bo.li@mail.example.com met Herr Paul Schmidt and Mr. Smith at 42.144.35.254"), (3, "nothing here")]
    a, b, c = (r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "id int, text string"), "k").collect())
    phones = re.findall(r"\d{3}\)? ?-?555-?2485|\d{3}\)?[ -]\d{3}-\d{4}", a)
    assert len({re.sub(r"\D", "", x) for x in phones}) == 1 and "2485" not in a
    assert re.search(r"\S+@\S+", a)[0].lower() == re.search(r"\S+@\S+", b)[0]
    assert not re.search("Schmidt|Smith|Paul |42.144", b) and re.search(r"Herr \w+ \w+ and Mr. \w+ at \d\d\.\d{3}\.\d\d\.\d{3}$", b)
    assert c == "nothing here"


def test_nearest_vectors(spark):
    draw = random.Random(3)
    rows = [(k, [draw.gauss(0, 1) for _ in range(8)]) for k in range(300)] + [(300 + k, [1.0] * 8) for k in range(9)]
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = multi_index.multi_index_search(vectors, vectors.where("vec_id >= 300"), share=1.0).collect()
    assert {r.query_id for r in got} == set(range(300, 309))
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 302] == [300, 301, 303, 304, 305]
    assert multi_index.multi_index_search(vectors.limit(0), vectors).count() == 0


def test_toxic_words_are_found_in_other_forms(spark):
    """Made-up sentences; the insult is invented."""
    texts = [(k, r[1] + (" grumbelwort" if k % 2 else "")) for k, r in enumerate(invented(200)[:100])]
    docs = spark.createDataFrame([*texts, (900, "you grumbbelwort"), (901, "you g r u m b e l w o r t"), (902, "you are so")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(100)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert [got[k] for k in (900, 901, 902)] == [1, 1, 0]


def test_sources_with_other_habits_keep_their_clean_documents(spark):
    """Made-up texts: much prose, and two small sources that use many symbols."""
    draw = random.Random(5)
    text = lambda symbols: " ".join(f"w{draw.randrange(10**4)}" + "|" * (draw.random() < symbols) for _ in range(80))
    rows = [(k, text(share), "en", source) for k, (source, share) in enumerate(
        [("prose", 0.0)] * 1500 + [("code", 0.3)] * 250 + [("tables", 0.3)] * 60)]
    kept = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("kept")
    assert {r.source: r["count"] for r in kept.groupBy("source").count().collect()} == {"prose": 1500, "code": 250, "tables": 60}


def test_few_toxic_labels_are_enough(spark):
    """Made-up sentences; the insults are invented and stand in two to four toxic documents each."""
    insults = ["grumbelwort"] * 4 + ["fuzzquick"] * 4 + ["jixhoff"] * 2
    plain = [r[1] for r in invented(200)[:68]]
    rows = [(k, text + (f" {insults[k]}" if k < 10 else "")) for k, text in enumerate(plain)]
    docs = spark.createDataFrame([*rows, (900, "you grumbelwort"), (901, "you fuzzquick"), (902, "you jixhoff"), (903, "you are so")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 10)) for k in range(68)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert [got[k] for k in (900, 901, 902, 903)] == [1, 1, 1, 0]


def test_surrogates_cover_later_mentions_and_other_formats(spark):
    """Made-up personal data."""
    rows = [(1, "Herr Paul Schmidt kam. Paul Schmidt sagte, Schmidt gehe."), (2, "Mr John Michael Smith and Mrs Ann B. van Doorn left"),
            (3, "+49 30 1234567 or 030 1234567"), (4, "card 3782 822463 10005, not 2024-01-02 12:30")]
    a, b, c, d = (r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "id int, text string"), "k").orderBy("id").collect())
    assert re.fullmatch(r"Herr (\S+) (\S+) kam\. \1 \2 sagte, \2 gehe\.", a) and not re.search("Paul |Schmidt", a)
    assert re.fullmatch(r"Mr \S+ \S+ \S+ and Mrs \S+ \w\. van \S+ left", b) and not re.search("John|Michael|Smith|Ann |Doorn", b)
    assert re.fullmatch(r"\+49 (\d\d) (\d{7}) or 0\1 \2", c) and "1234567" not in c
    assert re.fullmatch(r"card 3\d{3} \d{6} \d{5}, not 2024-01-02 12:30", d) and "822463" not in d


def test_quality_counts_each_text_once_in_a_reading(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "CAST(id AS string) AS text", "'en' AS lang", "'web' AS source")
    plan = quality_rules.judge_quality(docs).where("kept")._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ArrowEvalPython") == plan.count("Range (") > 0
