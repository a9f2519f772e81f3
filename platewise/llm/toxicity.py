"""Toxicity scores from a subsequence string kernel.

Two words are similar if they share letter triples in the same order, gaps allowed at a
discount, so an insult with inserted, dropped or replaced characters stays close to its usual
form. A support vector machine on Nyström features of this kernel is trained on words of
labelled sentences. As the kernel is a product of triple weights, the trained machine folds
into one weight for each letter triple, and scoring a text takes a few lookups per letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.tables import read_corpus, stored, with_results
from platewise.llm.text import chunks, mix, words

LABELLED = 6000
LANDMARKS = 256
GAP = 0.6
TRIPLES = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]

#: Letters by number; digits and signs that stand in for letters count as those, other signs are skipped.
_LETTER = np.zeros(256, np.int32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[list(b"013457@")] = [ord(x) - 96 for x in "oieasta"]
_LETTER[128:] = 27 + np.arange(128) % 5


class Letters:
    """Letters of all words of a text column; single letters in a row, as in spelled-out words, form one word."""

    def __init__(self, column: pa.Array):
        found = words(column)
        length = found.ends - found.starts
        spelled = (length[1:] == 1) & (length[:-1] == 1) & (found.owners[1:] == found.owners[:-1])
        opens = np.concatenate([[True], ~spelled]) if len(length) else np.zeros(0, bool)
        inside = np.zeros(len(found.bytes) + 1, np.int8)
        np.add.at(inside, found.starts, 1)
        np.add.at(inside, found.ends, -1)
        at = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8).astype(bool) & (_LETTER[found.bytes] > 0))
        self.letters = _LETTER[found.bytes[at]]
        word = np.cumsum(opens) - 1
        self.word = word[np.searchsorted(found.starts, at, "right") - 1]
        self.owners, self.found, self.opens = found.owners[opens], found, np.flatnonzero(opens)

    def sums(self, table: np.ndarray) -> np.ndarray:
        """For each word the sum of ``table`` over its triples, discounted by gaps and scaled by the word's own."""
        n = len(self.letters)
        total, own = np.zeros(n, np.float32), np.zeros(n, np.float32)
        for b, c in TRIPLES:
            if n > c:
                code = (self.letters[:n - c] << 10) + (self.letters[b:n - c + b] << 5) + self.letters[c:]
                weight = GAP ** (c - 2) * (self.word[:n - c] == self.word[c:])
                total[:n - c] += weight * table[code]
                own[:n - c] += weight * weight
        size = len(self.owners)
        return np.bincount(self.word, total, size) / np.sqrt(np.maximum(np.bincount(self.word, own, size), 1))


def _features(texts: list[str]) -> np.ndarray:
    """Scaled triple counts of single words, one row each; inner products are the kernel."""
    out = np.zeros((len(texts), 1 << 15), np.float32)
    for row, text in enumerate(texts):
        x = _LETTER[np.frombuffer(text.encode(), np.uint8)]
        x = x[x > 0]
        own = 0.0
        for b, c in TRIPLES:
            if len(x) > c:
                code = (x[:len(x) - c] << 10) + (x[b:len(x) - c + b] << 5) + x[c:]
                np.add.at(out[row], code, GAP ** (c - 2))
                own += len(code) * GAP ** (2 * (c - 2))
        out[row] /= np.sqrt(max(own, 1.0))
    return out


def train_kernel_machine(toxic: list[str], clean: list[str], times: np.ndarray, landmarks: int = LANDMARKS, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Weight of each letter triple, and the offset, of a machine that tells toxic words from clean ones.

    ``times`` is how many documents each toxic word stands for; its root weighs the word.
    """
    half = landmarks // 2
    names = toxic[:half] + clean[:landmarks - min(half, len(toxic))]
    base = _features(names)
    values, vectors = np.linalg.eigh(base @ base.T + 1e-3 * np.eye(len(names)))
    root = vectors / np.sqrt(values)
    sides = np.array([1.0] * len(toxic) + [-1.0] * len(clean))
    rows = np.concatenate([_features(part) @ base.T for part in np.array_split(toxic + clean, 1 + len(sides) // 1000)]) @ root
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    share = np.concatenate([0.5 * np.sqrt(times) / np.sqrt(times).sum(), np.full(len(clean), 0.5 / len(clean))])
    weight, average = np.zeros(rows.shape[1]), np.zeros(rows.shape[1])
    for step in range(1, rounds + 1):  # subgradient of the hinge loss, averaged over the second half
        wrong = sides * (rows @ weight) < 1
        slope = 1e-3 * weight - (share * sides * wrong) @ rows
        weight -= 20 / np.sqrt(step) * slope
        average += weight * (2 * step > rounds) / (rounds - rounds // 2)
    return (base.T @ (root @ average[:-1])).astype(np.float32), float(average[-1])


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each labelled document with its label, a mark of its text, and one that its near copies mostly share."""
    for batch in batches:
        for part in chunks(batch):
            found = words(part["text"])
            raw = found.bytes.tobytes()
            names, labels, texts, marks = [], [], [], []
            for row, (a, b) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist())):
                own = {raw[s:e].strip(b".,;:!?\"'()").decode("utf-8", "replace")
                       for s, e in zip(found.starts[a:b].tolist(), found.ends[a:b].tolist()) if e - s < 40}
                names += own
                labels += [part["toxic"][row].as_py()] * len(own)
                hashes = mix(found.hashes[a:b])
                texts += [int(hashes.sum() >> np.uint64(1))] * len(own)
                # two smallest hashes: texts that merely share common words seldom agree in both
                marks += [int((hashes.min() ^ mix(mix(hashes).min(keepdims=True))[0]) >> np.uint64(1)) if b > a else 0] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(labels, pa.int32()),
                                              pa.array(texts, pa.int64()), pa.array(marks, pa.int64())],
                                             ["word", "toxic", "doc", "mark"])


def _highest(table: np.ndarray, offset: float):
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"])):
            letters = Letters(part["text"])
            best = np.full(len(part), -3.0)
            np.maximum.at(best, letters.owners, letters.sums(table) + offset)
            out.append(best)
        return pa.array(np.concatenate(out) if out else np.zeros(0))
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, from the most toxic word) and ``predicted`` (1 from 0.5 on).

    ``labels`` has the id and ``toxic`` (0 or 1); rows with nulls are left out. At most
    LABELLED documents of each class, in the order of a hash of their id, train the machine.
    Of each toxic document, the word that tells most for toxic documents is taken as toxic, so
    few labels and rare insults count too. Copies of a document count once.
    Texts without words, and null, get the lowest score. Without labels of both classes the
    score is 0.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col("toxic").isin(0, 1)).select(id_column, F.col("toxic").cast("int"))
    pick = lambda label: known.where(F.col("toxic") == label).orderBy(F.xxhash64(id_column), id_column).limit(LABELLED)
    chosen = F.broadcast(pick(0).union(pick(1)).dropDuplicates([id_column]))  # at most 2 * LABELLED short rows
    sample = stored(docs.select(id_column, F.col(text_column).alias("text")).join(chosen, id_column), "toxicity-sample")
    total = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    result = lambda value: docs.select(*with_results(docs, ["score", "predicted"], docs.columns), value.alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    if len(total) < 2:
        return result(F.lit(0.0))
    found = stored(sample.mapInArrow(_labelled_words, "word string, toxic int, doc long, mark long").where(F.length("word") > 2), "labelled-words")
    support = stored(found.groupBy("word").agg(*[F.count_distinct(F.when(F.col("toxic") == x, F.col("mark"))).alias(name)
                                                 for x, name in ((1, "toxic"), (0, "clean"))]), "toxicity-words")
    # one more document, toxic as often as any, keeps rare words near even odds
    one = 1 / (total[0] + total[1])
    odds = (F.col("toxic") / total[1] + one) / (F.col("clean") / total[0] + one)
    telling = (found.where("toxic = 1").select("word", "doc").distinct().join(support.select("word", odds.alias("odds")), "word")
               .groupBy("doc").agg(F.max_by("word", F.struct("odds", "word")).alias("word")))
    chosen = telling.groupBy("word").count().orderBy(F.desc("count"), "word").collect()  # LABELLED at most
    toxic, times = [r.word for r in chosen], np.array([r["count"] for r in chosen])
    support = support.join(telling.select("word").distinct(), "word", "left_anti")
    frequent = support.where(odds < 3).orderBy(F.desc("clean"), "word").limit(2000)
    others = support.where(odds < 3).orderBy(F.xxhash64("word"), "word").limit(6000)
    clean = [r.word for r in frequent.union(others).distinct().orderBy(F.desc("clean"), "word").collect()]
    if not toxic or not clean:
        return result(F.lit(0.0))
    highest = F.arrow_udf(_highest(*train_kernel_machine(toxic, clean, times)), "double")
    seen = sample.select("toxic", highest("text").alias("x")).toPandas()
    slope, middle = _calibrated(seen["x"].to_numpy(), seen["toxic"].to_numpy())
    return result(1 / (1 + F.exp(-slope * (highest(F.col(text_column)) - middle))))


def _calibrated(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve: the middle parts both classes with the fewest errors."""
    order = np.argsort(values)
    ranked = toxic[order]
    errors = np.concatenate([[0], np.cumsum(ranked)]) + np.concatenate([np.cumsum((1 - ranked)[::-1])[::-1], [0]])
    k = int(np.median(np.flatnonzero(errors == errors.min())))
    edges = values[order]
    return 4.0, float((edges[max(k - 1, 0)] + edges[min(k, len(edges) - 1)]) / 2)


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the others are held out."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_corpus(spark, source_dir, "labels").where(~held_out)
    return score_toxicity(docs, labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")
