"""Encoding texts into SentencePiece ids and decoding them, by suffix-array matching.

The distinct words of a batch are joined into one text and its suffixes are sorted. Binary
search then gives the range of all places where a piece occurs. These occurrences are edges
from their first to their last character. They are ordered by position and relaxed: at each
position, the edge stays whose piece merges neither with nor across the piece before it. For
models of the merging (BPE) kind that leaves one way through every word, the one that
repeated merging finds.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.tables import read_corpus
from platewise.llm.text import LOW_BYTES, chunks

MODEL = "piece_bpe_32k.model"
MARK = "▁"
KNOWN_PAIRS = 1 << 21
KEPT_WORDS = 200_000
WORDS_AT_ONCE = 16_000


class Vocabulary(NamedTuple):
    """Pieces as UTF-8 with a plain space for the word mark; ids of the 256 byte pieces; ids and scores of those that merge."""

    pieces: list[bytes]
    bytes: list[int]
    merging: dict[str, int]
    scores: dict[str, float]


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces, of_bytes, merging, scores = [], [0] * 256, {}, {}
    for k in range(model.get_piece_size()):
        text = model.id_to_piece(k)
        if model.is_byte(k):
            of_bytes[int(text[1:-1], 16)] = k
            pieces.append(bytes([int(text[1:-1], 16)]))
        elif model.is_control(k) or model.is_unknown(k):
            pieces.append(b"")
        else:
            merging[text.replace(MARK, " ")] = k
            scores[text.replace(MARK, " ")] = -model.get_score(k)
            pieces.append(text.replace(MARK, " ").encode())
    return Vocabulary(pieces, of_bytes, merging, scores)


class Encoder:
    """Encodes batches of words; keeps what it has learned about pairs of pieces and frequent words."""

    def __init__(self, words: Vocabulary):
        self.cost = words.scores
        self.pieces, self.of_bytes = words.pieces, np.array(words.bytes, np.int32)
        found = sorted((text.encode(), k) for text, k in words.merging.items())
        self.ids = np.array([k for _, k in found], np.int64)
        self.lengths = np.array([len(text) for text, _ in found])
        padded = np.array([text.ljust(48, b"\0") for text, _ in found], "S48")
        self.keys = np.frombuffer(padded.tobytes().ljust(48 * len(found), b"\0"), ">u8").reshape(-1, 6).astype(np.uint64)
        self.unknown = len(self.pieces)
        self.stands = np.zeros(self.unknown + 1, bool)
        self.stands[[k for text, k in words.merging.items() if self._merged(text) == [text]]] = True
        self.stands[self.unknown] = True
        self.pairs = np.full(KNOWN_PAIRS, -1, np.int64)
        self.forget()

    def forget(self) -> None:
        """Start anew with no word but the zero byte, which parts the words of a batch."""
        self.words = {b"\0": 0}
        self.word_ids, self.word_sizes = self.of_bytes[:1], np.ones(1, np.int64)

    def learn(self, batch: list[bytes]) -> None:
        ids, sizes = self.encode_words(batch)
        self.words.update(zip(batch, range(len(self.words), len(self.words) + len(batch))))
        self.word_ids, self.word_sizes = np.concatenate([self.word_ids, ids]), np.concatenate([self.word_sizes, sizes])

    def _merged(self, text: str) -> list[str]:
        """``text`` after joining the neighbours that form the piece of best score, again and again."""
        parts, cost = list(text), self.cost
        while len(parts) > 1:
            costs = [cost.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(costs)
            if best == np.inf:
                break
            k = costs.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether pieces that follow each other are left as they are by merging. Known pairs are looked up."""
        code = left * (self.unknown + 1) + right
        slot = (code * 0x9E3779B1) % KNOWN_PAIRS
        held = self.pairs[slot]
        for pair in np.unique(code[(held >> 1) != code]).tolist():
            a, b = divmod(pair, self.unknown + 1)
            apart = a == self.unknown or b == self.unknown or self._merged(
                (self.pieces[a] + self.pieces[b]).decode()) == [self.pieces[a].decode(), self.pieces[b].decode()]
            self.pairs[pair * 0x9E3779B1 % KNOWN_PAIRS] = pair * 2 + apart
            held = np.where(code == pair, pair * 2 + apart, held) if len(code) < 64 else held
        if len(code) >= 64:
            held = self.pairs[slot]
            for k in np.flatnonzero((held >> 1) != code).tolist():  # two new pairs in one slot
                held[k] = code[k] * 2 + self._stay_apart(code[k:k + 1] // (self.unknown + 1), code[k:k + 1] % (self.unknown + 1))[0]
        return (held & 1).astype(bool)

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, length and id of every occurrence of a piece in ``text``."""
        size = len(text) - 48
        eight = np.ndarray((len(text) - 7,), ">u8", text, strides=(1,)).astype(np.uint64)
        first = eight[:size]
        order = np.argsort(first, kind="stable")
        order = np.argsort(first)
        ranked = first[order]
        rest = 8 - np.minimum(self.lengths, 8)
        low = np.searchsorted(ranked, self.keys[:, 0], "left")
        high = np.searchsorted(ranked, self.keys[:, 0] | LOW_BYTES[rest], "right")
        counts = high - low
        piece = np.repeat(np.arange(len(counts)), counts)
        at = order[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[piece]]
        good = np.ones(len(at), bool)
        for depth in range(1, 6):  # the bytes of long pieces beyond the eight that were searched
            long = np.flatnonzero(good & (self.lengths[piece] > 8 * depth))
            of = piece[long]
            mask = ~LOW_BYTES[8 - np.minimum(self.lengths[of] - 8 * depth, 8)]
            good[long] = (eight[at[long] + 8 * depth] & mask) == self.keys[of, depth]
        return at[good], self.lengths[piece[good]], self.ids[piece[good]]

    def encode_words(self, batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words of ``batch`` one after the other, and the number of ids of each."""
        joined = b"".join([b"\0" + word for word in batch]) + b"\0" * 49
        text = np.frombuffer(joined, np.uint8)
        sizes = np.array([len(word) for word in batch])
        starts = np.cumsum(sizes + 1) - sizes
        word = np.repeat(np.arange(len(batch)), sizes + 1)
        word = np.concatenate([word, np.full(len(text) - len(word), len(batch))])
        at, length, piece = self._edges(text)
        keep = text[at] != 0
        at, length, piece = at[keep], length[keep], piece[keep]
        # characters that are no piece stand alone and are written as bytes
        opens = np.flatnonzero(((text & 0xC0) != 0x80) & (text != 0))
        lead = text[opens]
        width = np.select([lead < 0x80, lead < 0xE0, lead < 0xF0], [1, 2, 3], 4)
        single = np.zeros(len(text), bool)
        spans = np.zeros(len(text), np.int64)
        spans[opens] = width
        single[at[length == spans[at]]] = True
        odd = ~single[opens]
        at = np.concatenate([at, opens[odd]])
        length = np.concatenate([length, width[odd]])
        piece = np.concatenate([piece, np.full(int(odd.sum()), self.unknown)])
        use = self.stands[piece]
        at, length, piece = at[use], length[use], piece[use]
        ends = at + length
        offset = ends - starts[word[at]]
        order = np.argsort(offset, kind="stable")
        at, piece, ends = at[order], piece[order], ends[order]
        cuts = np.searchsorted(offset[order], np.arange(1, sizes.max() + 2 if len(sizes) else 1))
        begins = np.zeros(len(text), bool)
        begins[starts[sizes > 0]] = True
        last = np.full(len(text) + 1, -1)  # the piece that ends before a position, and where it starts
        since = np.zeros(len(text) + 1, np.int64)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if a == b:
                continue
            here, now, to = at[a:b], piece[a:b], ends[a:b]
            first = begins[here]
            good = first.copy()
            inner = np.flatnonzero(~first & (last[here] >= 0))
            if len(inner):
                good[inner] = self._stay_apart(last[here[inner]], now[inner])
            last[to[good]], since[to[good]] = now[good], here[good]
        # walk back from the end of all words at once
        found_word, found_piece, found_at = [], [], []
        rows = np.flatnonzero(sizes > 0)
        where = (starts + sizes)[rows]
        while len(rows):
            if (last[where] < 0).any():
                raise ValueError("the model's pieces leave no way through a word")
            found_word.append(rows)
            found_piece.append(last[where])
            found_at.append(since[where])
            where = since[where]
            more = ~begins[where]
            rows, where = rows[more], where[more]
        if not found_word:
            return np.empty(0, np.int32), np.zeros(len(batch), np.int64)
        of, ids, place = (np.concatenate(x) for x in (found_word, found_piece, found_at))
        order = np.argsort(place, kind="stable")
        of, ids, place = of[order], ids[order], place[order]
        copies = np.where(ids == self.unknown, spans[place], 1)
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        of, ids, place = np.repeat(of, copies), np.repeat(ids, copies), np.repeat(place, copies)
        as_bytes = self.of_bytes[text[place + np.where(ids == self.unknown, nth, 0)]]
        ids = np.where(ids == self.unknown, as_bytes, ids).astype(np.int32)
        return ids, np.bincount(of, minlength=len(batch))


#: A run of spaces with what follows it up to the next space. No piece crosses such a border or holds a line break.
_WORD = re.compile(rb" *[^ \n\0]+| +|\n|\0")


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> Encoder:
    return Encoder(vocabulary(model_file))


def encode_texts(column: pa.Array, model_file: str) -> pa.Array:
    """Ids of every text; null stays null, and an empty text has none."""
    encoder, out = _encoder(model_file), []
    for part in chunks(pa.RecordBatch.from_arrays([column], ["text"]), max_bytes=1 << 20):
        split = [_WORD.findall(b" " + text) if text else [] for text in part["text"].cast(pa.large_binary()).to_pylist()]
        if len(encoder.words) > KEPT_WORDS:
            encoder.forget()
        flat = list(chain.from_iterable(split))
        if fresh := list(set(flat) - encoder.words.keys()):
            for start in range(0, len(fresh), WORDS_AT_ONCE):  # edges take much more room than words
                encoder.learn(fresh[start:start + WORDS_AT_ONCE])
        at = np.fromiter(map(encoder.words.__getitem__, flat), np.int64, len(flat))
        sizes = encoder.word_sizes[at]
        ends = np.cumsum(sizes)
        begins = np.cumsum(encoder.word_sizes) - encoder.word_sizes
        values = encoder.word_ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[at] - ends + sizes, sizes)]
        offsets = np.concatenate([[0], ends])[np.cumsum([0, *map(len, split)])].astype(np.int32)
        out.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=part["text"].is_null()))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))


def decode_ids(column: pa.Array, model_file: str) -> pa.Array:
    """The text of every list of ids, without the space that encoding puts in front."""
    pieces, out = vocabulary(model_file).pieces, []
    for start in range(0, len(column), 256):
        for ids in column.slice(start, 256):
            text = b"".join([pieces[k] for k in ids.values.to_numpy().tolist()]) if ids.is_valid else None
            out.append(None if text is None else text.removeprefix(b" ").decode("utf-8", "replace"))
    return pa.array(out, pa.string())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encoded(text: Column, model_file: str) -> Column:
    """The piece ids of ``text`` as an array of integers.

    The ids are those of the SentencePiece library, except that the word mark itself, where
    a text holds it, is written as bytes, so that decoding gives back every text exactly.
    """
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            for batch in batches:
                yield encode_texts(batch, model_file)
        finally:  # the worker process outlives the task and must not hold its words, nor the room that they took
            _encoder(model_file).forget()
            pa.default_memory_pool().release_unused()

    # marked so that Spark does not encode a text again for each column that is made from the ids
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def decoded(ids: Column, model_file: str) -> Column:
    """The text that ``ids`` stand for. Bytes that are no UTF-8 become the replacement character."""
    return F.arrow_udf(lambda values: decode_ids(values, model_file), "string")(ids)


def run_piece_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    model = default_model()
    docs = read_corpus(spark, source_dir, "documents")
    return (docs.select("doc_id", encoded(F.col("text"), model).alias("piece_ids"))
            .withColumn("decoded", decoded(F.col("piece_ids"), model)))
