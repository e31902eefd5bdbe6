"""Byte-level BPE encoding and decoding of whole texts.

Texts are split into pieces by array operations on the classes of their characters
instead of a regular expression. Pieces then go through a cache of merged pairs.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.common import beside_own_row, prepare, text_slices, utf8_view

# Character classes. A letter that completes a contraction such as 's or 'll is told
# apart only after an apostrophe; a white space character by what comes after it.
LETTER, ENDING, ENDING_OF_TWO, NUMBER, OTHER, APOSTROPHE, LAST_BLANK, LAST_WHITE, WHITE = range(9)
CLASSES = 9

# What stands before a character: nothing that it could belong to, a blank that joins
# the next piece, or an unfinished piece of one kind.
FREE, BLANK, WHITES, LETTERS, NUMBERS, OTHERS, QUOTE, HALF_ENDING = range(8)
STATES = 8

# Pieces kept with their ids, per worker process.
CACHED_PIECES = 400_000
BLOCK = 64


def _step(state: int, kind: int) -> tuple[int, bool]:
    """State after a character, and whether the character starts a piece."""
    letters = kind in (LETTER, ENDING, ENDING_OF_TWO)
    if state == HALF_ENDING:
        return FREE, False
    if state == QUOTE and kind == ENDING:
        return FREE, False
    if state == QUOTE and kind == ENDING_OF_TWO:
        return HALF_ENDING, False
    if letters:
        return LETTERS, state not in (LETTERS, BLANK)
    if kind == NUMBER:
        return NUMBERS, state not in (NUMBERS, BLANK)
    if kind in (OTHER, APOSTROPHE):
        inside = state in (OTHERS, QUOTE, BLANK)
        return (OTHERS if inside or kind == OTHER else QUOTE), not inside
    if kind == WHITE:
        return WHITES, state != WHITES
    return (BLANK if kind == LAST_BLANK else FREE), True


class _Scanner:
    """Runs the splitting automaton over many characters at once.

    A character is a function from state to state. Functions compose associatively,
    so blocks of characters are composed side by side, then the blocks' totals, and
    the results applied to the state before each block. The few functions that can
    arise are numbered, and a table holds the number of each composition.
    """

    def __init__(self) -> None:
        # The first character of a text acts as if nothing stood before it.
        single = [tuple(_step(s if kind < CLASSES else FREE, kind % CLASSES)[0] for s in range(STATES))
                  for kind in range(2 * CLASSES)]
        functions = list(dict.fromkeys([tuple(range(STATES)), *single]))
        for first in functions:  # grows until closed under composition with single characters
            for then in single:
                both = tuple(then[s] for s in first)
                if both not in functions:
                    functions.append(both)
        number = {f: i for i, f in enumerate(functions)}
        self.of_class = np.array([number[f] for f in single], dtype=np.uint8)
        self.compose = np.array([[number[tuple(b[s] for s in a)] for b in functions]
                                 for a in functions], dtype=np.uint8)
        self.apply = np.array(functions, dtype=np.uint8)
        self.starts = np.array([[_step(s if kind < CLASSES else FREE, kind % CLASSES)[1]
                                 for kind in range(2 * CLASSES)] for s in range(STATES)])

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Composition of each function with all before it."""
        blocks = -(-len(functions) // BLOCK)
        table = np.zeros(blocks * BLOCK, dtype=np.uint8)
        table[:len(functions)] = functions
        table = np.ascontiguousarray(table.reshape(blocks, BLOCK).T)
        for i in range(1, BLOCK):
            table[i] = self.compose[table[i - 1], table[i]]
        if blocks > 1:
            before = self._scan(table[-1])[:-1]
            table[:, 1:] = self.compose[before, table[:, 1:]]
        return table.T.reshape(-1)[:len(functions)]

    def piece_starts(self, kinds: np.ndarray) -> np.ndarray:
        if not len(kinds):
            return np.zeros(0, dtype=bool)
        states = np.zeros(len(kinds), dtype=np.uint8)
        states[1:] = self.apply[self._scan(self.of_class[kinds])[:-1], FREE]
        return self.starts[states, kinds]


@lru_cache(maxsize=1)
def _scanner() -> _Scanner:
    return _Scanner()


@lru_cache(maxsize=1)
def _kinds_of_characters() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for code in range(0x110000):
        group = unicodedata.category(chr(code))[0]
        if group in "LN":
            kinds[code] = LETTER if group == "L" else NUMBER
    kinds[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
           0x205F, 0x3000]] = WHITE
    return kinds


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 text and the position of each one's first byte."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    codes = data[at].astype(np.uint32)
    long = np.flatnonzero(codes >= 0xC0)
    lead, first = codes[long], at[long]
    tail = [data[np.minimum(first + i, len(data) - 1)].astype(np.uint32) & 0x3F for i in (1, 2, 3)]
    codes[long] = np.select(
        [lead < 0xE0, lead < 0xF0],
        [(lead & 0x1F) << 6 | tail[0], (lead & 0x0F) << 12 | tail[0] << 6 | tail[1]],
        (lead & 0x07) << 18 | tail[0] << 12 | tail[1] << 6 | tail[2])
    return codes, at


def split(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions where pieces start, for concatenated UTF-8 texts that start at ``rows``.

    Pieces are contractions, runs of letters, of numbers or of other characters, each
    with one blank before it, and what white space is left, as in
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    codes, at = _characters(data)
    if not len(codes):
        return at
    kinds = _kinds_of_characters()[codes]
    first = np.searchsorted(at, rows[:-1][rows[:-1] < rows[1:]])
    white = kinds == WHITE
    follows = np.ones(len(codes), dtype=bool)  # white space or the end of the text
    follows[:-1] = white[1:]
    follows[first[1:] - 1] = True
    last = white & ~follows
    kinds[last] = np.where(codes[last] == 0x20, LAST_BLANK, LAST_WHITE)
    quotes = np.flatnonzero(codes == 0x27)
    kinds[quotes] = APOSTROPHE
    following = np.append(codes, [0, 0])
    one, two = following[quotes + 1], following[quotes + 2]
    kinds[quotes[np.isin(one, [*map(ord, "stmd")])] + 1] = ENDING
    pair = (np.isin(one, [*map(ord, "rv")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    pair &= ~np.isin(quotes + 2, first)
    kinds[quotes[pair] + 1] = ENDING_OF_TWO
    kinds[first] += CLASSES
    return at[_scanner().piece_starts(kinds)]


class Vocabulary(dict):
    """A cache from pieces to their ids, packed as little-endian unsigned 32-bit
    integers. ``ranks`` gives the id of each token's bytes; lower ids merge first."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        size = max(ranks.values()) + 1
        self.lengths = np.zeros(size, dtype=np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))
        self.places = np.zeros(size, dtype=np.int64)
        self.places[list(ranks.values())] = np.cumsum([0, *map(len, ranks)])[:-1]
        self.tokens = np.frombuffer(b"".join(ranks), dtype=np.uint8)

    def __missing__(self, piece: bytes) -> bytes:
        found = self.packed.get(piece) or b"".join(map(self.packed.__getitem__, self.merge(piece)))
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = found
        return found

    def merge(self, piece: bytes) -> list[bytes]:
        """Tokens of a piece: the neighbours with the lowest rank merge, again and again."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        if len(parts) > 100:
            return self._merge_long(parts)
        rank, none = self.ranks.get, len(self.lengths)
        pairs = [rank(piece[i:i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
        return parts

    def _merge_long(self, parts: list[bytes]) -> list[bytes]:
        """The same with a heap, for pieces of any length."""
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                both = parts[i] + parts[after[i]]
                if (rank := self.ranks.get(both)) is not None:
                    heapq.heappush(heap, (rank, i, both))

        for i in range(len(parts) - 1):
            offer(i)
        while heap:
            _, i, both = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j < 0 or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j] = both, b""
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(i)
            offer(before[i])
        return [part for part in parts if part]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Packed ids of each text; those of a null text are empty."""
        data, rows = utf8_view(texts)
        starts = split(data, rows)
        own = np.searchsorted(starts, rows).tolist()
        raw, cuts = data.tobytes(), [*starts.tolist(), len(data)]
        found = list(map(self.__getitem__, [raw[a:b] for a, b in zip(cuts, cuts[1:])]))
        return [b"".join(found[a:b]) for a, b in zip(own, own[1:])]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Place of each token in the text's bytes, and the text's length at the end."""
        return np.append(0, np.cumsum(self.lengths[ids]))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """Bytes of a text from its ids and their offsets."""
        shift = np.repeat(self.places[ids] - offsets[:-1], np.diff(offsets))
        return self.tokens[shift + np.arange(len(shift))].tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_vocabularies: dict[str, Vocabulary] = {}


def shared_vocabulary(spark: SparkSession, ranks: dict[bytes, int]):
    """A function that gives each worker process its one copy of the vocabulary."""
    sent = spark.sparkContext.broadcast(ranks)
    name = hashlib.sha1(repr(ranks).encode()).hexdigest()

    def own() -> Vocabulary:
        if name not in _vocabularies:
            _vocabularies.clear()
            _vocabularies[name] = Vocabulary(sent.value)
        return _vocabularies[name]

    return own


def encode(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_offsets`` of the whole text.

    Both are binary, little-endian unsigned 32-bit integers; offsets have one entry
    more, the text's length in bytes. Null and empty texts have no ids. Existing
    columns with these names are replaced.
    """
    prepare(docs.sparkSession)
    vocabulary = shared_vocabulary(docs.sparkSession, ranks)

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = vocabulary()
        for batch in parts:
            ids = [i for part in text_slices([pa.record_batch({"text": batch})])
                   for i in own.encode(part.column("text"))]
            offsets = [own.offsets(np.frombuffer(i, "<u4")).astype("<u4").tobytes() for i in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(offsets, pa.binary())],
                                             ["token_ids", "token_offsets"])

    encoded = F.arrow_udf(run, "struct<token_ids:binary, token_offsets:binary>")("text").alias("encoded")
    return beside_own_row(docs, {"text": text_column}, ("token_ids", "token_offsets"),
                          lambda rows: rows.select("own_row", encoded).select("own_row", "encoded.*"))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ids and offsets stand for."""
    prepare(encoded.sparkSession)
    vocabulary = shared_vocabulary(encoded.sparkSession, ranks)

    def run(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        own = vocabulary()
        for ids, offsets in parts:
            yield pa.array([own.decode(np.frombuffer(i, "<u4"), np.frombuffer(o, "<u4").astype(np.int64))
                            for i, o in zip(ids.to_pylist(), offsets.to_pylist())], pa.binary())

    return encoded.withColumn("decoded", F.arrow_udf(run, "binary")("token_ids", "token_offsets"))
