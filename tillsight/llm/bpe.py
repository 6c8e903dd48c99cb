"""Byte-level BPE: token ids of whole texts, and texts from ids.

Texts are cut where the usual split pattern of byte-level vocabularies cuts
them: contractions ('s 't 're 've 'm 'll 'd), runs of letters, of digits and
of other symbols, each with one space before it, and the remaining white
space.  The cuts are found without a regular expression, for all characters of
a batch at once:

* every code point has a class (symbol, letter, number, white space);
* every character is a function on the four states of a small scanner for
  contractions, packed into one byte.  Composing such functions is associative,
  so blocks of the text are scanned side by side and then joined.

Each distinct piece is merged once and its ids are kept, so most pieces cost
one dictionary lookup.  ``Encoded.lengths`` keeps the bytes behind each id, so any
range of ids maps back to its place in the text.

Null and empty texts have no ids.  Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import whole_text
from tillsight.session import ship_package

SYMBOL, LETTER, NUMBER, SPACE = range(4)
# Unicode's White_Space characters.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]
CHUNK_CHARS = 1 << 20
CACHE_PIECES = 400_000
SHORT_PIECE = 32


@lru_cache(1)
def class_table() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SYMBOL) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


# Scanner states: elsewhere; after an apostrophe that begins a piece; within a
# two-letter contraction; after a complete contraction.
ELSEWHERE, OPENED, HALF, DONE = range(4)


def _function(*to: int) -> int:
    """A function on the four states as one byte, two bits for each state's image."""
    return sum(image << 2 * state for state, image in enumerate(to))


RESET = _function(ELSEWHERE, ELSEWHERE, ELSEWHERE, ELSEWHERE)
APOSTROPHE = _function(OPENED, OPENED, OPENED, OPENED)
SINGLE = _function(ELSEWHERE, DONE, ELSEWHERE, ELSEWHERE)
FIRST = _function(ELSEWHERE, HALF, ELSEWHERE, ELSEWHERE)
SECOND = _function(ELSEWHERE, ELSEWHERE, DONE, ELSEWHERE)
FIRST_OR_SECOND = _function(ELSEWHERE, HALF, DONE, ELSEWHERE)


@lru_cache(1)
def _compositions() -> np.ndarray:
    """For functions f and g as bytes, ``g after f`` at index f * 256 + g."""
    f, g = np.divmod(np.arange(1 << 16, dtype=np.uint32), 256)
    out = np.zeros(1 << 16, np.uint32)
    for state in range(4):
        middle = f >> 2 * state & 3
        out |= (g >> 2 * middle & 3) << 2 * state
    return out.astype(np.uint8)


def scan(functions: np.ndarray) -> np.ndarray:
    """The state after each character, from ``ELSEWHERE`` before the first."""
    n = len(functions)
    width = max(1, int(n ** 0.5))
    rows = -(-n // width)
    table = _compositions()
    steps = np.full((rows, width), RESET, np.uint8)
    steps.ravel()[:n] = functions
    steps = np.ascontiguousarray(steps.T)
    for i in range(1, width):  # all blocks advance by one character together
        steps[i] = table[steps[i - 1].astype(np.uint16) << 8 | steps[i]]
    before, state = np.zeros(rows, np.uint8), ELSEWHERE
    for row, whole in enumerate(steps[-1].tolist()):
        before[row] = state
        state = whole >> 2 * state & 3
    return (steps >> 2 * before & 3).T.ravel()[:n]


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces begin in texts laid end to end, given where the texts begin."""
    n = len(codes)
    kind = class_table()[codes]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    run = first[:n].copy()
    run[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    begins = run.copy()
    # the last white space before other text stands alone or, if it is a blank, joins that text
    begins[:-1] |= space[:-1] & ~space[1:] & ~first[1:n]
    joined = np.zeros(n, bool)
    joined[1:] = run[1:] & ~space[1:] & (codes[:-1] == 0x20) & ~first[1:n]
    begins &= ~joined
    quotes = (codes == ord("'")) & begins
    if quotes.any():
        begins = _contractions(codes, first, begins, quotes)
    return np.flatnonzero(begins)


def _contractions(codes: np.ndarray, first: np.ndarray, begins: np.ndarray, quotes: np.ndarray) -> np.ndarray:
    n = len(codes)
    following = np.zeros(n, codes.dtype)
    following[:-1] = np.where(first[1:n], 0, codes[1:])
    before = np.zeros(n, codes.dtype)
    before[1:] = np.where(first[1:n], 0, codes[:-1])
    pair = {c: codes == ord(c) for c in "rvle"}
    functions = np.full(n, RESET, np.uint8)
    functions[np.isin(codes, [ord(c) for c in "stmd"])] = SINGLE
    functions[(pair["r"] | pair["v"]) & (following == ord("e"))] = FIRST
    functions[pair["e"] & ((before == ord("r")) | (before == ord("v")))] = SECOND
    opens, closes = pair["l"] & (following == ord("l")), pair["l"] & (before == ord("l"))
    functions[opens], functions[closes], functions[opens & closes] = FIRST, SECOND, FIRST_OR_SECOND
    functions[quotes] = APOSTROPHE
    functions[first[:n] & ~quotes] = RESET
    state = scan(functions)
    within = np.zeros(n, bool)
    within[1:] = (state[:-1] == OPENED) & (state[1:] >= HALF)
    after = np.zeros(n, bool)
    after[1:] = state[:-1] == DONE
    return begins & ~within | after


class Vocabulary:
    """Mergeable byte pieces with their ids, and the ids of pieces met so far."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.cache: dict[str, bytes] = {}
        pieces = [b""] * (max(ranks.values(), default=-1) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        self.lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    @classmethod
    def parse(cls, content: bytes) -> "Vocabulary":
        """From a file of ``base64 rank`` lines, or a tokenizer's JSON description."""
        if content[:1] != b"{":
            return cls({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, content.splitlines())})
        # JSON files write bytes as printable characters: those that are printable stand for themselves
        printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        back = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        model = json.loads(content)["model"]["vocab"]
        return cls({bytes(back[c] for c in piece): rank for piece, rank in model.items() if all(c in back for c in piece)
                    and not piece.startswith("<|")})

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbouring parts, lowest rank first and leftmost among equals, until no merge is known."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        if len(piece) <= SHORT_PIECE:
            return self._merge_short(piece)
        n = len(piece)
        end = list(range(1, n + 1))  # of the part that starts here
        back = list(range(-1, n - 1))  # start of the part before
        alive = [True] * n
        rank = self.ranks.get
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, upto = heapq.heappop(heap)
            middle = end[i]
            if not alive[i] or middle >= n or end[middle] != upto:
                continue
            end[i], alive[middle] = upto, False
            if upto < n:
                back[upto] = i
                if (r := rank(piece[i:end[upto]])) is not None:
                    heapq.heappush(heap, (r, i, end[upto]))
            if (j := back[i]) >= 0 and (r := rank(piece[j:upto])) is not None:
                heapq.heappush(heap, (r, j, upto))
        return [self.ranks[piece[i:end[i]]] for i in range(n) if alive[i]]

    def _merge_short(self, piece: bytes) -> list[int]:
        """The same by plain search, which is faster for the few parts of a word."""
        parts, rank, none = [piece[i:i + 1] for i in range(len(piece))], self.ranks.get, len(self.lengths)
        while len(parts) > 1:
            pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
            if (lowest := min(pairs)) == none:
                break
            i = pairs.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def encode(self, texts: list[str]) -> "Encoded":
        """The ids of a batch of texts, laid end to end."""
        text = "".join(texts)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        if not text:
            return Encoded(np.zeros(0, np.uint32), np.zeros(len(texts), np.int64), self)
        starts = (ends - [len(t) for t in texts])
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        cuts = piece_starts(codes, starts[starts < len(text)])
        if len(self.cache) > CACHE_PIECES:
            self.cache.clear()
        cache, out = self.cache, []
        at = cuts.tolist()
        for a, b in zip(at, at[1:] + [len(text)]):
            piece = text[a:b]
            ids = cache.get(piece)
            if ids is None:
                ids = np.array(self.merge(piece.encode()), "<u4").tobytes()
                if b - a <= 64:
                    cache[piece] = ids
            out.append(ids)
        upto = np.concatenate([[0], np.cumsum(np.fromiter(map(len, out), np.int64, len(out)) // 4)])
        return Encoded(np.frombuffer(b"".join(out), "<u4"), upto[np.searchsorted(cuts, ends)], self)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes behind the ids, end to end."""
        sizes = self.lengths[ids]
        upto = np.cumsum(sizes)
        total = int(upto[-1]) if len(upto) else 0
        return self.bytes[np.arange(total) + np.repeat(self.starts[ids] - upto + sizes, sizes)]


@dataclass
class Encoded:
    """Ids of several texts end to end; ``ends`` says where each text's ids end."""
    ids: np.ndarray
    ends: np.ndarray
    vocabulary: Vocabulary

    @property
    def lengths(self) -> np.ndarray:
        """Bytes of text behind each id."""
        return self.vocabulary.lengths[self.ids]


@lru_cache(2)
def vocabulary(content: bytes) -> Vocabulary:
    """The vocabulary of a file's content; a worker process builds it once."""
    return Vocabulary.parse(content)


def chunks(texts: list[str], most: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Whole texts in groups of about ``most`` characters, each with the index of its first text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, texts[start:]


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(df: DataFrame, vocabulary_file: str, text_column: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the ids of every whole text as an array."""
    ship_package(df.sparkSession)
    content = read_file(vocabulary_file)

    @F.pandas_udf("array<int>")
    def ids_of(texts: pd.Series) -> pd.Series:
        return pd.Series([ids for _, group in chunks(texts.tolist()) for ids in _split(vocabulary(content).encode(group))],
                         dtype=object)
    return df.withColumn(output, ids_of(whole_text(text_column)))


def decode(df: DataFrame, vocabulary_file: str, ids_column: str = "token_ids", output: str = "text") -> DataFrame:
    """Add the text behind an array of ids; null ids give null."""
    ship_package(df.sparkSession)
    content = read_file(vocabulary_file)

    @F.pandas_udf("string")
    def text_of(ids: pd.Series) -> pd.Series:
        words = vocabulary(content)
        return ids.map(lambda x: words.decode(np.asarray(x, np.int64)).tobytes().decode("utf-8", "replace"), na_action="ignore")
    return df.withColumn(output, text_of(ids_column))


def _split(encoded: Encoded) -> list[np.ndarray]:
    return np.split(encoded.ids.astype(np.int32), encoded.ends[:-1])


def round_trip(df: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the number of ids, the digest of the ids, and that of the bytes they decode to.

    Ids are digested as little-endian unsigned 32-bit integers.
    """
    ship_package(df.sparkSession)
    content = read_file(vocabulary_file)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(content)
        for batch in batches:
            rows = []
            for _, group in chunks(batch.column(1).to_pylist()):
                encoded = words.encode(group)
                ends = encoded.ends.tolist()
                decoded = words.decode(encoded.ids)
                upto = np.concatenate([[0], np.cumsum(encoded.lengths)])[encoded.ends].tolist()
                for start, end, low, high in zip([0, *ends], ends, [0, *upto], upto):
                    rows.append((end - start, hashlib.sha256(encoded.ids[start:end]).hexdigest(),
                                 hashlib.sha256(decoded[low:high]).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.int64(), pa.string(), pa.string())))], [id_column, "n_tokens", "ids_sha256", "decoded_sha256"])
    source = df.select(id_column, whole_text(text_column).alias("_text"))
    id_type = source.schema[0].dataType.simpleString()
    return source.mapInArrow(digests, f"`{id_column}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")
