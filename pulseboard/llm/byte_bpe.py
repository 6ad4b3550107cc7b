"""Byte-level BPE encoding and decoding with a rank file.

A piece of text is merged with a segment tree over its byte positions: each leaf holds the rank of the pair that starts
there, each inner node the leftmost smallest one below it. The root names the next merge; a merge changes three leaves,
so a piece of n bytes takes O(n log n) steps however long it is. Short pieces, which are nearly all, are merged many at a
time: their trees are the rows of one array, and each step makes the next merge of every row.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.texts import documents, utf8
from pulseboard.llm.word_ids import tokenizer_file

SPACE = r"\t-\r \x85\xa0  -     　"
#: The split pattern of the rank file, with white space spelled out.
PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
WHITE = regex.findall(f"[{SPACE}]", "".join(map(chr, range(0x3001))))
ADJOINING = [pair for c in WHITE for pair in {f" {c}", f"{c} "}]
#: Entries that a worker keeps. Merging is dear and most words come back, so pieces stay longer.
MOST_CHUNKS, MOST_PIECES = 500_000, 800_000
#: Characters of a piece that is merged together with others, and bytes merged at a time.
SHORT, TOGETHER = 64, 1 << 17
NONE = 1 << 62


def adjoining(text: str) -> bool:
    """Whether a space has white space beside it."""
    return any(pair in text for pair in ADJOINING)


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: always merge the leftmost adjacent pair of lowest rank until none has a rank."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    tree = [NONE] * (2 * size)  # rank * size + position, so that the smaller one of equal ranks lies further left
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for k in range(size - 1, 0, -1):
        left, right = tree[2 * k], tree[2 * k + 1]
        tree[k] = left if left < right else right
    end, before = list(range(1, n + 2)), list(range(-1, n))  # of the token that starts at a position

    def put(at: int, value: int) -> None:
        k = size + at
        tree[k] = value
        while k > 1:
            other = tree[k ^ 1]
            k >>= 1
            least = value if value < other else other
            if tree[k] == least:
                return
            tree[k] = value = least

    def pair(at: int) -> int:
        if end[at] >= n:
            return NONE
        rank = ranks.get(piece[at : end[end[at]]])
        return NONE if rank is None else rank * size + at

    while tree[1] != NONE:
        at = tree[1] % size
        gone = end[at]
        end[at] = end[gone]
        before[end[at]] = at
        put(gone, NONE)
        put(at, pair(at))
        if before[at] >= 0:
            put(before[at], pair(before[at]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class Joins:
    """The rank of each pair of token ids that together make a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.step = max(ranks.values()) + 2
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left * self.step + right + 1] = rank
        self.pairs = np.array([*sorted(found), NONE])
        self.ranks = np.array([*(found[pair] for pair in self.pairs[:-1].tolist()), NONE])

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of many pairs, NONE where they don't join. An id of -1 joins with nothing."""
        pairs = left * self.step + right + 1
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NONE)


def merged_together(pieces: list[bytes], byte_ids: np.ndarray, joins: Joins) -> list[bytes]:
    """The ids of pieces of similar length as 32-bit integers: ``merged`` for all of them, one merge of each per step."""
    size = 1 << (max(map(len, pieces)) - 1).bit_length()
    lengths = np.array([len(p) for p in pieces])
    inside = np.arange(size) < lengths[:, None]
    ids = np.full((len(pieces), size + 2), -1)  # by position, counted from 1; both ends stay empty
    ids[:, 1:-1][inside] = byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    after, before = np.tile(np.arange(1, size + 3), (len(pieces), 1)), np.tile(np.arange(-1, size + 1), (len(pieces), 1))

    def node(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(rank == NONE, NONE, rank * size + at - 1)

    tree = np.full((len(pieces), 2 * size), NONE)
    tree[:, size:] = node(joins.of(ids[:, 1:-1], ids[:, 2:]), np.arange(1, size + 1))
    for k in range(size - 1, 0, -1):
        tree[:, k] = np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1])

    row = np.flatnonzero(tree[:, 1] != NONE)
    while len(row):
        rank, at = np.divmod(tree[row, 1], size)
        at += 1
        gone, last = after[row, at], before[row, at]
        following = after[row, gone]
        ids[row, at], ids[row, gone] = rank, -1
        after[row, at], before[row, following] = following, at
        tree[row, size + gone - 1] = NONE
        tree[row, size + at - 1] = node(joins.of(rank, ids[row, following]), at)
        # Without a token before, the leaf of the one that is gone is written once more.
        tree[row, size + np.where(last > 0, last, gone) - 1] = node(joins.of(ids[row, last], rank), last)
        k = size - 1 + np.stack([at, gone, np.where(last > 0, last, gone)])
        while k[0, 0] > 1:
            k >>= 1
            tree[row, k] = np.minimum(tree[row, 2 * k], tree[row, 2 * k + 1])
        row = row[tree[row, 1] != NONE]

    left = ids >= 0
    ends = 4 * np.cumsum(left.sum(axis=1))
    data = ids[left].astype(np.int32).tobytes()
    return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class ByteBpe:
    """Encoder and decoder of one rank file. Distinct pieces are merged once per worker."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(PATTERN).findall
        self.joins = Joins(self.ranks)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.pieces: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def learn(self, texts: list[str]) -> None:
        """Merge the short pieces of the texts that aren't known yet, so that encoding finds them."""
        if len(self.chunks) > MOST_CHUNKS:
            self.chunks.clear()
        if len(self.pieces) > MOST_PIECES:
            self.pieces.clear()
        new: set[str] = set()
        fresh: dict[str, list[str]] = {}
        for text in texts:
            if adjoining(text):
                new.update(self.split(text))
                continue
            first, *rest = text.split(" ")
            new.update(self.split(first))
            for word in filterfalse(self.chunks.__contains__, rest):
                if word not in fresh and len(word) < SHORT:
                    fresh[word] = self.split(" " + word)
        new.update(chain.from_iterable(fresh.values()))
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for piece in filterfalse(self.pieces.__contains__, new):
            data = piece.encode()
            whole = self.ranks.get(data)
            if whole is not None:
                self.pieces[piece] = whole.to_bytes(4, "little")
            elif len(piece) <= SHORT:
                by_size.setdefault((len(data) - 1).bit_length(), []).append((piece, data))
        for bits, found in by_size.items():
            step = TOGETHER >> bits
            for at in range(0, len(found), step):
                names, data = zip(*found[at : at + step], strict=True)
                self.pieces.update(zip(names, merged_together(data, self.byte_ids, self.joins), strict=True))
        self.chunks.update((word, b"".join(map(self.pieces.__getitem__, parts))) for word, parts in fresh.items())

    def chunk(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        out = []
        for piece in self.split(text):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = np.array(merged(piece.encode(), self.ranks), np.int32).tobytes()
                if len(piece) <= SHORT:
                    self.pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers.

        No piece crosses a lone space and a piece may start with one. So a text without adjoining white space around
        its spaces falls apart at them, and equal chunks are split and merged once.
        """
        if adjoining(text):
            return self.chunk(text)
        first, *rest = text.split(" ")
        out, known = [self.chunk(first)], self.chunks
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = self.chunk(" " + word)
                if len(word) < SHORT:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per file and Python worker."""
    return ByteBpe(path)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text; a missing or empty text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [t.decode() for t in part.column("text").to_pylist()]
                byte_bpe(ranks_path).learn(texts)
                found = [byte_bpe(ranks_path).encode(t) for t in texts]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    return utf8(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace the column ``ids`` by the bytes that they stand for, in the column ``text``; others stay."""
    others = [f for f in encoded.schema.fields if f.name != "ids"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + ["text binary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = pa.array([byte_bpe(ranks_path).decode(x.values.to_numpy().tolist()) for x in part.column("ids")])
                columns = [part.column(f.name) for f in others]
                yield pa.RecordBatch.from_arrays([*columns, texts], [*(f.name for f in others), "text"])

    return encoded.mapInArrow(run, schema)


def byte_bpe_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode the ids again, and return checksums of both."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    encoded = encode(documents(spark, data_dir), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids"
    )
    return decode(encoded, path).withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")
