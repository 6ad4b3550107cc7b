"""Pack tokenized documents into fixed-length training sequences with a grouping genetic algorithm.

Documents longer than a sequence are cut; every other one stays whole. The pieces are dealt into lots of a bounded
number of pieces. Each lot is packed on several islands at once: an island keeps a small population of packings,
crosses them by injecting whole well-filled sequences of one parent into the other. Documents that this displaces fill
other sequences up by swaps or are best-fitted. After each epoch every island's best packing moves to the next island. An island stops as soon as it
reaches the smallest conceivable number of sequences. Only lengths travel to the islands, never texts or ids.
"""

from __future__ import annotations

import math
import random
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseboard.llm.texts import documents, map_documents, stored, utf8
from pulseboard.llm.word_ids import tokenizer_file, word_ids

CAPACITY = 4096
END_ID = 1
LOT_PIECES = 8192
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 4
#: How often a new packing is searched for swaps at most.
SWAP_TURNS = 3

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of at most ``capacity`` ids, ids as little-endian unsigned 32-bit integers.

    Each document ends with ``end_id``. A missing or empty text is that id alone.
    """
    end = end_id.to_bytes(4, "little")

    def cut(row: dict) -> Iterator[dict]:
        ids = word_ids(tokenizer_path).encode(row["text"]) + end
        for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
            part = ids[at : at + 4 * capacity]
            yield {"doc_id": row["doc_id"], "piece": piece, "start": at // 4, "length": len(part) // 4, "ids": part}

    return map_documents(utf8(docs), PIECES, cut)


class Packing:
    """Bins of item numbers, with an index of the open bins by free space for best fit."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.free: list[int] = []
        self.by_free: dict[int, list[int]] = {}
        self.spaces = 0  # bit s is set if a bin has s free places

    def open(self, items: list[int]) -> None:
        """Add a bin that holds these items."""
        self.bins.append(items)
        self.free.append(self.capacity - sum(self.lengths[i] for i in items))
        self.offer(len(self.bins) - 1)

    def offer(self, number: int) -> None:
        space = self.free[number]
        self.by_free.setdefault(space, []).append(number)
        self.spaces |= 1 << space

    def best_fit(self, items: list[int]) -> None:
        """Put each item where it leaves the least room, in a new bin if none has room."""
        for i in items:
            size = self.lengths[i]
            fitting = self.spaces >> size
            if not fitting:
                self.open([i])
                continue
            space = size + (fitting & -fitting).bit_length() - 1
            same = self.by_free[space]
            number = same.pop()
            if not same:
                self.spaces ^= 1 << space
            self.bins[number].append(i)
            self.free[number] = space - size
            self.offer(number)

    def fitness(self) -> tuple[int, int]:
        """Fewer bins first, then room gathered in few bins."""
        return -len(self.bins), sum(f * f for f in self.free)


def fuller(bins: list[list[int]], displaced: list[int], lengths: list[int], capacity: int) -> list[int]:
    """Swap one or two items of a bin for a displaced one that leaves less room, in place; the items that are left over."""
    outside = sorted((lengths[i], i) for i in displaced)
    for _ in range(SWAP_TURNS):
        swaps = 0
        for items in bins:
            free = capacity - sum(lengths[i] for i in items)
            best = None
            for group in [*combinations(items, 1), *combinations(items, 2)] if free else ():
                size = sum(lengths[i] for i in group)
                at = bisect_right(outside, (size + free, len(lengths))) - 1
                if at >= 0 and outside[at][0] > size:
                    best = max(best or (0, ()), (outside[at][0] - size, group))
            if best:
                gain, group = best
                at = bisect_right(outside, (sum(lengths[i] for i in group) + gain, len(lengths))) - 1
                items[:] = [i for i in items if i not in group] + [outside.pop(at)[1]]
                for i in group:
                    insort(outside, (lengths[i], i))
                swaps += 1
        if not swaps:
            break
    return [i for _, i in outside]


def crossed(giver: Packing, taker: Packing, rng: random.Random) -> Packing:
    """Whole well-filled bins of the giver and the taker's bins without any of their items. The other items fill these up by
    swaps, and what is left over then is best-fitted."""
    order = sorted(range(len(giver.bins)), key=lambda b: giver.free[b] + rng.random())
    bins = [list(giver.bins[b]) for b in order[: max(1, int(len(order) * rng.uniform(0.3, 0.7)))]]
    used = bytearray(len(giver.lengths))
    for items in bins:
        for i in items:
            used[i] = 1
    displaced = []
    for items in taker.bins:
        if any(used[i] for i in items):
            displaced += [i for i in items if not used[i]]
        else:
            bins.append(list(items))
    displaced = fuller(bins, displaced, giver.lengths, giver.capacity)
    child = Packing(giver.lengths, giver.capacity)
    for items in bins:
        child.open(items)
    child.best_fit(sorted(displaced, key=lambda i: -giver.lengths[i]))
    return child


def evolved(lengths: list[int], arrived: list[list[int]], capacity: int, seed: int) -> Packing:
    """The best packing of one epoch on one island. ``lengths`` fall; ``arrived`` are earlier packings as bin numbers."""
    rng = random.Random(seed)
    least = math.ceil(sum(lengths) / capacity)
    population = []
    for numbers in arrived:
        bins: dict[int, list[int]] = {}
        for item, number in enumerate(numbers):
            bins.setdefault(number, []).append(item)
        population.append(Packing(lengths, capacity))
        for items in bins.values():
            population[-1].open(items)
    while len(population) < POPULATION:
        noise = 0.1 * len(population) * capacity  # the first is best fit in falling order, the others stray from it
        population.append(Packing(lengths, capacity))
        population[-1].best_fit(sorted(range(len(lengths)), key=lambda i: rng.random() * noise - lengths[i]))
        if len(population[-1].bins) == least:
            return population[-1]
    for _ in range(GENERATIONS):
        population.sort(key=Packing.fitness, reverse=True)
        if len(population[0].bins) == least:
            break
        giver, taker = rng.sample(population[: max(2, POPULATION - 1)], 2)
        population[-1] = crossed(giver, taker, rng)
    return max(population, key=Packing.fitness)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and the gapless ``offset`` in that sequence to pieces with (doc_id, piece, length).

    Pass a stored table: it is read three times, and rows are told apart by their place in it. Other columns come back as they are. Pieces of equal length are
    interchangeable, so the islands see lengths only and the places they find are handed to the pieces in order.
    Repeated rows each get a place of their own. An empty table gives an empty table.
    """
    lots = max(1, math.ceil(pieces.count() / LOT_PIECES))
    numbered = pieces.withColumn("_row", F.monotonically_increasing_id())
    dealt = numbered.withColumn("_lot", F.pmod(F.xxhash64("_row"), F.lit(lots)).cast("int"))
    rows = dealt.withColumn("_nth", F.row_number().over(Window.partitionBy("_lot", "length").orderBy("_row")))
    found = (
        dealt.groupBy("_lot")
        .agg(F.sort_array(F.collect_list(F.col("length").cast("int")), asc=False).alias("lengths"))
        .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        .withColumn("arrived", F.array().cast("array<array<int>>"))
    )

    for epoch in range(EPOCHS):

        def live(row: dict, epoch: int = epoch) -> Iterator[dict]:
            seed = (row["_lot"] * ISLANDS + row["island"]) * EPOCHS + epoch
            best = evolved(row["lengths"], row["arrived"], capacity, seed)
            numbers = [0] * len(row["lengths"])
            for number, items in enumerate(best.bins):
                for i in items:
                    numbers[i] = number
            yield row | {"arrived": [numbers], "bins": len(best.bins)}

        schema = "_lot int, lengths array<int>, island int, arrived array<array<int>>, bins int"
        spread = found.drop("bins").repartition(lots * ISLANDS, "_lot", "island")
        found = stored(map_documents(spread, schema, live))
        if epoch < EPOCHS - 1:
            guests = found.select("_lot", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("arrived").alias("guest"))
            found = found.join(guests, ["_lot", "island"]).select(
                "_lot", "lengths", "island", F.concat("arrived", "guest").alias("arrived")
            )

    def places(row: dict) -> Iterator[dict]:
        filled = [0] * row["bins"]
        nth: dict[int, int] = {}
        for length, number in zip(row["lengths"], row["arrived"][0], strict=True):
            nth[length] = nth.get(length, 0) + 1
            at = {"sequence_id": (row["_lot"] << 32) + number, "offset": filled[number]}
            yield {"_lot": row["_lot"], "length": length, "_nth": nth[length]} | at
            filled[number] += length

    best = found.groupBy("_lot").agg(F.min_by(F.struct("lengths", "arrived", "bins"), F.struct("bins", "island")).alias("b"))
    slots = map_documents(
        best.select("_lot", "b.*"), "_lot int, length long, _nth int, sequence_id long, offset long", places
    )
    return rows.join(slots, ["_lot", "length", "_nth"]).select(*pieces.columns, "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer_path: str, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with a checksum of its ids and its place in a sequence.

    With ``keep_ids`` the ids stay too, as little-endian unsigned integers of 16 bits, or of 32 if the tokenizer has more ids.
    """
    pieces = token_pieces(docs, tokenizer_path).withColumn("ids_crc32", F.crc32("ids"))
    if not keep_ids:
        return pack(stored(pieces.drop("ids")))
    wide = Tokenizer.from_file(tokenizer_path).get_vocab_size() > 1 << 16

    @F.pandas_udf("binary")
    def narrow(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: np.frombuffer(x, np.uint32).astype(np.uint16).tobytes())

    return pack(stored(pieces if wide else pieces.withColumn("ids", narrow("ids"))))


def packed_sequences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packed_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
