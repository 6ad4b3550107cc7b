"""Remove every passage that occurs more than once in a corpus, to the byte, with suffix arrays built in parallel.

A passage repeats if a string of LENGTH bytes starts at two places. Equal strings must meet in one task, so texts are cut
into sections: neighbouring strings share the rarest-looking run of ANCHOR bytes in them, their anchor, and equal strings
have equal anchors. Only sections whose anchor occurs again go on:

1. Sections that are equal as a whole are counted. All their strings repeat, and one of them speaks for all.
2. Different sections with one anchor are lined up at it and read in cells of CELL bytes. A suffix array of the cells
   brings the strings with equal inner cells together; the bytes before and behind these decide exactly.
3. An anchor with very many sections isn't lined up in one task. Its strings are counted by hash instead.

The bytes of all repeated strings are then cut from their documents. Matches never cross documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.suffix_order import suffix_order
from pulseboard.llm.texts import documents, map_batches, small_batches, stored, text_or_empty
from pulseboard.llm.words import mixed

LENGTH = 200
ANCHOR = 32
#: A string of LENGTH bytes has at least this many on one side of its anchor.
SIDE = (LENGTH - ANCHOR) // 2
CELL = 8
#: Cells that lie whole in every string of LENGTH bytes, wherever it starts.
INNER = LENGTH // CELL - 1
#: Long texts are read in parts, so that memory stays bounded.
PART_BYTES = 1 << 20
#: Groups of sections are sorted together up to about this many cells.
SORT_CELLS = 1 << 14
#: Sections of one anchor that are sorted together at most.
MOST_SECTIONS = 1 << 13
#: How a section is compared with different ones of its anchor.
NOT_COMPARED, SORTED, COUNTED = 0, 1, 2

BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
POWERS = np.cumprod(np.append(np.uint64(1), np.full(PART_BYTES + LENGTH, BASE, np.uint64)))
INVERSES = np.cumprod(np.append(np.uint64(1), np.full(PART_BYTES + LENGTH, pow(BASE, -1, 1 << 64), np.uint64)))

SECTIONS = "anchor long, content long, key long, start long, length int, shift int"


def window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    count = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def sections(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """For each section: hash of its anchor, hash of its content, start, length, and the anchor's distance from the start."""
    for at in range(0, max(len(text) - LENGTH + 1, 0), PART_BYTES):
        data = np.frombuffer(text[at : at + PART_BYTES + LENGTH - 1], np.uint8)
        sums = np.append(np.uint64(0), np.cumsum(BYTES[data] * POWERS[: len(data)]))
        count = len(data) - ANCHOR + 1
        runs = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * INVERSES[:count])
        # The smallest hash, the leftmost of equal ones: positions fill the lower half.
        marked = (runs >> np.uint64(32) << np.uint64(32)) | np.arange(count, dtype=np.uint64)
        least = window_minimum(marked, LENGTH - ANCHOR + 1)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        end = np.append(first[1:], len(least)) + LENGTH - 1
        anchor = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        content = mixed((sums[end] - sums[first]) * INVERSES[first] + (end - first).astype(np.uint64))
        yield runs[anchor].view(np.int64), content.view(np.int64), at + first, end - first, anchor - first


def cut_up(texts: DataFrame) -> DataFrame:
    """SECTIONS of all (key, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = [[] for _ in range(6)]
                for key, text in zip(part.column("key").to_pylist(), part.column("text").to_pylist(), strict=True):
                    for anchor, content, start, length, shift in sections(text):
                        columns = (anchor, content, np.full(len(start), key), start, length.astype(np.int32), shift.astype(np.int32))
                        for column, values in zip(found, columns, strict=True):
                            column.append(values)
                if found[0]:
                    names = ["anchor", "content", "key", "start", "length", "shift"]
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], names)

    return map_batches(texts, run, SECTIONS)


def repeated_strings(texts: list[bytes], shifts: list[int]) -> list[np.ndarray]:
    """For each section, where in it a string of LENGTH bytes starts that another place of these sections has too."""
    gap = b"\xff" * CELL  # no part of a text
    parts, starts, at = [], [], 0
    for text, shift in zip(texts, shifts, strict=True):
        before = -shift % CELL  # so that a cell starts at the anchor
        part = gap + bytes(before) + text + bytes(-(before + len(text)) % CELL)
        starts.append(at + CELL + before)
        parts.append(part)
        at += len(part)
    cells = np.frombuffer(b"".join(parts) + gap * (INNER + 1), np.uint64)
    order = suffix_order(np.unique(cells, return_inverse=True)[1])
    order = order[(order > 0) & (order + INNER < len(cells))]
    same = np.ones(len(order) - 1, bool)
    for k in range(INNER):
        same &= cells[order[1:] + k] == cells[order[:-1] + k]
    class_of = np.append(0, np.cumsum(~same))
    shared = np.append(same, False) | np.append(False, same)
    order, class_of = order[shared], class_of[shared]

    starts = np.array(starts)
    ends = starts + np.array([len(t) for t in texts])
    section = np.searchsorted(starts, order * CELL, side="right") - 1
    repeated = [np.empty(0, np.int64)]
    for r in range(CELL):  # strings that start r bytes into the cell before
        start = order * CELL - CELL + r
        inside = (start >= starts[section]) & (start + LENGTH <= ends[section])
        if not inside.any():
            continue
        start, group, cell = start[inside], class_of[inside], order[inside]
        rest = cells[cell - 1] >> np.uint64(8 * r)
        if r:
            rest = rest | cells[cell + INNER] << np.uint64(8 * (CELL - r))
        by = np.lexsort((rest, group))
        equal = (group[by][1:] == group[by][:-1]) & (rest[by][1:] == rest[by][:-1])
        repeated.append(start[by][np.append(equal, False) | np.append(False, equal)])
    found = np.sort(np.concatenate(repeated))
    cuts = np.searchsorted(found, np.append(starts, at + CELL))
    return [found[a:b] - s for a, b, s in zip(cuts[:-1], cuts[1:], starts, strict=True)]


def worth_sorting(texts: list[bytes], shifts: list[int]) -> list[int]:
    """Which sections can share a string of LENGTH bytes with another one.

    Such a string reaches SIDE bytes before its anchor or SIDE bytes behind it, and that much is then equal too. In a large
    corpus most sections with one anchor share little more than the anchor; they needn't be sorted.
    """
    before = [text[at - SIDE : at + ANCHOR] if at >= SIDE else b"" for text, at in zip(texts, shifts, strict=True)]
    behind = [text[at : at + ANCHOR + SIDE] for text, at in zip(texts, shifts, strict=True)]
    n_before, n_behind = Counter(before), Counter(behind)
    return [i for i, (b, a) in enumerate(zip(before, behind, strict=True)) if b and n_before[b] > 1 or n_behind[a] > 1]


def covered(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal runs of bytes under strings of LENGTH bytes with these sorted starts."""
    first = np.flatnonzero(np.append(True, np.diff(starts) > LENGTH))
    return starts[first], starts[np.append(first[1:], len(starts)) - 1] + LENGTH


def compared(rows: DataFrame) -> DataFrame:
    """(key, begin, end): the repeated bytes in sections (anchor, key, start, shift, wanted, text) of one anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def close() -> pa.RecordBatch:
            found = ([], [], [])
            likely = [held[i] for i in worth_sorting([h[4] for h in held], [h[2] for h in held])]
            places = repeated_strings([h[4] for h in likely], [h[2] for h in likely]) if likely else []
            for (key, start, _, wanted, _), at in zip(likely, places, strict=True):
                if wanted and len(at):
                    begin, end = covered(at)
                    found[0].extend([key] * len(begin))
                    found[1].extend((begin + start).tolist())
                    found[2].extend((end + start).tolist())
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["key", "begin", "end"])

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("anchor", "key", "start", "shift", "wanted", "text"))
            for anchor, *section in zip(*columns, strict=True):
                if anchor != last and size >= SORT_CELLS * CELL:
                    yield close()
                    held, size = [], 0
                last = anchor
                held.append(section)
                size += len(section[4])
        if held:
            yield close()

    return map_batches(rows.repartition("anchor").sortWithinPartitions("anchor"), run, "key long, begin long, end long")


def string_hashes(text: bytes) -> np.ndarray:
    """A hash of each string of LENGTH bytes in a section."""
    data = np.frombuffer(text, np.uint8)
    sums = np.append(np.uint64(0), np.cumsum(BYTES[data] * POWERS[: len(data)]))
    return mixed((sums[LENGTH:] - sums[:-LENGTH]) * INVERSES[: len(data) - LENGTH + 1]).view(np.int64)


def counted_strings(rows: DataFrame) -> DataFrame:
    """Like ``compared``, for anchors with any number of sections: no task holds all sections of one.

    Equal strings are added up within each task before they meet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                strings = pa.array([string_hashes(t) for t in part.column("text").to_pylist()], pa.list_(pa.int64()))
                names = ["anchor", "key", "start", "wanted"]
                yield pa.RecordBatch.from_arrays([*map(part.column, names), strings], [*names, "strings"])

    hashed = rows.mapInArrow(run, "anchor long, key long, start long, wanted boolean, strings array<long>")
    each = hashed.select("anchor", "key", "start", "wanted", F.posexplode("strings").alias("at", "string"))
    repeated = each.groupBy("anchor", "string").count().where("count > 1")
    found = each.where("wanted").join(repeated, ["anchor", "string"], "left_semi").groupBy("key", "start")
    # All strings of a section contain its anchor, so the repeated ones cover one run of bytes.
    first_and_last = found.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    return first_and_last.selectExpr("key", "start + first as begin", f"start + last + {LENGTH} as end")


def keyed(docs: DataFrame) -> DataFrame:
    """(key, text) with a number for each distinct (doc_id, text)."""
    text = text_or_empty()
    return docs.select(F.xxhash64("doc_id", text).alias("key"), text.cast("binary").alias("text"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(key, ranges): where each text of ``keyed`` has repeated bytes, as pairs of begin and end that may overlap.

    Texts under LENGTH bytes have none. Equal rows count as two places.
    """
    of_anchor, of_content = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    counted = (
        cut_up(keyed(docs))
        .withColumn("n", F.count("*").over(of_anchor))
        .where("n > 1")
        .withColumn("copies", F.count("*").over(of_content))
        .withColumn("nth", F.row_number().over(of_content.orderBy("key", "start")))
    )
    way = F.when(F.expr("n = copies or nth > 1"), NOT_COMPARED).when(F.col("n") > MOST_SECTIONS, COUNTED).otherwise(SORTED)
    section = F.struct("anchor", "start", "length", "shift", "copies", way.alias("way"))
    # Equal rows have one key, so a text with many copies lists its sections once.
    by_text = stored(
        counted.where("copies > 1 or n > copies").groupBy("key").agg(F.collect_set(section).alias("sections"))
    )

    def to_compare(way: int) -> DataFrame:
        own = F.filter("sections", lambda s: s["way"] == way)
        return by_text.select("key", own.alias("sections")).where(F.size("sections") > 0)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                rows = []
                for row in part.to_pylist():
                    for s in row["sections"]:
                        text = row["text"][s["start"] : s["start"] + s["length"]]
                        rows.append((s["anchor"], row["key"], s["start"], s["shift"], s["copies"] == 1, text))
                names = ["anchor", "key", "start", "shift", "wanted", "text"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    def pieces(wanted: DataFrame) -> DataFrame:
        schema = "anchor long, key long, start long, shift long, wanted boolean, text binary"
        return map_batches(keyed(docs).join(wanted, "key"), cut, schema)

    whole = by_text.select("key", F.explode(F.filter("sections", lambda s: s["copies"] > 1)).alias("s")).select(
        "key", F.col("s.start").alias("begin"), (F.col("s.start") + F.col("s.length")).alias("end")
    )
    ranges = whole.union(compared(pieces(to_compare(SORTED))))
    common = to_compare(COUNTED)
    if not common.isEmpty():
        ranges = ranges.union(counted_strings(pieces(common)))
    return ranges.groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))


def merged(ranges: list[dict]) -> list[tuple[int, int]]:
    """Disjoint ranges in order; touching ones become one."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((r["begin"], r["end"]) for r in ranges):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def without(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """The bytes outside the ranges."""
    kept, at = [], 0
    for begin, end in ranges:
        kept.append(text[at:begin])
        at = end
    return b"".join(kept) + text[at:]


def with_cuts(docs: DataFrame) -> DataFrame:
    """Each row of the documents as ``row``, beside ``c``: the bytes that repeats leave of its text, and how many went."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = small_batches(docs).select(F.struct(*columns).alias("row"), F.xxhash64("doc_id", text_or_empty()).alias("key"))
    joined = rows.join(repeated_ranges(docs), "key", "left").select("row", "ranges", F.col("row.text").alias("text"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, ranges in zip(texts, found, strict=True):
            text, spans = (text or "").encode(), merged(ranges) if ranges is not None else []
            out.append((without(text, spans), len(text), sum(e - b for b, e in spans), len(spans)))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return joined.select("row", cut("text", "ranges").alias("c"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All rows and columns of the documents, with ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every place of a repeated string loses its bytes, the first one too. A missing text counts as empty. Columns of the
    documents with one of these names are replaced.
    """
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    return with_cuts(docs).select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in added], "c.*")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated bytes cut from ``text``; characters that a cut leaves incomplete go too."""

    @F.pandas_udf("string")
    def decoded(kept):
        return kept.map(lambda b: b.decode("utf-8", "ignore"))

    text = F.when(F.col("c.n_removed") > 0, decoded("c.kept")).otherwise(F.col("row.text")).alias("text")
    return with_cuts(docs).select(*(text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated strings of 200 bytes leave of all documents."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
