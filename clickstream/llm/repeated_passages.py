"""Exact removal of repeated passages, through a logarithmic family of sampled suffix arrays.

Every string of 100 bytes that occurs earlier (in an earlier batch, a document with a smaller id, or further up in the same
one) is a repeat, and each byte under a repeat is removed.  Finding them takes sorted suffixes, but not all:

* Each string of 100 bytes has an anchor, the place in it where 32 bytes have the smallest hash.  Equal strings have
  their anchors at the same place, so only suffixes at anchors (one in about 35) enter the array.  The strings that share an
  anchor make a segment.  Entries are sorted by the fingerprints of the anchor's bytes and of the segment.
* A new batch gets its own array and is merge-scanned with the arrays of earlier batches.  A segment that equals an earlier
  one is a repeat as a whole.  Where different segments share an anchor's bytes, their strings are compared one by one.
* The array then joins the index.  Two levels of equal rank are merged into one of the next rank, so a batch is scanned
  against logarithmically many levels, and entries are rewritten as seldom.

A passage that very many documents share is reduced to its first occurrence within each Arrow batch before anything is
shuffled.  Scans stream through sorted rows and hold one row, never a group.  Texts are compared as UTF-8 bytes.
Null and empty texts, and texts under 100 bytes, have no repeats.  Rows with a null doc_id have no place in the order and
are left out.  Equal rows count as one document; rows that repeat a doc_id with another text are told apart by ``variant``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstream.llm.textbytes import byte_powers, mix, prefix_hashes, span_hashes, text_blocks, word_spans
from clickstream.workspace import new_work_dir

LENGTH = 100
ANCHOR_BYTES = 32

#: key and segment: fingerprints to sort by.  start and strings: the run of 100-byte strings meant.  repeat: known to be one.
#: new: of the batch that is being scanned, not of an earlier one.
ENTRY = "key long, segment long, doc_id long, variant int, start int, strings int, repeat boolean, new boolean"
_ENTRY_NAMES = [part.split()[0] for part in ENTRY.split(", ")]
_FOUND = "doc_id long, variant int, start int, strings int, repeat boolean"
_DOCUMENT = ["doc_id", "variant"]


def _with_variants(documents: DataFrame) -> DataFrame:
    """The documents with ``variant``: 0, or a number from 1 on for the further texts of an id that has several."""
    hashed = documents.withColumn("hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy("hash")) - 1
    further = _saved(hashed.select("doc_id", "hash").distinct().withColumn("variant", number).where("variant > 0"))
    return hashed.join(further, ["doc_id", "hash"], "left").select("doc_id", F.coalesce("variant", F.lit(0)).alias("variant"), "text")


def _entries(keys: np.ndarray, segments: np.ndarray, doc_ids: np.ndarray, variants: np.ndarray, starts: np.ndarray, strings: np.ndarray, new: np.ndarray) -> pa.RecordBatch:
    """Entries of one Arrow batch; all but the first of equal ones are repeats and get keys of their own."""
    order = np.lexsort((starts, variants, doc_ids, new, segments, keys))
    keys, segments, doc_ids, variants, starts = (column[order] for column in (keys, segments, doc_ids, variants, starts))
    repeat = np.zeros(len(keys), bool)
    repeat[1:] = (keys[1:] == keys[:-1]) & (segments[1:] == segments[:-1]) & ((doc_ids[1:] != doc_ids[:-1]) | (variants[1:] != variants[:-1]) | (starts[1:] != starts[:-1]))
    keys = np.where(repeat, mix(mix(doc_ids.view(np.uint64)) + starts.view(np.uint64)), keys)
    columns = [keys.view(np.int64), segments.view(np.int64), doc_ids, variants, starts.astype(np.int32), strings[order].astype(np.int32), repeat, new[order]]
    return pa.record_batch([pa.array(c) for c in columns], _ENTRY_NAMES)


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each anchor: hash of its bytes, hash of its segment, text number, first string, number of strings."""
    n, window = len(data) - ANCHOR_BYTES + 1, LENGTH - ANCHOR_BYTES + 1
    if n < window:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    total = prefix_hashes(data)
    hashes = mix((total[ANCHOR_BYTES:] - total[:n]) * byte_powers(n)[1])
    bits = np.uint64(max(n.bit_length(), 1))
    least = (hashes >> bits << bits) | np.arange(n, dtype=np.uint64)  # ties go to the first place
    covered = 1
    while 2 * covered <= window:
        least, covered = np.minimum(least[:-covered], least[covered:]), 2 * covered
    least = np.minimum(least[: len(least) - (window - covered)], least[window - covered :])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    whole = np.zeros(len(anchor) + 1, np.int8)  # strings that do not cross texts
    long = np.flatnonzero(np.diff(offsets) >= LENGTH)
    np.add.at(whole, offsets[long], 1)
    np.add.at(whole, offsets[long + 1] - LENGTH + 1, -1)
    strings = np.flatnonzero(np.cumsum(whole[:-1]))
    new = np.ones(len(strings), bool)
    new[1:] = (anchor[strings[1:]] != anchor[strings[:-1]]) | (np.diff(strings) > 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(strings)))
    starts = strings[first]
    at = anchor[starts]
    segments = mix(span_hashes(total, starts, starts + count - 1 + LENGTH) + (at - starts).astype(np.uint64))
    return hashes[at], segments, np.searchsorted(offsets, starts, "right") - 1, starts, count


def suffix_entries(documents: DataFrame) -> DataFrame:
    """The sampled suffixes of all documents, not yet sorted."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, variants, parts = batch["doc_id"].to_numpy().astype(np.int64), batch["variant"].to_numpy(), []
            for row, data, offsets in text_blocks(batch["text"]):
                keys, segments, text, starts, count = _anchors(data, offsets)
                parts.append((keys, segments, doc_ids[row + text], variants[row + text], starts - offsets[text], count, np.ones(len(keys), bool)))
            if parts:
                yield _entries(*map(np.concatenate, zip(*parts, strict=True)))

    return documents.mapInArrow(find, ENTRY)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream through entries sorted by key, segment, age and place, holding the first row of the last segment.

    Gives the new entries that are repeats, and with repeat false those whose key another segment has too.
    """
    held, held_is_out = None, False
    for batch in batches:
        if not len(batch):
            continue
        rows = [batch[n].to_numpy(zero_copy_only=False) for n in _ENTRY_NAMES]
        if held is not None:
            rows = [np.concatenate([h, r]) for h, r in zip(held, rows, strict=True)]
        key, segment, doc_id, variant, start, strings, repeat, new = rows
        same = np.zeros(len(key), bool)
        same[1:] = (key[1:] == key[:-1]) & (segment[1:] == segment[:-1])
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(key))))
        repeats = new & (repeat | same & ((doc_id != doc_id[first]) | (variant != variant[first]) | (start != start[first])))
        repeats[0] &= held is None
        firsts = np.flatnonzero(~same)
        opened, meets = np.zeros(len(firsts), bool), key[firsts[1:]] == key[firsts[:-1]]
        opened[1:] |= meets
        opened[:-1] |= meets
        last_is_out = bool(opened[-1]) or held_is_out and len(firsts) == 1
        opened[0] &= not held_is_out
        found = [np.flatnonzero(repeats), firsts[opened]]
        at = np.concatenate(found)
        columns = [*(column[at] for column in (doc_id, variant, start, strings)), np.arange(len(at)) < len(found[0])]
        yield pa.record_batch([pa.array(c) for c in columns], [*_DOCUMENT, "start", "strings", "repeat"])
        held, held_is_out = [r[firsts[-1:]] for r in rows], last_is_out


def _merge_scan(entries: DataFrame) -> DataFrame:
    """Repeats (repeat true), and runs of strings to compare one by one (false)."""
    ordered = entries.repartition("key").sortWithinPartitions("key", "segment", "new", *_DOCUMENT, "start")
    return ordered.mapInArrow(_scan, _FOUND)


def _listed(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two integer fields of all structs in a list column, and the offsets of each row's structs."""
    flat = runs.flatten()
    return (*(flat.field(k).to_numpy().astype(np.int64) for k in (0, 1)), np.cumsum([0, *pc.fill_null(pc.list_value_length(runs), 0).to_pylist()]))


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the listed runs as an entry of its own."""
    for batch in batches:
        doc_ids, variants, new, parts = batch["doc_id"].to_numpy(), batch["variant"].to_numpy(), batch["new"].to_numpy(zero_copy_only=False), []
        first, count, ends = _listed(batch["runs"])
        text_of = np.repeat(np.arange(len(batch)), np.diff(ends))
        for row, data, offsets in text_blocks(batch["text"]):
            own = slice(ends[row], ends[row + len(offsets) - 1])
            text, strings = np.repeat(text_of[own], count[own]), count[own]
            starts = np.arange(strings.sum()) + np.repeat(first[own] - np.cumsum(strings) + strings, strings)
            at = starts + offsets[text - row]
            parts.append((span_hashes(prefix_hashes(data), at, at + LENGTH), np.zeros(len(at), np.uint64), doc_ids[text], variants[text], starts, np.ones(len(at), np.int64), new[text]))
        if parts:
            yield _entries(*map(np.concatenate, zip(*parts, strict=True)))


_CUT = "struct<n_bytes: long, spans: array<struct<start: int, end: int>>, kept: binary>"


def _cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove the bytes under the listed runs of repeated strings."""
    first, count, ends = _listed(repeats)
    sizes, kept, counts, found = [], [], [0], []
    text_of = np.repeat(np.arange(len(texts)), np.diff(ends))
    for row, data, offsets in text_blocks(texts):
        own = slice(ends[row], ends[row + len(offsets) - 1])
        start = first[own] + offsets[text_of[own] - row]
        depth = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + count[own] - 1 + LENGTH, minlength=len(data) + 1)
        removed = np.cumsum(depth[:-1]) > 0
        starts, stops, of_text = word_spans(data, offsets, removed)
        lengths = np.diff(offsets)
        base = np.repeat(offsets[:-1], np.diff(of_text))
        found.append(np.column_stack([starts - base, stops - base]).astype(np.int32))
        counts.extend(counts[-1] + of_text[1:])
        sizes.extend(lengths.tolist())
        left, cuts = data[~removed].tobytes(), np.concatenate([[0], np.cumsum(~removed)])[offsets].tolist()
        kept += [left[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    found = np.concatenate([np.zeros((0, 2), np.int32), *found])
    spans = pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["start", "end"])
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans), pa.array(kept, pa.binary())], ["n_bytes", "spans", "kept"])


def _saved(rows: DataFrame) -> DataFrame:
    path = new_work_dir(rows.sparkSession, "suffixes")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


class RepeatIndex:
    """Batches of documents seen so far, as levels of sampled suffix arrays.

    ``remove_repeats`` takes batches in order; doc_ids must not recur in later batches.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.documents: DataFrame | None = None

    def remove_repeats(self, documents: DataFrame, keep: bool = True) -> DataFrame:
        """Per document: doc_id, n_bytes, spans (maximal removed runs, end exclusive) and kept, the remaining bytes.

        With ``keep`` the batch joins the index; leave it out for the last batch, which saves writing its array.
        """
        documents = _with_variants(documents.select("doc_id", "text").where("doc_id is not null"))
        entries = suffix_entries(documents)
        entries = _saved(entries) if keep else entries
        everything, texts = entries, documents.withColumn("new", F.lit(True))
        for _, level in self.levels:
            everything = everything.union(level)
        if self.documents is not None:
            texts = texts.union(self.documents.withColumn("new", F.lit(False)))
        found = _saved(_merge_scan(everything))
        runs = found.where("not repeat").groupBy(*_DOCUMENT).agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
        single = texts.join(runs, _DOCUMENT).select(*_DOCUMENT, "text", "new", "runs").mapInArrow(_single_strings, ENTRY)
        repeats = found.where("repeat").union(_saved(_merge_scan(single).where("repeat")))
        repeats = repeats.groupBy(*_DOCUMENT).agg(F.collect_list(F.struct("start", "strings")).alias("repeats"))
        if keep:
            self._add(entries, documents)
        return documents.join(repeats, _DOCUMENT, "left").select("doc_id", F.arrow_udf(_cut, _CUT)("text", "repeats").alias("cut")).select("doc_id", "cut.*")

    def _add(self, entries: DataFrame, documents: DataFrame) -> None:
        """Enter a batch as a level of rank 0, and merge the last two levels while their ranks are equal."""
        self.documents = documents if self.documents is None else self.documents.union(documents)
        self.levels.append((0, entries.where("not repeat").withColumn("new", F.lit(False))))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (rank, one), (_, other) = self.levels.pop(), self.levels.pop()
            first = one.union(other).groupBy("key", "segment").agg(F.min(F.struct(*_DOCUMENT, "start", "strings")).alias("first"))
            merged = first.select("key", "segment", "first.*", F.lit(False).alias("repeat"), F.lit(False).alias("new"))
            self.levels.append((rank + 1, _saved(merged.sortWithinPartitions("key", "segment"))))
