"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Each document is the set of its distinct word shingles, and its signature holds 64 MinHash values of 16 bits.  Two
sets of similarity s differ in a share 1 - s of the values on average, so nearly all pairs from 0.8 on (all but one
in ten million at 0.8 itself, fewer above) differ in at most 31 places.  The join finds every pair within that distance:

1. The signature is cut into 16 chunks.  Of 31 differences, some chunk gets at most one, by the pigeonhole principle.
   So each chunk is entered once for each place that may be wrong, without that place; two signatures within
   the distance share an entry.
2. Signatures that share an entry meet in the group of the smallest id among them, where their distance is measured.
   The links within the distance form clusters.
3. Within a cluster, links are confirmed on the full shingle sets, read again from the texts.

Documents with equal sets are one row from the start, so groups of copies cost one comparison.  Large groups
are compared in blocks (see ``links_within_groups``), and only connecting edges leave a task, never all pairs.

Null texts, empty texts and texts without words have no shingles and are linked with nothing.  A row with a null id is
never linked.  Repeated rows are copies of each other.  A row that repeats an id with another text is in the group of its
own text; groups that meet in such an id may become one.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.llm.components import connected_components, links_within_groups
from clickstream.llm.textbytes import mix, prefix_hashes, span_hashes, text_blocks, word_spans
from clickstream.workspace import materialize

VALUES = 64
MAX_DISTANCE = 31
CHUNKS = np.array_split(np.arange(VALUES), MAX_DISTANCE // 2 + 1)

_random = np.random.Generator(np.random.PCG64(3))
_FACTORS = _random.integers(1, 2**63, VALUES, dtype=np.uint64) | np.uint64(1)
_PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.  A shorter text is one shingle; one without words has none."""
    for _, data, offsets in text_blocks(texts):
        lower = _LOWER[data]
        starts, ends, words = word_spans(lower, offsets)
        hashes = span_hashes(prefix_hashes(lower), starts, ends)
        whole = np.zeros(max(len(hashes) - words_per_shingle + 1, 0), np.uint64)
        for k in range(words_per_shingle):
            whole += hashes[k : k + len(whole)] * _PLACES[k]
        whole = mix(whole)
        for a, b in zip(words[:-1], words[1:], strict=True):
            if b - a >= words_per_shingle:
                yield np.unique(whole[a : b - words_per_shingle + 1])
            elif b > a:
                yield mix((hashes[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Low 16 bits of the smallest value of each of 64 hash functions over the set."""
    least = np.full(VALUES, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096, None] * _FACTORS
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(0), out=least)
    return mix(least).astype(np.uint16)


def fingerprints(documents: DataFrame, words_per_shingle: int) -> DataFrame:
    """Per document: id, n_shingles, two hashes of the whole set, and the signature as bytes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), int(s.sum().view(np.int64)) if len(s) else 0, int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if len(s) else 0, signature(s).tobytes()) for s in shingle_sets(batch["text"], words_per_shingle)]
            n, total, mixed, signatures = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(n, pa.int64()), pa.array(total, pa.int64()), pa.array(mixed, pa.int64()), pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_sum", "set_mix", "signature"])

    return documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_sum long, set_mix long, signature binary")


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each signature, every chunk without each of its places, hashed."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, VALUES).astype(np.uint64)
        weighted = mix(values + (np.arange(VALUES, dtype=np.uint64) << np.uint64(20)))
        entries = [mix(weighted[:, chunk].sum(1) - weighted[:, place] + np.uint64(place)) for chunk in CHUNKS for place in chunk]
        yield pa.record_batch([pa.array(np.concatenate(entries).view(np.int64)), pa.concat_arrays([batch["id"]] * VALUES)], ["entry", "id"])


def _near_signatures(signatures: pa.Array) -> Callable[[int], np.ndarray]:
    values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, VALUES)
    return lambda k: np.count_nonzero(values != values[k], axis=1) <= MAX_DISTANCE


def _similar_sets(percent: int) -> Callable[[pa.Array], Callable[[int], np.ndarray]]:
    def linker(sets: pa.Array) -> Callable[[int], np.ndarray]:
        offsets, values = sets.offsets.to_numpy(), sets.values.to_numpy()
        first, last = offsets[0], offsets[-1]
        distinct, numbers = np.unique(values[first:last], return_inverse=True)
        offsets, sizes, here = offsets - first, np.diff(offsets), np.zeros(len(distinct), bool)
        full = np.flatnonzero(sizes)

        def links(k: int) -> np.ndarray:
            own = numbers[offsets[k] : offsets[k + 1]]
            here[own] = True
            shared = np.zeros(len(sizes), np.int64)
            if len(own):
                shared[full] = np.add.reduceat(here[numbers], offsets[full], dtype=np.int64)
            here[own] = False
            return (shared > 0) & (100 * shared >= percent * (sizes + sizes[k] - shared))

        return links

    return linker


def near_duplicates(documents: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, and component_id, the smallest doc_id among its near-duplicates.

    Two documents are linked if the intersection of their sets holds at least ``percent`` (80 or more) of the union.
    """
    if percent < 80:
        raise ValueError("the signature distance covers similarities from 80 percent on")
    prints = materialize(fingerprints(documents, words_per_shingle))
    by_set = ["n_shingles", "set_sum", "set_mix"]
    sets = materialize(prints.where("n_shingles > 0 and doc_id is not null").groupBy(*by_set).agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature")))

    entries = sets.select("id", "signature").mapInArrow(_entries, "entry long, id long")
    shared = entries.groupBy("entry").agg(F.min("id").alias("group"), F.max("id").alias("last")).where("group < last").select("entry", "group")
    meeting = materialize(entries.join(shared, "entry").select("group", "id").distinct())
    near = links_within_groups(meeting.join(sets.select("id", "signature"), "id"), "signature", _near_signatures)
    clusters = materialize(connected_components(near).select(F.col("id").alias("doc_id"), F.col("component").alias("group")))

    @F.arrow_udf("array<long>")
    def full_sets(texts: pa.Array) -> pa.Array:
        found = [s.view(np.int64) for s in shingle_sets(texts, words_per_shingle)]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))

    members = documents.select("doc_id", "text").join(clusters, "doc_id").select("group", F.col("doc_id").alias("id"), full_sets("text").alias("shingles"))
    links = links_within_groups(members, "shingles", _similar_sets(percent), size_of=clusters.select("group"))
    components = connected_components(links)
    joined = prints.join(sets.select(*by_set, "id"), by_set, "left").join(components, "id", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
