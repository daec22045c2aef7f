"""Documents that repeat passages of a benchmark, found by greedy string tiling.

Texts are compared as lower-cased words of letters and digits.  In scripts that put no spaces between words, such as Chinese,
Japanese and Thai, each character counts as a word.  A document and a benchmark item that share a run of five
words are tiled: the longest common run of unmarked words becomes a tile and is marked in both, again and again, until no
run of five is left.  Running Karp-Rabin hashes find the runs of each length.  The share of the item's words under tiles
does not depend on their order, so reordered passages are caught too.

The benchmark is read in blocks of bounded size, each sent to all tasks; documents are never shuffled.  Items of fewer than
five words cannot be told from chance and never match.  Null and empty texts match nothing.  Repeated rows get equal
results, and rows with a null id are scanned like others.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.llm.textbytes import byte_powers, lower_case, mix, prefix_hashes, span_hashes, text_blocks, word_spans
from clickstream.workspace import materialize

SEED_WORDS = 5
BLOCK_CHARACTERS = 20_000_000
MATCHES = "doc_id long, item_id long, coverage double, tiles array<struct<item_word: int, document_word: int, words: int>>"

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: First and last characters of scripts without spaces between words: Thai and Lao, Burmese, Khmer, Tai, Javanese, Japanese and Chinese.
_UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0x3005, 0x3007), (0x3021, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F))
_BETWEEN_WORDS, _INSIDE_WORD, _WHOLE_WORD = range(3)
#: What each character is; the last entry stands for the rarer Chinese ones from 0x20000 on.
_KINDS = np.array([_BETWEEN_WORDS if unicodedata.category(chr(c))[0] in "PSZ" or c in (0x200B, 0xFEFF) else _INSIDE_WORD for c in range(0x20000)] + [_WHOLE_WORD], np.uint8)
for _first, _last in _UNSPACED:
    _KINDS[_first : _last + 1][_KINDS[_first : _last + 1] == _INSIDE_WORD] = _WHOLE_WORD


def _spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and offsets of each text's words."""
    inside, heads = _IN_WORD[data], np.flatnonzero(data >= 0xC0)
    if not len(heads):
        return word_spans(data, offsets, inside)
    sizes = 2 + (data[heads] >= 0xE0) + (data[heads] >= 0xF0)
    codes = data[heads].astype(np.int64) & (0x7F >> sizes)
    for k in (1, 2, 3):
        longer = sizes > k
        codes[longer] = codes[longer] << 6 | data[heads[longer] + k] & 0x3F
    kinds = _KINDS[np.minimum(codes, 0x20000)]
    for k in range(4):
        inside[heads[(kinds == _BETWEEN_WORDS) & (sizes > k)] + k] = False
    whole = kinds == _WHOLE_WORD
    starts, ends, _ = word_spans(data, np.unique(np.concatenate([offsets, heads[whole], (heads + sizes)[whole]])), inside)
    return starts, ends, np.searchsorted(starts, offsets)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and starts of the words in a block of texts, and the offsets of each text's words."""
    starts, ends, words = _spans(data, offsets)
    return span_hashes(prefix_hashes(lower_case(data)), starts, ends), starts, words


def text_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of texts: hashes of its words, and the offsets of each text's words."""
    for _, data, offsets in text_blocks(texts):
        hashes, _, words = words_of(data, offsets)
        yield hashes, words


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of every run of ``length`` words."""
    powers, inverses = byte_powers(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[:-1], out=total[1:])
    starts = max(len(words) - length + 1, 0)
    return mix((total[length:] - total[:starts]) * inverses[:starts]) if starts else np.zeros(0, np.uint64)


def _free_runs(free: np.ndarray, length: int) -> np.ndarray:
    """For every start: whether ``length`` words from there are unmarked."""
    total = np.concatenate([[0], np.cumsum(free)])
    return total[length:] - total[: len(total) - length] == length


def greedy_tiles(item: np.ndarray, document: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Tiles (item word, document word, words), longest first; none overlap in either text."""
    tiles, free = [], [np.ones(len(item), bool), np.ones(len(document), bool)]
    length = min(len(item), len(document))
    while length >= least:
        whole = [_free_runs(f, length) for f in free]
        hashes = [run_hashes(words, length) for words in (item, document)]
        shared = np.intersect1d(hashes[0][whole[0]], hashes[1][whole[1]])
        if not len(shared):
            # Without a common run of this length, try half of it and come back up to the longest.
            low, high = least - 1, length
            while high - low > 1:
                middle = (low + high) // 2
                some = [run_hashes(w, middle)[_free_runs(f, middle)] for w, f in zip((item, document), free, strict=True)]
                low, high = (middle, high) if np.isin(*some).any() else (low, middle)
            length = low
            continue
        places: dict[int, list[int]] = {}
        for at in np.flatnonzero(whole[1] & np.isin(hashes[1], shared)).tolist():
            places.setdefault(int(hashes[1][at]), []).append(at)
        for start in np.flatnonzero(whole[0] & np.isin(hashes[0], shared)).tolist():
            for at in places.get(int(hashes[0][start]), ()):
                if free[0][start : start + length].all() and free[1][at : at + length].all():
                    free[0][start : start + length] = free[1][at : at + length] = False
                    tiles.append((start, at, length))
                    break
        length -= 1
    return tiles


def _match_block(documents: DataFrame, items: pa.Table, least_coverage: float) -> DataFrame:
    words = [w[a:b] for w, ends in text_words(items["text"].combine_chunks()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    ids = items["item_id"].to_pylist()
    seeds = [run_hashes(w, SEED_WORDS) for w in words]
    of_item = np.repeat(np.arange(len(words)), [len(s) for s in seeds])
    in_item = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(s)) for s in seeds]])
    seeds = np.concatenate([np.zeros(0, np.uint64), *seeds])
    order = np.argsort(seeds, kind="stable")
    seeds, of_item, in_item = seeds[order], of_item[order], in_item[order]
    heads = np.zeros(1 << 20, bool)
    heads[seeds >> np.uint64(44)] = True

    def matches(document: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, float, list[tuple[int, int, int]]]]:
        first, last = np.searchsorted(seeds, hashes, "left"), np.searchsorted(seeds, hashes, "right")
        entries = np.unique(np.concatenate([np.arange(a, b) for a, b in set(zip(first.tolist(), last.tolist(), strict=True))]))
        for item in np.unique(of_item[entries]).tolist():
            own = entries[of_item[entries] == item]
            covered = np.zeros(len(words[item]), bool)
            covered[(in_item[own][:, None] + np.arange(SEED_WORDS)).ravel()] = True
            if covered.mean() < least_coverage:
                continue  # tiles cannot cover more than the shared seeds do
            near = np.unique((at[np.isin(hashes, seeds[own])][:, None] + np.arange(SEED_WORDS)).ravel())
            gaps = np.diff(near, prepend=near[0]) > 1  # a word that occurs nowhere stands for what is left out
            positions = np.insert(near, np.flatnonzero(gaps), -1)
            kept = np.where(positions < 0, np.uint64(0), document[positions])
            tiles = [(a, int(positions[b]), n) for a, b, n in greedy_tiles(words[item], kept)]
            coverage = sum(n for *_, n in tiles) / len(words[item])
            if coverage >= least_coverage:
                yield ids[item], coverage, tiles

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, row, doc_ids = [], 0, batch["doc_id"].to_pylist()
            for hashes, ends in text_words(batch["text"]):
                runs = run_hashes(hashes, SEED_WORDS)
                hits = np.flatnonzero(heads[runs >> np.uint64(44)])
                hits = hits[np.isin(runs[hits], seeds)]
                hits = hits[np.searchsorted(ends, hits, "right") == np.searchsorted(ends, hits + SEED_WORDS - 1, "right")]  # within one text
                cuts = np.searchsorted(hits, ends)
                for k in np.flatnonzero(np.diff(cuts)).tolist():
                    own = hits[cuts[k] : cuts[k + 1]]
                    for item, coverage, tiles in matches(hashes[ends[k] : ends[k + 1]], own - ends[k], runs[own]):
                        found.append({"doc_id": doc_ids[row + k], "item_id": item, "coverage": coverage, "tiles": [dict(zip(("item_word", "document_word", "words"), t, strict=True)) for t in tiles]})
                row += len(ends) - 1
            tile = pa.struct([("item_word", pa.int32()), ("document_word", pa.int32()), ("words", pa.int32())])
            yield pa.RecordBatch.from_pylist(found, pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(tile))]))

    return documents.select("doc_id", "text").mapInArrow(scan, MATCHES)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, least_coverage: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item of whose words at least that share lies under tiles.

    ``benchmark`` has item_id and text.  It is read block by block, and the matches of each of several blocks are saved
    before the next is read, so the driver and the tasks hold at most about ``BLOCK_CHARACTERS`` of it at once.
    """
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    blocks = int(benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // BLOCK_CHARACTERS + 1
    parts = [benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b) for b in range(blocks)]
    matches = (_match_block(documents, part.orderBy("item_id", "text").toArrow(), least_coverage) for part in parts)
    return reduce(DataFrame.union, matches if blocks == 1 else map(materialize, matches))
