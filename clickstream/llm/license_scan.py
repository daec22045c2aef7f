"""Licence notices in texts, by the names of licences and by similarity to templates.

Texts are normalised to lower-cased words of letters and digits, without articles and with one word for common synonyms.
Two kinds of notices are found:

- the name of a licence after words such as "under" or "terms of", after another licence and "or", or as a whole line;
- passages similar to a template.  The similarity is the Dice coefficient of the sets of word bigrams.  Compared are a
  text's lines, its paragraphs of several lines, and the windows of each template's length at every word.

Sets of sizes a and b reach a coefficient s only if they share at least s / (2 - s) times the size of either, so
most passages are ruled out by counting the bigrams that occur in templates.  Null and empty texts hold no notices; repeated
rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickstream.llm.decontamination import run_hashes
from clickstream.llm.license_wordings import AMBIGUOUS, NAMES, TEMPLATES
from clickstream.llm.textbytes import lower_case, prefix_hashes, span_hashes, text_blocks, word_spans

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: Words that are left out, and words that stand for others.
_LEFT_OUT = "the a an either version versions v ver international unported generic"
_SYNONYMS = {
    "licensed": "licenced released distributed relicensed redistributed sublicensed",
    "license": "licence", "1": "v1", "2": "v2", "3": "v3", "4": "v4",
}
WINDOWS_AT_ONCE = 1024


def _plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = _IN_WORD[data]
    plus = np.flatnonzero(data[1:] == ord("+")) + 1  # GPLv2+ is another licence than GPLv2
    inside[np.setdiff1d(plus[inside[plus - 1]], offsets)] = True
    starts, ends, _ = word_spans(data, offsets, inside)
    return span_hashes(prefix_hashes(lower_case(data)), starts, ends), starts


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _plain_words(data, np.array([0, len(data)]))[0]


_pairs = {int(h): 0 for h in _hashes(_LEFT_OUT)} | {int(h): int(_hashes(word)[0]) for word, others in _SYNONYMS.items() for h in _hashes(others)}
_FROM = np.array(sorted(_pairs), np.uint64)
_TO = np.array([_pairs[h] for h in sorted(_pairs)], np.uint64)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the normalised words in a block of texts."""
    hashes, starts = _plain_words(data, offsets)
    at = np.minimum(np.searchsorted(_FROM, hashes), len(_FROM) - 1)
    hashes = np.where(_FROM[at] == hashes, _TO[at], hashes)
    return hashes[hashes != 0], starts[hashes != 0]


def _words_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _words(data, np.array([0, len(data)]))[0]


class _Names:
    """Finds names of licences at given words."""

    def __init__(self, names: tuple[tuple[str, str], ...]) -> None:
        self.license: dict[tuple[int, ...], str] = {}
        for license, name in names:
            self.license.setdefault(tuple(_words_of(name).tolist()), license)
        self.ambiguous = {tuple(_words_of(name).tolist()) for name in AMBIGUOUS}
        self.first = np.unique(np.array([name[0] for name in self.license], np.uint64))
        self.longest = max(map(len, self.license))
        word = {w: _words_of(w)[0] for w in ("licensed", "under", "terms", "conditions", "of", "license", "identifier", "or", "and")}
        self.sure = [(word["licensed"], word["under"]), (word["license"], word["identifier"])]
        self.leads = [*self.sure, (word["terms"], word["of"]), (word["conditions"], word["of"]), (word["under"], word["of"])]
        self.under = word["under"]
        self.license_word, self.joins = word["license"], (word["or"], word["and"])

    def at(self, words: np.ndarray, start: int, end: int, sure: bool) -> tuple[str, int] | None:
        """Licence and end of the longest name that starts at a word."""
        run = tuple(words[start : min(end, start + self.longest)].tolist())
        for n in range(len(run), 0, -1):
            if run[:n] in self.license and (sure or run[:n] not in self.ambiguous):
                stop = start + n
                return self.license[run[:n]], stop + int(stop < end and words[stop] == self.license_word)
        return None

    def notices(self, words: np.ndarray, texts: np.ndarray, lines: np.ndarray) -> Iterator[tuple[int, int, str]]:
        """First word, end and licence; ``texts`` and ``lines`` hold the first words of each and the end."""
        named = np.flatnonzero(np.isin(words, self.first))
        line = np.searchsorted(lines, named, "right") - 1
        text_end = texts[np.searchsorted(texts, named, "right")]
        text_start = texts[np.searchsorted(texts, named, "right") - 1]
        before = [np.where(named - k >= text_start, words[named - k], 0) for k in (2, 1)]
        led = before[1] == self.under
        for a, b in self.leads:
            led |= (before[0] == a) & (before[1] == b)
        heads = named == lines[line]
        labelled = (named == lines[line] + 1) & (before[1] == self.license_word)
        for k in np.flatnonzero(led | heads | labelled).tolist():
            start, end = int(named[k]), int(text_end[k])
            sure = bool(labelled[k]) or (before[0][k], before[1][k]) in self.sure
            found = self.at(words, start, end, sure)
            if found is None or not led[k] and found[1] < lines[line[k] + 1]:
                continue
            yield start - int(led[k] or labelled[k]), found[1], found[0]
            while found[1] + 1 < end and words[found[1]] in self.joins:
                start = found[1] + 1
                found = self.at(words, start, end, sure)
                if found is None:
                    break
                yield start, found[1], found[0]


class _Templates:
    """Compares sets of word bigrams with those of templates."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float) -> None:
        self.licenses, self.least, grams, needed, lengths = [license for license, _ in templates], least, [], [], []
        for _, text in templates:
            parts = [_words_of(part) for part in text.split("*")]
            runs, marked = run_hashes(np.concatenate(parts), 2), np.repeat(np.arange(len(parts)) % 2 == 1, [len(p) for p in parts])
            grams.append(np.unique(runs))
            needed.append(np.unique(runs[marked[1:]]))
            lengths.append(len(marked))
        self.grams = np.unique(np.concatenate(grams))
        self.member, self.needed = (np.stack([np.isin(self.grams, own) for own in sets], 1).astype(np.float32) for sets in (grams, needed))
        self.sizes = self.member.sum(0)
        self.fewest = np.ceil(least / (2 - least) * self.sizes - 1e-6).astype(int)
        self.lengths = {n: [t for t, own in enumerate(lengths) if own == n] for n in sorted(set(lengths))}

    def best(self, runs: np.ndarray) -> Iterator[tuple[int, int, str, float]]:
        """Row, shared less other bigrams, licence and coefficient of each row of bigrams that is similar to a template."""
        runs = np.sort(runs, 1)
        own = 1 + (np.diff(runs, axis=1) != 0).sum(1)[:, None]
        at = np.minimum(np.searchsorted(self.grams, runs), len(self.grams) - 1)
        row, column = np.nonzero(self.grams[at] == runs)
        here = np.zeros((len(runs), len(self.grams)), np.float32)
        here[row, at[row, column]] = 1
        shared = (here @ self.member).astype(float)
        scores = 2 * shared / (own + self.sizes)
        similar = (scores >= self.least) & (here @ self.needed == self.needed.sum(0))
        gains = np.where(similar, 3 * shared - own - self.sizes, -np.inf)
        for k in np.flatnonzero(similar.any(1)).tolist():
            t = int(gains[k].argmax())
            yield k, int(gains[k, t]), self.licenses[t], float(scores[k, t])

    def notices(self, words: np.ndarray, texts: np.ndarray, first: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int, int, str, float]]:
        """First word, end, gain, licence and coefficient of similar passages and windows."""
        runs = run_hashes(words, 2)
        at = np.minimum(np.searchsorted(self.grams, runs), len(self.grams) - 1)
        spots = np.flatnonzero(self.grams[at] == runs)
        at = at[spots]
        known = np.searchsorted(spots, np.maximum(end - 1, first)) - np.searchsorted(spots, first)
        for k in np.flatnonzero(known >= self.fewest.min()).tolist():
            mine = np.unique(runs[first[k] : end[k] - 1])
            if known[k] * (2 - self.least) >= self.least * len(mine) - 1e-6:
                yield from ((int(first[k]), int(end[k]), *found[1:]) for found in self.best(mine[None]))
        for length, own in self.lengths.items():
            places = spots[self.member[:, own].any(1)[at]]
            fewest = self.fewest[own].min()
            close = np.flatnonzero(places[fewest - 1 :] - places[: max(len(places) - fewest + 1, 0)] <= length - 2)
            starts = np.unique(np.concatenate([np.zeros(0, int), *(np.arange(places[k + fewest - 1] - length + 2, places[k] + 1) for k in close.tolist())]))
            starts = starts[(starts >= 0) & (starts + length <= len(words))]
            starts = starts[starts + length <= texts[np.searchsorted(texts, starts, "right")]] if len(starts) else starts
            for k in range(0, len(starts), WINDOWS_AT_ONCE):
                part = starts[k : k + WINDOWS_AT_ONCE]
                for row, *found in self.best(runs[part[:, None] + np.arange(length - 1)]):
                    yield int(part[row]), int(part[row]) + length, *found


def _passages(texts: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every line with words and of every paragraph of several lines."""
    full = np.flatnonzero(np.diff(lines))
    new = (np.diff(full, prepend=-2) > 1) | np.isin(lines[full], texts)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(full)) - 1
    heads, tails = full[heads[tails > heads]], full[tails[tails > heads]]
    return np.concatenate([lines[full], lines[heads]]), np.concatenate([lines[full + 1], lines[tails + 1]])


def license_notices(documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Per notice: doc_id, license, score (the Dice coefficient, 1 for a name) and line, where it starts.

    Of overlapping notices, the one with the most bigrams in common with its template counts, less those that only one has.
    """
    by_name, by_template = _Names(NAMES), _Templates(templates, least)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, doc_ids = [], batch["doc_id"].to_pylist()
            for row, data, offsets in text_blocks(batch["text"]):
                words, starts = _words(data, offsets)
                breaks = np.flatnonzero(data == ord("\n")) + 1
                texts, lines = np.searchsorted(starts, offsets), np.searchsorted(starts, np.union1d(offsets, breaks))
                if not len(words):
                    continue
                notices = [(a - b + 1, a, b, license, 1.0) for a, b, license in by_name.notices(words, texts, np.unique(lines))]
                notices += [(-gain, a, b, license, score) for a, b, gain, license, score in by_template.notices(words, texts, *_passages(texts, lines))]
                free = np.ones(len(words), bool)
                for _, a, b, license, score in sorted(notices, key=lambda n: (n[0], -n[4], n[1] - n[2], n[1])):
                    if free[a:b].all():
                        free[a:b] = False
                        text = int(np.searchsorted(offsets, starts[a], "right")) - 1
                        line = 1 + int(np.searchsorted(breaks, starts[a], "right") - np.searchsorted(breaks, offsets[text], "right"))
                        found.append({"doc_id": doc_ids[row + text], "license": license, "score": score, "line": line})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("score", pa.float64()), ("line", pa.int64())]))

    return documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, license string, score double, line long")
