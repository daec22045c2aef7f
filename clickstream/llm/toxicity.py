"""Toxicity by gradient-boosted trees over dense features of a text.

The features are the density of words from a lexicon, how near second-person words stand to them, and the
rates of capitals, punctuation and obfuscated spellings.  Isotonic regression turns the trees' margin into a
probability.  The lexicon is learned too: word stems of 4 to 8 bytes that labelled toxic texts hold much more often
than clean ones, in any language, with look-alike characters (``1d10t``, ``tr@sh``) folded to letters.

Training uses a bounded sample of labelled documents.  Scoring is a column expression over whole texts,
without a shuffle.  Null and empty texts are scored from features that are all zero.  Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.llm.boosted_trees import BoostedTrees, fit_boosted_trees, fit_isotonic
from clickstream.llm.quality import feature_column
from clickstream.llm.samples import bounded_sample
from clickstream.llm.textbytes import IS_SPACE, lower_case, per_text, text_blocks, word_spans

#: A probability of at least this marks a toxic text.
TOXIC_SCORE = 0.3
STEM_LENGTHS = range(4, 9)
MAX_LEXICON = 4_000
N_FEATURES = 13

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine ihr euch euer sie tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros"
).split()

_FOLDED = np.arange(256, dtype=np.uint8)
for _looks, _letter in ("0o", "1i", "3e", "4a", "5s", "7t", "@a", "$s"):
    _FOLDED[ord(_looks)] = ord(_letter)
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), ord("@"), ord("$"), *range(128, 256)]] = True
_IS_LETTER = _IN_WORD.copy()
_IS_LETTER[[*range(48, 58), ord("@"), ord("$")]] = False


def _first_bytes(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first 8 bytes of each word as one number; shorter words end in zeros."""
    packed, last = np.zeros(len(starts), np.uint64), len(folded) - 1
    for k in range(8):
        byte = np.where(starts + k < ends, folded[np.minimum(starts + k, last)], 0) if last >= 0 else 0
        packed |= np.asarray(byte, np.uint64) << np.uint64(56 - 8 * k)
    return packed


def _stem_of(packed: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` bytes; a word without so many gives itself, padded."""
    return packed & np.uint64((2**64 - 1) >> (64 - 8 * length) << (64 - 8 * length))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    folded = _FOLDED[lower_case(data)]
    starts, ends, words = word_spans(data, offsets, _IN_WORD[data])
    return starts, ends, words, _first_bytes(folded, starts, ends)


_SECOND_PERSON_KEYS = np.sort(np.array([int.from_bytes(w.encode()[:8].ljust(8, b"\0"), "big") for w in SECOND_PERSON], np.uint64))


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def toxicity_features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of dense features for each text; ``lexicon`` holds sorted stems."""
    rows = [np.zeros((0, N_FEATURES), np.float32)]
    heads = np.zeros(1 << 16, bool)  # most words are ruled out by a hash of their first 4 bytes
    hashed = lambda stems: ((stems >> np.uint64(32)) * np.uint64(0x9E3779B1) >> np.uint64(16)) & np.uint64(0xFFFF)
    heads[hashed(lexicon)] = True
    for _, data, offsets in text_blocks(texts):
        starts, ends, words, packed = _words(data, offsets)
        n_bytes, n_words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(words), 1)
        hit, maybe = np.zeros(len(packed), bool), np.flatnonzero(heads[hashed(packed)])
        for length in STEM_LENGTHS:
            hit[maybe] |= _is_in(_stem_of(packed[maybe], length), lexicon)
        hits, near = np.flatnonzero(hit), np.zeros(len(packed))
        addressed = np.flatnonzero(_is_in(packed, _SECOND_PERSON_KEYS))
        if len(hits) and len(addressed):
            text_of = np.searchsorted(words, np.arange(len(packed)), "right")
            after = np.searchsorted(addressed, hits)
            for other in (addressed[np.maximum(after - 1, 0)], addressed[np.minimum(after, len(addressed) - 1)]):
                close = np.where(text_of[other] == text_of[hits], 1 / (1 + np.abs(other - hits)), 0)
                near[hits] = np.maximum(near[hits], close)
        letters = per_text(_IS_LETTER[data].astype(np.int8), offsets)
        in_letters = np.concatenate([[0], np.cumsum(_IS_LETTER[data])])
        n_letters = in_letters[ends] - in_letters[starts]
        n_hits = per_text(hit, words)
        rate = lambda mask: per_text(mask, offsets) / n_bytes
        again = np.zeros(len(data), bool)
        again[2:] = (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & ~IS_SPACE[data[2:]]
        rows.append(np.column_stack([
            n_hits / n_words,
            np.log1p(n_hits),
            per_text(near, words) / np.maximum(n_hits, 1),
            per_text(_is_in(packed, _SECOND_PERSON_KEYS), words) / n_words,
            rate((data >= 65) & (data <= 90)),
            rate((data == ord("!")) | (data == ord("?"))),
            rate((data == ord(".")) | (data == ord(","))),
            rate((data >= 33) & ~_IN_WORD[data]),
            per_text((n_letters > 0) & (n_letters < ends - starts), words) / n_words,
            rate(again),
            letters / n_bytes,
            rate(data >= 128),
            np.log1p(np.diff(words)),
        ]).astype(np.float32))
    return np.concatenate(rows)


def learn_lexicon(rows: DataFrame, min_evidence: float = 12.0, max_stems: int = MAX_LEXICON) -> np.ndarray:
    """Sorted stems that toxic texts favour, judged by a likelihood ratio over document counts.

    ``rows`` has text and toxic.  Stems are counted once for each text and added up within a batch before Spark
    groups them; at most ``max_stems`` reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, stems, of = np.asarray(batch["toxic"]) == 1, [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
            for first, data, offsets in text_blocks(batch["text"]):
                _, _, words, packed = _words(data, offsets)
                for k, (a, b) in enumerate(zip(words[:-1], words[1:], strict=True)):
                    own = np.unique(np.concatenate([_stem_of(packed[a:b], length) for length in STEM_LENGTHS]))
                    stems.append(own)
                    of.append(np.full(len(own), toxic[first + k]))
            distinct, where = np.unique(np.concatenate(stems), return_inverse=True)
            found = np.bincount(where, np.concatenate(of), len(distinct)).astype(np.int64)
            yield pa.record_batch([distinct.view(np.int64), found, np.bincount(where, minlength=len(distinct))], ["stem", "toxic", "all"])

    totals = rows.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    if not totals["toxic"] or totals["toxic"] == totals["all"]:
        return np.zeros(0, np.uint64)
    share = totals["toxic"] / totals["all"]
    hits, clean = F.col("toxic"), F.col("all") - F.col("toxic")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / (F.col("all") * expected))).otherwise(0.0)
    found = (
        rows.select("text", "toxic").mapInArrow(count, "stem long, toxic long, all long")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
        .where(hits / F.col("all") > share + 0.6 * (1 - share))
        .withColumn("evidence", part(hits, share) + part(clean, 1 - share))
        .where(F.col("evidence") >= min_evidence)
        .orderBy(F.desc("evidence"), "stem").limit(max_stems).toPandas()
    )
    return np.sort(found["stem"].to_numpy(np.int64).view(np.uint64))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: np.ndarray
    trees: BoostedTrees
    knots: np.ndarray
    chances: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        margin = self.trees.margin(features)
        calibrated = np.interp(margin, self.knots, self.chances)
        return 0.999 * calibrated + 0.001 / (1 + np.exp(-margin))  # keeps the order within flat parts

    def score(self, text: Column) -> Column:
        """Probability that each whole text is toxic."""

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            return pa.array(self.probability(toxicity_features(texts, self.lexicon)))

        return scores(text)


def train_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = 6_000) -> ToxicityModel:
    """Train on about ``per_label`` labelled documents of each class at most.

    ``documents`` has doc_id and text, ``labels`` has doc_id and toxic (1 or 0; null is left out).  Every
    fourth sampled row is kept from the lexicon and the trees and calibrates them.  Without labels, every score is near 0.
    """
    sample = bounded_sample(labels.select("doc_id", "toxic"), "doc_id", "toxic", per_label, max_labels=2)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    aside = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(4)) == 3
    lexicon = learn_lexicon(rows.where(~aside))
    features = feature_column(lambda texts: toxicity_features(texts, lexicon), F.col("text"))
    found = rows.select("doc_id", "toxic", "weight", aside.alias("aside"), features.alias("features")).toPandas().sort_values("doc_id")
    x = np.array(found["features"].tolist(), float).reshape(len(found), N_FEATURES)
    y, weights = found["toxic"].to_numpy(float), found["weight"].to_numpy(float)
    aside = found["aside"].to_numpy(bool)
    if aside.all():
        x, y, weights, aside = np.zeros((1, N_FEATURES)), np.zeros(1), np.ones(1), np.zeros(1, bool)
    trees = fit_boosted_trees(x[~aside], y[~aside], weights[~aside])
    if not aside.any():
        aside = ~aside
    return ToxicityModel(lexicon, trees, *fit_isotonic(trees.margin(x[aside]), y[aside], weights[aside]))
