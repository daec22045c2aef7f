"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its 3- and 4-byte subwords, hashed to a fixed number of buckets; a linear
softmax over that mean names the language.  Both are trained together by stochastic gradient descent in numpy
on a sample of every language.  Rows kept aside set the softmax's temperature and the confidence below which a
language is rejected as a mere guess.

Texts that are null or hold no letter are ``und`` with score 0 and rejected, and so is everything if no language was learned.
Whole texts are read, without a shuffle, and repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.llm.samples import bounded_sample
from clickstream.llm.textbytes import IS_SPACE, text_blocks

UNDETERMINED = "und"
BUCKETS = 1 << 12

_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[65:91] += 32
_PLAIN[:65][~np.isin(np.arange(65), [39])] = 32  # digits and punctuation read as word ends
_PLAIN[IS_SPACE] = 32


def subword_counts(texts: pa.Array) -> np.ndarray:
    """Share of each bucket among the subwords of each text; texts shorter than a subword have zeros."""
    shares, row = np.zeros((len(texts), BUCKETS), np.float32), 0
    for row, data, offsets in text_blocks(texts):
        plain = _PLAIN[data]
        grams = (plain[:-2] << 16) | (plain[1:-1] << 8) | plain[2:]
        longer = (grams[:-1] << np.uint32(8)) | plain[3:]
        buckets = [((g + salt) * np.uint32(0x9E3779B1)) >> np.uint32(20) for g, salt in ((grams, np.uint32(1 << 31)), (longer, np.uint32(0)))]
        for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            if b - a > 2:
                counts = np.bincount(buckets[0][a : b - 2], minlength=BUCKETS) + np.bincount(buckets[1][a : b - 3], minlength=BUCKETS)
                shares[row + k] = counts / counts.sum()
    return shares


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # buckets x languages: the embeddings times the softmax weights
    temperature: float
    least_confidence: float

    def chances(self, shares: np.ndarray) -> np.ndarray:
        logits = shares @ self.table / self.temperature
        chances = np.exp(logits - logits.max(1, keepdims=True))
        return chances / chances.sum(1, keepdims=True)

    def predict(self, text: Column) -> Column:
        """Struct of language, score, and whether the language is rejected, for each whole text."""
        names = np.array([*self.languages, UNDETERMINED], object)

        @F.arrow_udf("struct<language: string, score: double>")
        def predicted(texts: pa.Array) -> pa.Array:
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for start in range(0, len(texts) if self.languages else 0, 512):
                chances = self.chances(subword_counts(texts[start : start + 512]))
                here = slice(start, start + len(chances))
                best[here], score[here] = chances.argmax(1), chances.max(1)
            return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["language", "score"])

        found = predicted(text)
        readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        score = F.when(readable, found["score"]).otherwise(0.0)
        rejected = (score < self.least_confidence) | (score == 0)
        return F.struct(F.when(readable, found["language"]).otherwise(UNDETERMINED).alias("language"), score.alias("score"), rejected.alias("rejected"))


def train_language(documents: DataFrame, per_language: int = 800, width: int = 16, epochs: int = 12, accepted_accuracy: float = 0.99) -> LanguageModel:
    """Train on about ``per_language`` documents of each language at most.

    ``documents`` has doc_id, text and lang.  Languages are rejected below the least confidence at which
    ``accepted_accuracy`` of the accepted texts kept aside are right.
    """
    sample = bounded_sample(documents.select("doc_id", "lang").where("text is not null"), "doc_id", "lang", per_language)

    @F.arrow_udf("struct<buckets: array<int>, shares: array<float>>")
    def sparse(texts: pa.Array) -> pa.Array:
        columns, lists = [[], []], [0]
        for start in range(0, len(texts), 512):
            shares = subword_counts(texts[start : start + 512])
            rows, buckets = np.nonzero(shares)
            columns[0].append(buckets.astype(np.int32))
            columns[1].append(shares[rows, buckets])
            lists.extend(lists[-1] + np.cumsum(np.bincount(rows, minlength=len(shares))))
        joined = [np.concatenate(c) if c else np.zeros(0, t) for c, t in zip(columns, (np.int32, np.float32), strict=True)]
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(c)) for c in joined], ["buckets", "shares"])

    rows = (
        documents.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "lang")), "doc_id")
        .select("doc_id", "lang", sparse("text").alias("subwords")).select("doc_id", "lang", "subwords.*").toPandas().sort_values("doc_id")
    )
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), 1.0, 0.0)
    goal = np.searchsorted(languages, rows["lang"].to_numpy(str))
    cells = list(zip(rows["buckets"], rows["shares"], strict=True))

    def dense(which: np.ndarray) -> np.ndarray:
        out = np.zeros((len(which), BUCKETS), np.float32)
        for k, i in enumerate(which):
            out[k, cells[i][0]] = cells[i][1]
        return out

    random = np.random.default_rng(5)
    aside = np.arange(len(goal)) % 5 == 4
    train, kept = np.flatnonzero(~aside), np.flatnonzero(aside if aside.any() else ~aside)
    embeddings, weights = random.normal(0, 0.1, (BUCKETS, width)).astype(np.float32), np.zeros((width, len(languages)), np.float32)
    per_epoch = range(0, len(train), 16)
    for epoch in range(max(epochs, 400 // len(per_epoch))):
        random.shuffle(train)
        rate = 8.0 / (1 + epoch / 4)
        for start in per_epoch:
            some = train[start : start + 16]
            x = dense(some)
            mean = x @ embeddings
            logits = mean @ weights
            chances = np.exp(logits - logits.max(1, keepdims=True))
            off = chances / chances.sum(1, keepdims=True)
            off[np.arange(len(some)), goal[some]] -= 1
            off /= len(some)
            embeddings, weights = embeddings - 20 * rate * (x.T @ (off @ weights.T)), weights - rate * (mean.T @ off)
    model = LanguageModel(languages, embeddings @ weights, 1.0, 0.0)
    shares = dense(kept)

    def loss(temperature: float) -> float:
        chances = LanguageModel(languages, model.table, temperature, 0.0).chances(shares)
        return -np.log(chances[np.arange(len(kept)), goal[kept]] + 1e-12).mean()

    temperature = min(np.geomspace(0.05, 20, 40), key=loss)
    model = LanguageModel(languages, model.table, float(temperature), 0.0)
    chances = model.chances(shares)
    order = np.argsort(-chances.max(1))
    right = (chances.argmax(1) == goal[kept])[order]
    enough = np.flatnonzero(np.cumsum(right) / np.arange(1, len(right) + 1) >= accepted_accuracy)
    least = chances.max(1)[order][enough[-1]] if len(enough) else 1.01
    return LanguageModel(languages, model.table, float(temperature), float(least))
