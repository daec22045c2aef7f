"""Token counts under a published byte-level vocabulary, without the tokens themselves.

Each distinct piece of text is merged once: its bytes are a linked list of symbols, and a heap holds the adjacent pairs
that can merge.  The pair of lowest rank is taken again and again, the leftmost first, and its neighbours then form new
pairs.  Every merge makes one symbol of two, so the count is the number of bytes less the number of merges.  A count
is kept for later texts of the same task, in a table of bounded size.

Null and empty texts have no tokens.  A special token written in a text counts as one, as the tokenizers library counts it by default.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickstream.llm.byte_pairs import PIECE, BytePairs

#: Text up to the next white space; no piece of PIECE crosses the borders.
CHUNK = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
MAX_KNOWN = 500_000


class TokenCounts(dict[str, int]):
    """Number of tokens of each chunk of text and of its pieces, counted when first asked for."""

    def __init__(self, model: BytePairs):
        self.byte_ids = model.byte_ids.tolist()
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(model.merges.tolist())}
        self.merged = model.merges[:, 2].tolist()

    def __missing__(self, chunk: str) -> int:
        if len(self) >= MAX_KNOWN:
            self.clear()
        pieces = PIECE.findall(chunk)
        self[chunk] = count = self.count(chunk.encode()) if len(pieces) == 1 else sum(self[p] for p in pieces)
        return count

    def count(self, piece: bytes) -> int:
        """Merge pairs of neighbours until none is left to merge."""
        rank_of, symbols = self.ranks.get, [self.byte_ids[b] for b in piece]
        count = end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(rank, k) for k, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            right = after[left]
            if right == end or rank_of((symbols[left], symbols[right])) != rank:
                continue  # an earlier merge has used up this pair
            symbols[left], symbols[right] = merged, _ = self.merged[rank], None
            count -= 1
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (rank := rank_of((merged, symbols[following]))) is not None:
                    heapq.heappush(heap, (rank, left))
            preceding = before[left]
            if preceding >= 0 and (rank := rank_of((symbols[preceding], merged))) is not None:
                heapq.heappush(heap, (rank, preceding))
        return count


def token_count(model: BytePairs, text: Column) -> Column:
    """Number of tokens of each whole text."""
    special = re.compile("|".join(map(re.escape, sorted(model.special, key=len, reverse=True))) or "(?!)")
    known: TokenCounts | None = None

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        nonlocal known
        known = known or TokenCounts(model)
        counts = []
        for text in texts:
            plain = special.split(text.as_py() or "")
            counts.append(len(plain) - 1 + sum(sum(map(known.__getitem__, CHUNK.findall(part))) for part in plain))
        return pa.array(np.array(counts, np.int64))

    return count(text)
