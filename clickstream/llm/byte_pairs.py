"""Byte-pair encoding and decoding with a published byte-level vocabulary.

Texts are cut into the vocabulary's pieces, and each distinct piece is encoded once for a block of texts.  An
index maps every mergeable pair of symbols to all its positions in the block.  Pairs are merged in ascending
rank, each at all its positions together, and the index then gains the pairs that the merge has made.  That gives what
merging each piece on its own would give, for one pass over the ranks in use.

Null and empty texts have no tokens.  Special tokens written in a text get their own ids, as the tokenizers library
does by default.  Decoding restores the exact text; bytes that are no valid UTF-8 become replacement characters.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The pattern that byte-level vocabularies of this family split texts by.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACES = "\t-\r \x85\xa0  -     　"
#: Coarser pieces, at white space only; no piece of PIECE crosses their borders.
_CHUNK = re.compile(f" ?[^{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
_BLOCK_CHARS = 3_000_000
_MAX_CACHED = 200_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: itself if it prints, else the next one from 256 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printing)]
    return {chr(b): b for b in printing} | {chr(256 + k): b for k, b in enumerate(others)}


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


@dataclass(frozen=True)
class BytePairs:
    byte_ids: np.ndarray
    pair_keys: np.ndarray  # sorted; left id * 2**32 + right id
    pair_ranks: np.ndarray
    merges: np.ndarray  # by rank: left, right and merged id
    token_bytes: pa.Array
    special: dict[str, int]

    @staticmethod
    def load(path: str | Path) -> BytePairs:
        """Read a vocabulary file of the tokenizers library with a byte-level BPE model."""
        content = json.loads(Path(path).read_text(encoding="utf-8"))
        vocabulary, letters = content["model"]["vocab"], _byte_letters()
        added = content.get("added_tokens", [])
        if content["model"]["type"] != "BPE" or content["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only byte-level BPE without normalizer and with plain special tokens is supported")
        pairs = [p.split(" ") if isinstance(p, str) else p for p in content["model"]["merges"]]
        merges = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], np.int64)
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys)
        special = {t["content"]: t["id"] for t in added}
        tokens = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if t not in special} | {i: t.encode() for t, i in special.items()}
        return BytePairs(
            np.array([vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]),
            keys[order], order, merges, pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary()), special,
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 if it never merges."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and the offsets of each piece's ids."""
        offsets = np.cumsum([0, *map(len, pieces)])
        symbols = self.byte_ids.astype(np.int32)[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, len(symbols) + 1, dtype=np.int32), np.arange(-1, len(symbols) - 1, dtype=np.int32)
        after[offsets[1:][offsets[1:] > 0] - 1] = -1
        before[offsets[:-1][offsets[:-1] < len(symbols)]] = -1
        positions_of: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(positions: np.ndarray) -> None:
            ranks = self._ranks(symbols[positions], symbols[after[positions]])
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)] if len(ranks) else [0]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                rank = int(ranks[start])
                if rank not in positions_of:
                    positions_of[rank] = []
                    heapq.heappush(active, rank)
                positions_of[rank].append(positions[start:end])

        enter(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            found = positions_of.pop(rank)
            at = np.sort(np.concatenate(found))
            at = at[np.diff(at, prepend=-1) > 0]
            at = at[(symbols[at] == left) & (after[at] >= 0)]
            at = at[symbols[after[at]] == right]
            if left == right and len(at) > 1:  # in a run such as aaa, take every second pair from its start
                starts = np.concatenate([[True], after[at[:-1]] != at[1:]])
                run = np.flatnonzero(starts)[np.cumsum(starts) - 1]
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            symbols[at], symbols[gone], after[at] = merged, -1, following
            before[following[following >= 0]] = at[following >= 0]
            preceding = before[at]
            enter(np.concatenate([preceding[preceding >= 0], at[following >= 0]]))
        alive = symbols >= 0
        return symbols[alive], np.concatenate([[0], np.cumsum(alive)])[offsets]

    def encode(self, text: Column) -> Column:
        """Token ids of each whole text, as an array column."""
        return F.arrow_udf(self._encoder(), "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """The text of each array of token ids; null for null."""
        return F.arrow_udf(self._decoder(), "string")(ids)

    def encode_and_decode(self, text: Column) -> Column:
        """Struct of the token ids of each whole text and the text decoded from them, in one pass."""

        def both(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

        encode, decode = self._encoder(), self._decoder()
        return F.arrow_udf(both, "struct<ids: array<int>, decoded: string>")(text)

    def _encoder(self) -> Callable[[pa.Array], pa.Array]:
        numbers = _Numbers()  # of the chunks met so far in this task
        tokens = pa.array([], pa.list_(pa.int32()))  # of each chunk, by its number
        splitter = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

        def chunks_of(text: str) -> list[str]:
            if splitter and any(s in text for s in self.special):
                return [c for part in splitter.split(text) for c in ([part] if part in self.special else _CHUNK.findall(part))]
            return _CHUNK.findall(text)

        def learn(chunks: list[str]) -> pa.Array:
            pieces, numbered, ends = _Numbers(), [], [0]
            for chunk in chunks:
                if chunk.isalpha() or chunk[0] == " " and chunk[1:].isalpha():
                    numbered.append(pieces[chunk])  # letters alone are one piece
                else:
                    numbered.extend(map(pieces.__getitem__, [chunk] if chunk in self.special else PIECE.findall(chunk)))
                ends.append(len(numbered))
            ids, offsets = self.encode_pieces([b"" if p in self.special else p.encode() for p in pieces])
            encoded = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            special = [k for k, p in enumerate(pieces) if p in self.special] if splitter else []
            if special:
                own = pa.array([[self.special[p]] for p in pieces if p in self.special], encoded.type)
                where = np.arange(len(pieces))
                where[special] = len(pieces) + np.arange(len(special))
                encoded = pa.concat_arrays([encoded, own]).take(pa.array(where))
            taken = encoded.take(pa.array(numbered, pa.int32()))
            return pa.ListArray.from_arrays(pa.array(taken.offsets.to_numpy()[ends], pa.int32()), taken.values)

        def encode_block(texts: list[str]) -> pa.Array:
            nonlocal tokens
            if len(numbers) > _MAX_CACHED:
                numbers.clear()
                tokens = tokens[:0]
            known = len(numbers)
            found = [np.fromiter(map(numbers.__getitem__, chunks_of(t)), np.int32) for t in texts]
            if len(numbers) > known:
                tokens = pa.concat_arrays([tokens, learn(list(islice(numbers, known, None)))])
            taken = tokens.take(pa.array(np.concatenate(found)))
            return pa.ListArray.from_arrays(pa.array(taken.offsets.to_numpy()[np.cumsum([0, *map(len, found)])], pa.int32()), taken.values)

        def encoded(texts: pa.Array) -> pa.Array:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
            cuts, done = [0], 0
            while cuts[-1] < len(texts):
                cuts.append(max(cuts[-1] + 1, int(np.searchsorted(sizes, done + _BLOCK_CHARS, "right"))))
                done = sizes[cuts[-1] - 1]
            blocks = [encode_block(pc.fill_null(texts[a:b], "").to_pylist()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            return pa.concat_arrays(blocks) if blocks else pa.array([], pa.list_(pa.int32()))

        return encoded

    def _decoder(self) -> Callable[[pa.Array], pa.Array]:
        def decoded(ids: pa.Array) -> pa.Array:
            texts = []
            for row in range(0, len(ids), 500):
                some = ids[row : row + 500]
                joined = self.token_bytes.take(some.flatten())
                ends = joined.buffers()[1]
                ends = np.frombuffer(ends, np.int64)[: len(joined) + 1] if ends is not None and len(joined) else np.zeros(1, np.int64)
                data = joined.buffers()[2].to_pybytes() if len(joined) else b""
                cuts = ends[np.cumsum([0, *pc.fill_null(pc.list_value_length(some), 0).to_pylist()])]
                texts += [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            return pc.if_else(ids.is_null(), None, pa.array(texts, pa.string()))

        return decoded
