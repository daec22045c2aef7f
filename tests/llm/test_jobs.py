"""Every column of the jobs whose results are digests, against plain versions over a whole table and its odd copy."""

import hashlib
import os
import re

import duckdb
import numpy as np
import pytest

from clickstream.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _rows(found):
    return sorted(tuple(r) for r in found.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return data_root / request.param


@pytest.fixture(scope="module")
def texts(tables):
    """(doc_id, text) in order of doc_id."""
    return [(i, t or "") for i, t in duckdb.connect().execute(f"SELECT doc_id, text FROM '{tables}/documents.parquet' ORDER BY 1").fetchall()]


def test_repeated_passages(spark, tables, texts):
    seen, expected = set(), []
    for i, text in texts:
        data = text.encode()
        gone = np.zeros(len(data) + 1, bool)
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                gone[start : start + 100] = True
            seen.add(string)
        runs = int(np.count_nonzero(gone & ~np.roll(gone, 1)))
        expected.append((i, len(data), int(gone.sum()), runs, _sha(bytes(np.frombuffer(data, np.uint8)[~gone[:-1]]))))
    found = jobs.repeated_passages_job(spark, str(tables))
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] and _rows(found) == expected


def test_near_duplicates(spark, tables, texts):
    sets = {}
    for i, text in texts:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text))
        sets[i] = frozenset(tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))) if words else frozenset()
    holders, component = {}, {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i, own in sets.items():
        for j in {j for shingle in own for j in holders.get(shingle, ())}:
            if 100 * len(own & sets[j]) >= 80 * len(own | sets[j]):
                a, b = sorted((root(i), root(j)))
                component[b] = a
        for shingle in own:
            holders.setdefault(shingle, []).append(i)
    found = jobs.near_duplicates_job(spark, str(tables))
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert _rows(found) == [(i, len(s), root(i), root(i) == i) for i, s in sets.items()]


def test_nearest_neighbours(spark, tables):
    vectors = {i: v for i, v in duckdb.connect().execute(f"SELECT vec_id, embedding FROM '{tables}/embeddings.parquet' ORDER BY 1").fetchall() if v and None not in v and np.isfinite(v).all() and any(v)}
    ids, matrix, hits = np.array(list(vectors)), np.array(list(vectors.values()), float), 0
    found = jobs.nearest_neighbours_job(spark, str(tables))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    by_query = {}
    for query, rank, other, score in _rows(found):
        by_query.setdefault(query, []).append((rank, other, score))
    assert by_query.keys() == {i for i in vectors if i % 100 == 0}
    for query, rows in by_query.items():
        distance = np.sqrt(((matrix - np.array(vectors[query], float)) ** 2).sum(1))
        best = [int(i) for i in ids[np.lexsort((ids, distance))] if i != query][:10]
        assert [r for r, *_ in rows] == list(range(1, len(best) + 1))
        assert np.allclose([s for *_, s in rows], [distance[ids == i][0] for _, i, _ in rows], rtol=1e-12)
        assert [(s, i) for _, i, s in rows] == sorted((s, i) for _, i, s in rows)
        hits += len({i for _, i, _ in rows} & set(best))
    assert hits >= 0.9 * sum(map(len, by_query.values()))


def test_secrets(spark, tables, texts):
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = (("assign", assign, 1, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16))
    found = {r["doc_id"]: r for r in jobs.secrets_job(spark, str(tables)).collect()}
    assert len(found) == len(texts)
    for i, text in texts:
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, rule, group, least) in enumerate(kinds) for m in rule.finditer(text) if len(m.group(group)) >= least]
        written = [s for *_, s in sorted(spans)]
        assert (found[i]["n_assign"], found[i]["n_access"], found[i]["n_hex"]) == tuple(sum(k == n for _, k, _ in spans) for n in range(3))
        assert found[i]["base_sha256"] == _sha(",".join(written)) and set(written) <= set(found[i]["spans"].split(",")) | {""}


def test_byte_pair_tokens(spark, tables, texts):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for (i, _), encoded in zip(texts, reference.encode_batch([t for _, t in texts], add_special_tokens=False)):
        expected.append((i, len(encoded.ids), _sha(",".join(map(str, encoded.ids))), _sha(reference.decode(encoded.ids, skip_special_tokens=False))))
    found = jobs.byte_pair_tokens_job(spark, str(tables))
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] and _rows(found) == expected
