"""Token counts, the filter audit and the Merkle manifest against brute-force versions, on made-up rows and whole jobs."""

import hashlib
import os
import random
import re
from itertools import permutations
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from clickstream.llm import jobs
from clickstream.llm.byte_pairs import BytePairs
from clickstream.llm.filter_audit import filter_audit
from clickstream.llm.merkle_manifest import merkle_proofs, proof_digest, root_from, row_digest
from clickstream.llm.token_counts import token_count

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, rank int, digest string, number int, part int"


def _frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "t", 1, "d", 2, 3) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)
    texts = ["", None, "word " * 130, "One two\nthree", "LOUD $ text", " ".join(map(str, range(120))), "x" * 5000, "a<|endoftext|>b  \n I'll aaaa ½²中文 \x1c\x85"]
    made = [(k, r.choice(texts), r.choice(["de", "en", None, ""]), r.choice(["b", "é", "a", None]), k % 7 or None) for k in range(300)]
    return made + [(400 + k, f"{' '.join(r.choices(['Ab', 'cd', 'E', 'fg|', 'h'], k=r.randint(90, 110)))}", "en", "big", 5) for k in range(300)]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The top digest and, for each node, the digests beside its path."""
    beside, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    beside[leaf] += [nodes[i] for i in run if i != k]
        nodes, below = [_sha("".join(nodes[i] for i in run)) for run in runs], [[x for i in run for x in below[i]] for run in runs]
    return nodes[0], beside


def _leaf(row):
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _proofs(rows):
    """Expected leaf, subroot, root and proof of (doc_id, source, lang, n_chars, text) rows."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = [[_leaf(r) for r in sorted(rows, key=lambda r: r[0]) if r[1] == s] for s in sources]
    ids = [[r[0] for r in sorted(rows, key=lambda r: r[0]) if r[1] == s] for s in sources]
    trees = [_tree(x) for x in leaves]
    root, above = _tree([top for top, _ in trees])
    return {i: (leaf, top, root, _sha("".join(own + upper))) for keys, some, (top, beside), upper in zip(ids, leaves, trees, above) for i, leaf, own in zip(keys, some, beside)}


def _found(documents):
    leaves = documents.select("doc_id", "source", row_digest(*[F.col(c) for c in COLUMNS]).alias("leaf"))
    proofs = merkle_proofs(leaves).select("*", proof_digest(F.col("path")).alias("proof"), root_from(F.col("leaf"), F.col("path")).alias("folded"))
    return [r.asDict() for r in proofs.drop("path").collect()]


def test_proofs_equal_a_plain_tree(spark, rows):
    found = _found(_frame(spark, rows))
    assert all(r["folded"] == r["root"] for r in found)
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found} == _proofs([(r[0], r[3], r[2], r[4], r[1]) for r in rows])


def test_proofs_of_trees_with_several_blocks(spark):
    many = [(k, "s" if k % 9 else "t", None, k, "text") for k in range(5000)]
    frame = spark.createDataFrame(many, "doc_id long, source string, lang string, n_chars long, text string")
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof"]) for r in _found(frame)} == _proofs(many)


def test_proofs_of_odd_tables(spark, rows):
    one = _found(_frame(spark, rows[:1]))[0]
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof"] == _sha("")
    repeated = _found(_frame(spark, [(None, None, None, None, None)] * 4 + [(1, "a", None, None, None)] * 3 + [(1, "b", None, None, None)]))
    assert len(repeated) == 8 and all(r["folded"] == r["root"] for r in repeated) and len({r["proof"] for r in repeated}) > 4
    assert _found(_frame(spark, rows).limit(0)) == []


def test_manifest_job_notices_lost_line_breaks(spark, rows, tmp_path):
    _frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.merkle_manifest_job(spark, str(tmp_path)).collect()
    lost = {r[0] for r in rows if "\n" in (r[1] or "") and crc32(str(r[0]).encode()) % 2 == 0}
    assert found[0].asDict().keys() == {"doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"}
    assert lost and {r["doc_id"] for r in found if not r["verified"]} == lost == {r["doc_id"] for r in found if r["folded_root"] != r["root"]}


def test_token_counts_equal_the_tokenizers_library(spark, rows, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, texts = tokenizers.Tokenizer.from_file(path), {r[0]: r[1] or "" for r in rows}
    expected = {i: (len(t.encode()), len(reference.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
    _frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.token_counts_job(spark, str(tmp_path), limit=100).collect()
    assert {tuple(r) for r in found} == {(i, size, count, count > 100) for i, (size, count) in expected.items()}
    assert _frame(spark, rows).limit(0).select(token_count(BytePairs.load(path), F.col("text"))).count() == 0


def _failed(text, is_copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search("[#$%&*|]", text), "E": is_copy}
    return {f for f, failed in fails.items() if failed}


def test_filter_audit_equals_applying_every_order(spark, rows):
    labels = [(r[0], r[0] % 2, r[0] % 3) for r in rows if r[0] % 5] + [(1, 0, None), (None, 1, 1)]
    marks, first, parts, expected = {i: (q == 1, t == 1) for i, q, t in labels[:-2]}, {}, {}, {}
    for i, text, *_ in rows:
        first.setdefault(text or "", i)
    for i, text, lang, *_ in rows:
        parts.setdefault(lang or "", []).append((_failed(text or "", first[text or ""] < i), *marks.get(i, (False, False))))
    for part, documents in parts.items():
        removed_by, steps = dict.fromkeys("ABCDE", 0), {}
        for order in map("".join, permutations("ABCDE")):
            left = documents
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                removed_by[f] += len(gone)
                steps[order, step] = (len(left), len(gone), sum(f in d[0] for d in documents) - len(gone), sum(d[0] == {f} for d in documents), sum(d[1] for d in gone), sum(d[2] for d in gone))
        expected |= {(part, order, step): (*counts, removed_by[order[step - 1]]) for (order, step), counts in steps.items()}
    frame = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit(_frame(spark, rows), frame).collect()
    assert found[0].asDict().keys() == {"part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected)


def test_filter_audit_of_odd_rows(spark, rows):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    copies = [(None, "same", None, None, None), (3, "same", None, None, None), (3, "same", None, None, None), (5, "same", None, None, None)]
    found = filter_audit(_frame(spark, copies), labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (found["kept"], found["removed"]) == (2, 2)  # both rows of the smallest id stay
    assert filter_audit(_frame(spark, rows).limit(0), labels).count() == 0
