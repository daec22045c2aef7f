"""The corpus pipeline on small made-up documents: odd ids, repeated rows, leaks, credentials and poor texts."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline

VOCABULARY = [f"{a}{b}" for a in ("riv", "stone", "clo", "lam", "sev", "win", "har", "mea") for b in ("er", "ing", "ud", "ow", "en")]
ITEM = " ".join(random.Random(7777).choices(VOCABULARY, k=40))


def _prose(seed, words=60):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents = [(k, _prose(k) if k % 3 else "BUY NOW!! $$$ " * 20) for k in range(300)]
    documents += [(None, f"{_prose(900)} {ITEM}"), (None, _prose(901)), (7001, ITEM), (7001, _prose(902)), (7002, _prose(903)), (7002, _prose(903)), (7003, None), (7003, "")]
    documents += [(7004, f"{_prose(904)} token=abcdefghijkl0123"), (None, f"{_prose(905)} token=abcdefghijkl0123")]
    rows = spark.createDataFrame([(*d, "en", "web", 1, "x", 2) for d in documents], "doc_id long, text string, lang string, source string, n_chars long, document string, row int")
    rows.write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k % 3 > 0), 0) for k in range(300)] + [(None, 1, 1), (5, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (None, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _stage(spark, tables, name, documents=None):
    documents = spark.read.parquet(f"{tables}/documents.parquet") if documents is None else documents
    found = dict(corpus_pipeline.STAGES)[name](spark, documents, tables)
    assert name == "tokens" or found.columns == documents.columns
    return found


def _texts(found):
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)


def test_poor_texts_go(spark, tables):
    kept = [i for i, _ in _texts(_stage(spark, tables, "quality"))]
    assert {i for i in kept if i is not None and i < 300} == {i for i in range(300) if i % 3}


def test_leaks_go_by_row_and_not_by_id(spark, tables):
    before, after = _texts(spark.read.parquet(f"{tables}/documents.parquet")), _texts(_stage(spark, tables, "decontamination"))
    assert after == [(i, t) for i, t in before if ITEM not in (t or "")] and (7001, _prose(902)) in after


def test_secrets_are_masked_in_every_row(spark, tables):
    before, after = _texts(spark.read.parquet(f"{tables}/documents.parquet")), _texts(_stage(spark, tables, "secrets"))
    assert after == sorted([(i, t and t.replace("token=abcdefghijkl0123", "[secret]")) for i, t in before], key=str)


def test_every_row_is_tokenized(spark, tables):
    found = _stage(spark, tables, "tokens").collect()
    assert len(found) == 310 and all(r["restored"] for r in found)
    assert sorted(r["n_tokens"] for r in found if r["doc_id"] == 7003) == [0, 0]


@pytest.mark.parametrize("name", ["quality", "near duplicates", "decontamination", "tokens"])
def test_workers_get_few_texts_at_a_time(spark, tables, name):
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    _stage(spark, tables, name)
    sizes = spark.range(0, 3000, numPartitions=1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
    assert [r["n"] for r in sizes.collect()] == [1000] * 3


def test_stages_take_empty_tables(spark, tables):
    nothing = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, _ in corpus_pipeline.STAGES:
        assert _stage(spark, tables, name, nothing).count() == 0


def test_whole_pipeline(spark, tables):
    found = corpus_pipeline.run(spark, tables).collect()
    ids = [r["doc_id"] for r in found]
    assert all(r["restored"] for r in found) and ids.count(7001) == 1 and ids.count(7002) == 1 and ids.count(None) == 2
    assert {i for i in ids if i is not None and i < 300} == {i for i in range(300) if i % 3}
