"""Every text operator on odd rows: null ids and texts, repeated rows and ids, clashing columns, empty tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

from clickstream.llm.byte_pairs import BytePairs
from clickstream.llm.decontamination import benchmark_matches
from clickstream.llm.license_scan import license_notices
from clickstream.llm.near_duplicates import near_duplicates
from clickstream.llm.repeated_passages import RepeatIndex
from clickstream.llm.secret_scan import with_secrets
from corpus_pipeline import keep_one_of_each

WORDS = [random.Random(8).choice(("river", "stone", "cloud", "lamp", "seven")) + str(k) for k in range(60)]
PASSAGE = " ".join(WORDS)


@pytest.fixture(scope="module")
def odd(spark):
    notice = "\nReleased under the MIT License.\n"
    texts = [(None, PASSAGE), (None, None), (1, PASSAGE), (1, PASSAGE), (2, f"Short.{notice}"), (2, f"Other text. {PASSAGE}{notice}"), (2, ""), (3, PASSAGE[:150]), (4, None)]
    schema = "doc_id long, text string, new string, repeat int, signature string, document string, group string"
    return spark.createDataFrame([(*t, "a", 1, "b", "c", None) for t in texts], schema)


def _counts(found):
    return {r["doc_id"]: r["count"] for r in found.groupBy("doc_id").count().collect()}


def test_each_row_gets_a_result(odd):
    rows = {None: 2, 1: 2, 2: 3, 3: 1, 4: 1}
    assert _counts(near_duplicates(odd)) == rows
    assert _counts(with_secrets(odd).select("document.doc_id")) == rows
    tokens = BytePairs.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(F.col("text"))
    assert _counts(odd.select("doc_id", tokens.alias("tokens")).where("tokens is not null")) == rows


def test_each_row_is_scanned(spark, odd):
    benchmark = spark.createDataFrame([(None, PASSAGE, 1), (7, PASSAGE, 1), (8, None, 1)], "item_id long, text string, doc_id int")
    assert _counts(benchmark_matches(odd, benchmark)) == {None: 2, 1: 4, 2: 2}
    assert _counts(license_notices(odd)) == {2: 2}
    assert license_notices(odd.limit(0)).count() == 0


def test_one_row_of_each_group_is_kept(spark, odd):
    other = " ".join(reversed(WORDS))
    more = spark.createDataFrame([(None, other), (None, other), (1, f"{other} end"), (None, "alone"), (4, None)], "doc_id long, text string")
    kept = keep_one_of_each(spark, odd.select("doc_id", "text").union(more), "").collect()
    texts = [(1, PASSAGE), (1, f"{other} end"), (2, "Short.\nReleased under the MIT License.\n"), (2, ""), (3, PASSAGE[:150]), (4, None), (None, None), (None, "alone")]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, texts))


def test_rows_of_one_id_and_different_texts_are_told_apart(odd):
    found = RepeatIndex().remove_repeats(odd, keep=False).collect()
    kept = sorted((r["doc_id"], r["n_bytes"], bytes(r["kept"]).decode()) for r in found)
    notice = "\nReleased under the MIT License.\n"
    assert kept == sorted([
        (1, len(PASSAGE), PASSAGE), (1, len(PASSAGE), PASSAGE), (2, 6 + len(notice), f"Short.{notice}"), (2, 0, ""),
        (2, 12 + len(PASSAGE) + len(notice), f"Other text. {notice}"), (3, 150, ""), (4, 0, ""),
    ])
