"""Quality, toxicity and language models on small made-up texts, by held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickstream.llm.boosted_trees import fit_boosted_trees, fit_isotonic
from clickstream.llm.language import train_language
from clickstream.llm.quality import GOOD_SCORE, fit_pairwise, pair_groups, train_quality
from clickstream.llm.samples import bounded_sample, is_held_out
from clickstream.llm.toxicity import TOXIC_SCORE, train_toxicity

WORDS = {"en": "the house and river with many small birds over there".split(), "de": "das haus und der fluss mit vielen kleinen vögeln dort".split()}
SCHEMA = "doc_id long, text string, lang string, quality int, toxic int, features int, weight string"


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: poor ones shout and repeat, toxic ones insult; extra columns clash with internal names."""
    random.seed(4)
    rows = []
    for k in range(600):
        lang = ("en", "de")[k % 2]
        words = [random.choice(WORDS[lang]) for _ in range(random.randint(20, 60))]
        poor, toxic = k % 5 == 0, k % 7 == 0
        if toxic:
            words[3:3] = ["you", random.choice(["Nitwit", "n1twit", "blockhead"])]
        text = " ".join(f"{w.upper()}!!" for w in words[:5] * 6) if poor else " ".join(words) + "."
        rows.append((k, text, lang, int(not poor), int(toxic), 1, "x"))
    rows += [(1000, None, "en", None, None, 1, "x"), (1001, "", None, 1, 0, 1, "x"), (1002, "12 34", "en", 1, None, 1, "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(("train", "label", "cut"), [(train_quality, "quality", GOOD_SCORE), (train_toxicity, "toxic", TOXIC_SCORE)])
def test_classifier_is_right_on_held_out_documents(spark, labelled, train, label, cut):
    model = train(labelled, labelled.where(~is_held_out(F.col("doc_id"))))
    scored = labelled.select("doc_id", label, is_held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score")).toPandas()
    held = scored[scored.held_out & scored[label].notna() & (scored.doc_id < 1000)]
    assert len(held) > 100 and ((held.score >= cut) == held[label].astype(bool)).mean() > 0.95
    assert scored.score.between(0, 1).all()
    untrained = train(labelled, labelled.limit(0))
    assert labelled.select(untrained.score(F.col("text")).alias("s")).where("s between 0 and 1").count() == labelled.count()


def test_quality_learns_from_every_labelled_document(spark):
    """Made-up feature rows: a few poor ones among many good ones are compared with all of them."""
    rows = spark.range(30_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 1000 != 0).alias("good"),
        F.array(*[(F.xxhash64("id", F.lit(k)) % 100 / 100 + F.when(F.col("id") % 1000 == 0, 0.0).otherwise(3.0 * (k == 0))).cast("float") for k in range(15)]).alias("features"),
    )
    groups = pair_groups(rows).select(F.size("good").alias("good"), F.size("poor").alias("poor")).collect()
    assert len(groups) > 5 and sum(g["good"] for g in groups) == 29_970 and {g["poor"] for g in groups} == {30}
    model = fit_pairwise(rows)
    strengths = rows.select("good", model.strength_column(F.col("features")).alias("s"))
    assert strengths.where((F.col("s") >= model.threshold) != F.col("good")).count() == 0


def test_language_is_right_on_held_out_documents(spark, labelled):
    found = train_language(labelled.where(~is_held_out(F.col("doc_id")))).predict(F.col("text"))
    rows = labelled.select("doc_id", "lang", is_held_out(F.col("doc_id")).alias("held_out"), found.alias("f")).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 1000]
    assert np.mean([r["f"]["language"] == r["lang"] for r in held]) > 0.95
    assert all(tuple(r["f"]) == ("und", 0.0, True) for r in rows if r["doc_id"] >= 1000)
    nothing = train_language(labelled.limit(0)).predict(F.col("text"))
    assert labelled.select(nothing["language"].alias("l")).distinct().collect()[0][0] == "und"


def test_guesses_are_rejected(spark, labelled):
    noise = [(2000 + k, " ".join("".join(random.Random(9 * k + w).choices("qxzjkvwy", k=5)) for w in range(9)), random.Random(k).choice(("en", "de"))) for k in range(600)]
    rows = labelled.select("doc_id", "text", "lang").where("doc_id < 1000").union(spark.createDataFrame(noise, "doc_id long, text string, lang string"))
    found = train_language(rows.where("doc_id % 4 < 2")).predict(F.col("text"))
    tested = rows.where("doc_id % 4 >= 2").select("doc_id", found["rejected"].cast("int").alias("rejected")).toPandas()
    rejected = tested.groupby(tested["doc_id"] >= 2000)["rejected"].mean()
    assert rejected[False] < 0.05 and rejected[True] > 0.6
    everything = labelled.select(train_language(labelled, accepted_accuracy=1.01).predict(F.col("text"))["rejected"].alias("r")).distinct().collect()
    assert [r["r"] for r in everything] == [True]


def test_every_language_is_learned(spark):
    """A hundred and twenty made-up languages, each with an alphabet of three letters of its own."""
    letters = [chr(0x4E00 + k) for k in range(360)]
    rows = [(20 * k + n, " ".join("".join(random.Random(100 * k + n + w).choices(letters[3 * k : 3 * k + 3], k=4)) for w in range(12)), f"x{k}") for k in range(120) for n in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = documents.select("lang", train_language(documents).predict(F.col("text"))["language"].alias("found")).collect()
    assert len({r["found"] for r in found}) > 100 and np.mean([r["lang"] == r["found"] for r in found]) > 0.8


def test_sample_is_bounded_and_weighted(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 10 == 0, "a").otherwise("b").alias("label"))
    found = {r["label"]: r for r in bounded_sample(rows, "id", "label", 1000).groupBy("label").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).collect()}
    assert 850 < found["a"]["n"] < 1150 and 850 < found["b"]["n"] < 1150
    assert abs(found["b"]["w"] - 18_000) < 2500


def test_trees_and_isotonic_curve():
    random_rows = np.random.default_rng(1)
    x = random_rows.uniform(-1, 1, (2000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    trees = fit_boosted_trees(x, y, np.ones(2000))
    assert ((trees.margin(x) > 0) == y).mean() > 0.97
    knots, chances = fit_isotonic(np.array([3.0, 1.0, 2.0, 4.0]), np.array([0.0, 0.0, 1.0, 1.0]), np.ones(4))
    assert (np.diff(knots) >= 0).all() and (np.diff(chances) >= 0).all() and chances.tolist() == [0, 0, 0.5, 0.5, 1, 1]
