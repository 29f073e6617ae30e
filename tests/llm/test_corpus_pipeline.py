"""The stages of the corpus pipeline, on small made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, source string, text string, n_chars long"
QUESTION = "If Anna buys 12 red apples for 30 cents each how much money does Anna spend at the old market in total"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module", autouse=True)
def vocabularies():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")


def write_tables(spark, folder, texts):
    rows = [(doc_id, source, text, None if text is None else len(text)) for doc_id, source, text in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_or_changes_what_it_should(spark, work_dir):
    copied = words(50, 100)
    # The password is made up for the test.
    leaking = words(60, 50) + " password = hunter42x9 " + words(61, 50)
    made = [(i, "ab"[i % 2], words(i, 80)) for i in range(20)]
    made += [(30, "a", None), (31, None, ""), (32, "b", "too few words"), (33, "a", "the same five words again " * 30)]
    made += [(40, "a", copied), (41, "b", copied), (42, None, copied.replace(copied.split()[0], "changed", 1))]
    made += [(50, "a", words(51, 40) + " " + QUESTION), (60, "b", leaking)]
    write_tables(spark, work_dir, made)

    docs, left = spark.read.parquet(f"{work_dir}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, work_dir).checkpoint()
        left[name] = {r.doc_id for r in docs.collect()}
        assert name == "source mix" or docs.columns == columns
        if name == "secrets":
            hidden = {r.doc_id: r for r in docs.collect()}
    plain = set(range(20))
    assert left["quality rules"] == plain | {40, 41, 42, 50, 60}
    assert left["near duplicates"] == plain | {40, 50, 60}
    assert left["benchmark leaks"] == left["secrets"] == plain | {40, 60}
    assert "hunter42x9" not in hidden[60].text and hidden[60].n_chars == len(hidden[60].text)
    assert all(hidden[i].text == text for i, _, text in made if i in plain)
    assert left["source mix"] <= left["secrets"]
    assert {r.doc_id for r in corpus_pipeline.run(spark, work_dir).collect()} == left["source mix"]


def test_an_empty_table_gives_an_empty_mix(spark, work_dir):
    write_tables(spark, work_dir, [])
    assert corpus_pipeline.run(spark, work_dir).count() == 0
