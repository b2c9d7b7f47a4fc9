"""The corpus pipeline over small tables made up for the test: nulls, empty texts, copies and benchmark passages."""

from __future__ import annotations

import random

import corpus_pipeline
from kilowatch.llm import quality

WORDS = "river stone light carry window garden seven copper morning letter bridge quiet paper summer orange".split()


def test_each_stage_takes_out_what_it_should(spark, scratch):
    rng = random.Random(1)

    def prose(n: int) -> str:
        return " ".join(rng.choices(WORDS, k=n)) + "."

    question = " ".join(f"question{i}" for i in range(20))
    passage = prose(60)
    # Made-up texts: harmless prose is good, texts full of an invented insult are toxic.
    texts = {i: prose(80) for i in range(300)} | {1000 + i: f"{prose(20)} GRUMBLE!! grumble {prose(20)} GRUMBLE!!" for i in range(200)}
    texts |= {2000: f"{question} {prose(30)}", 2001: texts[5], 2002: f"{passage} {prose(60)}", 2003: f"{prose(70)} {passage}", 2004: None, 2005: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 1000), int(i >= 1000)) for i in texts if i < 2000] + [(None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def letters(text: str) -> str:
        """Without the spaces and word ends that the vocabulary puts in."""
        return text.replace("</w>", "").replace(" ", "")

    found = {r.doc_id: letters(r.decoded) for r in corpus_pipeline.run(spark, scratch).collect()}
    assert len(set(range(300)) & set(found)) >= 295  # clean documents stay
    assert not set(range(1000, 1200)) & set(found)  # toxic ones go
    assert 2000 not in found  # holds a benchmark item
    assert len({5, 2001} & set(found)) == 1  # one of two copies
    assert letters(passage) in found[2002] and letters(passage) not in found[2003]  # a passage stays where it came first


def test_documents_without_labels_or_text_are_kept(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, "text", "c"), (1, None, "a")], "doc_id long, text string, keep string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))
