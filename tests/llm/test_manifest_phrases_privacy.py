"""The dataset manifest, phrase mining and the search for personal data, each against a plain version of itself."""

from __future__ import annotations

import hashlib
import os
import random
import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import kilowatch.llm
from kilowatch.llm import collocations, merkle, personal_data, queries


def sha(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_manifest(rows, altered):
    """Build the whole tree in one place: {key: (leaf, subroot, root, proof, folded)}."""
    def leaf(row):
        return sha("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)

    paths = {r[0]: [] for r in rows}

    def reduce(nodes):
        while len(nodes) > 1:
            above = []
            for i in range(0, len(nodes), 8):
                run = nodes[i : i + 8]
                for at, (_, keys) in enumerate(run):
                    for key in keys:
                        paths[key].append(([d for d, _ in run[:at]], [d for d, _ in run[at + 1 :]]))
                above.append((sha(d for d, _ in run), [k for _, keys in run for k in keys]))
            nodes = above
        return nodes[0]

    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[2], []).append((leaf(row), [row[0]]))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: reduce(groups[g]) for g in order}
    root = reduce([tops[g] for g in order])[0]
    out = {}
    for row in rows:
        node = leaf(altered(row))
        for before, after in paths[row[0]]:
            node = sha([*before, node, *after])
        out[row[0]] = (leaf(row), tops[row[2]][0], root, sha(s for b, a in paths[row[0]] for s in b + a), node)
    return out


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest_equals_a_tree_built_in_one_place(spark, levels):
    # Made-up rows: groups of 1, 8, 9 and several hundred rows, a null group, null and non-ASCII fields.
    langs = ["en"] * 300 + ["de"] * 9 + ["fr"] * 8 + ["é"] + [None] * 70
    rows = [(7 * i, None if i % 11 == 0 else f"Tëxt {i}", lang, None if i % 5 else "web") for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("leaf", F.lit("extra")).repartition(5)
    fields = {c: F.col(c) for c in ("doc_id", "text", "lang", "source")}
    later = fields | {"text": F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))}
    got = {r.key: tuple(r)[1:] for r in merkle.manifest(docs, fields, later, levels=levels).collect()}
    want = plain_manifest(rows, lambda r: (r[0], r[1].lower() if r[1] and r[0] % 2 == 0 else r[1], *r[2:]))
    assert got == want
    changed = {r[0] for r in rows if r[1] and r[0] % 2 == 0}
    assert {k for k, v in got.items() if v[4] != v[2]} == changed


def test_manifest_of_repeated_and_missing_keys(spark):
    rows = [(None, "a", "en"), (None, "a", "en"), (None, "b", "en"), (3, "c", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    fields = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    got = merkle.manifest(docs, fields, fields).collect()
    assert len(got) == 4 and all(r.folded == r.root == r.subroot for r in got)
    assert merkle.manifest(docs.limit(0), fields, fields).count() == 0


def phrases_by_sql(docs_path: str, most: int):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{docs_path}'")
    sql = (Path(kilowatch.llm.__file__).parent / "collocations.sql").read_text()
    return sorted(con.sql(sql.replace("<= 2000", f"<= {most}")).fetchall())


@pytest.mark.parametrize("most", [2000, 15])
def test_phrases_equal_those_of_a_full_count(spark, odd, most):
    path = os.path.join(odd, "documents.parquet")
    got = sorted(map(tuple, collocations.best_phrases(spark.read.parquet(path), most).collect()))
    assert got == phrases_by_sql(path, most)


def test_phrases_with_ties_overlaps_and_falling_floors(spark, scratch):
    # Made-up texts: many equal scores, a phrase of one repeated word, stops of every kind, null texts and languages.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(12)] + ["Ab", "ab", "é|", "x"]
    rows = [(i, rng.choice([None, "en"]), rng.choice([None, "", "no no no no. no"] + [" ".join(rng.choices(words, k=40)) + rng.choice(".;\n\x0b")] * 6)) for i in range(150)]
    rows += [(500 + i, "en", f"p{i % 9} q{i % 9} r{i % 9}, \t p{i % 9}  q{i % 9}") for i in range(180)]
    path = os.path.join(scratch, "docs")
    spark.createDataFrame(rows, "doc_id long, lang string, text string").coalesce(1).write.parquet(path)
    for most in (3, 10, 300):
        got = sorted(map(tuple, collocations.best_phrases(spark.read.parquet(path), most).collect()))
        assert got == phrases_by_sql(f"{path}/*.parquet", most)
    assert collocations.best_phrases(spark.read.parquet(path).limit(0)).count() == 0


# The four formats as one would write them for one text at a time.
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str | None) -> dict[str, list[tuple[int, int]]]:
    return {k: [m.span() for m in re.finditer(p, text or "") if holds(k, m.group())] for k, p in FORMATS.items()}


def test_checked_formats_equal_a_search_text_by_text(spark):
    # Made-up texts out of fragments that touch, overlap or just miss a format.
    rng = random.Random(11)
    parts = ["a@b.c", "x.y@h-1.example", "@", ".", "_", " ", "-", "+", "é😀", "1.2.3.4", "300.1.1.1", "0255.0.0.1", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+44 (20) 7946 0958", "+1", "9", "12345678", "word", "\n", "(", ")"]
    texts = [None, "", "4" * 5000, "a." * 3000 + "@", "a@b" + ".c" * 20000, "1.2.3.4 " * 1500]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("masked", F.lit(1))
    found = personal_data.personal_spans(docs, ["doc_id"]).select("doc.doc_id", *FORMATS).collect()
    assert len(found) == len(texts)
    for row in found:
        assert {k: [(s.start, s.end) for s in row[k]] for k in FORMATS} == plain_spans(texts[row.doc_id]), texts[row.doc_id][:200]


def test_judged_spans_find_keys_that_nothing_announces(spark):
    # Made-up credentials: two thirds follow a name that the rules know, the others stand alone and are never learned from.
    rng = random.Random(3)

    def key():
        return "".join(rng.choices("0123456789abcdef", k=32))

    plain = "ordinary sentences mention version2 or chapter12 and paragraph 204 without anything confidential"
    secrets = {i: key() for i in range(600)}
    texts = {i: f"{plain} {'password=' if i % 3 else 'ééé '}{s} {plain}" for i, s in secrets.items()}
    rows = [*texts.items(), *[(1000 + i, plain) for i in range(300)]]
    found = personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    got = {r.doc_id: [texts.get(r.doc_id, plain)[s.start : s.end] for s in r.secret] for r in found.select("doc.doc_id", "secret").collect()}
    alone = [i for i in secrets if i % 3 == 0]
    assert sum(got[i] == [secrets[i]] for i in alone) >= 0.9 * len(alone)
    assert not any(got[1000 + i] for i in range(300))


def test_every_document_teaches(spark):
    # Made-up credentials.
    docs = spark.range(7000).select(F.concat(F.lit("password=abc12345x"), "id").alias("text"))
    learned = personal_data.examples(docs).where("kind = 'secret' and label = 1")
    assert learned.agg(F.sum("weight")).first()[0] == 2 * 7000  # with and without what stands around


def test_redaction_and_queries_on_odd_tables(spark, odd):
    docs = spark.createDataFrame([(1, "é mail a.b@c.de or 10.0.0.1")], "doc_id long, text string")
    found = personal_data.personal_spans(docs).select(personal_data.redacted(F.col("doc.text"), list(FORMATS)).alias("text")).first()
    assert found.text == "é mail ******** or ********"
    assert personal_data.personal_spans(docs.limit(0)).count() == 0
    n = spark.read.parquet(f"{odd}/documents.parquet").count()
    manifest = queries.dataset_manifest(spark, odd)
    assert manifest.count() == n and manifest.where("verified").count() < n
    assert queries.personal_data_spans(spark, odd).count() == n
