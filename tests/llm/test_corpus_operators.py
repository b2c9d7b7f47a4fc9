"""Corpus operators against brute-force versions, on small rows made up for the tests.

The rows include null and empty texts, repeated rows and keys, characters beyond ASCII, control characters, and
columns named like those that the operators add.
"""

from __future__ import annotations

import gc
import re
import time
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from kilowatch.llm import bpe, decontaminate, fingerprints, html_text, passages, ppm, quality, shards, simhash, token_files
from kilowatch.llm.components import connected_components
from kilowatch.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, spans int"
WORDS = "river stone light carry window garden seven copper morning letter bridge quiet paper summer orange".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


SHARED = prose(99, 30)
TEXTS = [
    (5, f"{prose(1, 40)} {SHARED} {prose(2, 20)}"),
    (3, f"{prose(3, 10)} {SHARED}. {prose(4, 60)}"),
    (9, f"{prose(1, 40)} {SHARED} {prose(2, 20)}"),
    (9, f"{prose(1, 40)} {SHARED} {prose(2, 20)}"),
    (None, f"Άσος ΟΔΟΣ, It's 42 é <|endoftext|> x\x1fy {SHARED}"),
    (7, None),
    (8, ""),
    (1, "  \n\t "),
    (2, "ab" * 3000),
    (4, "one"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "other", 1) for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def tokenizer() -> Tokenizer:
    found = Tokenizer.from_file(tokenizer_file())
    found.no_truncation()
    found.no_padding()
    return found


def test_ids_and_decoded_text_equal_the_tokenizer_library(docs, no_docs):
    reference = tokenizer()
    ids = [reference.encode(t or "", add_special_tokens=False).ids for _, t in TEXTS]
    expected = Counter((i, tuple(x), reference.decode(x, skip_special_tokens=False)) for (i, _), x in zip(TEXTS, ids, strict=True))
    found = bpe.decode_ids(bpe.encode_texts(docs, tokenizer_file()), tokenizer_file())
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in found.collect()) == expected
    assert bpe.encode_texts(no_docs, tokenizer_file()).count() == 0


def test_workers_hold_no_words_after_encoding(spark, docs):
    bpe.encode_texts(docs.repartition(8), tokenizer_file()).collect()

    def held(batches):
        for _ in batches:
            known = [len(x) for x in gc.get_objects() if isinstance(x, bpe.Remembered)]
            yield pa.RecordBatch.from_pydict({"words": pa.array([sum(known)], pa.int64())})

    assert {r.words for r in spark.range(0, 16, 1, 8).mapInArrow(held, "words long").collect()} == {0}


def test_a_full_memory_keeps_what_was_used_lately():
    asked = []
    known = bpe.Remembered(lambda key: asked.append(key) or b"ids", 4)
    for word in ["often", "a", "often", "b", "often", "c", "often", "d", "often"]:
        assert known[word] == b"ids"
    assert asked.count("often") == 1 and len(known) + len(known.older) <= 4


def test_token_files_give_back_every_document(spark, docs, no_docs, scratch):
    token_files.write_token_files(docs, tokenizer_file(), f"{scratch}/ids", 2)
    rows = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    reference = tokenizer()
    ids = [np.array([*reference.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for _, t in TEXTS]
    assert Counter((r.key, r.n_tokens, r.ids_crc32) for r in rows) == Counter((i, len(x), crc32(x.tobytes())) for (i, _), x in zip(TEXTS, ids, strict=True))
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.key for r in rows] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    stored = [token_files.Shard(r.asDict()) for r in spark.read.parquet(f"{scratch}/ids").collect()]
    assert [s.get(4).tolist() for s in stored if s.get(4) is not None] == [ids[-1].tolist()]
    assert all(s.get(12345) is None for s in stored)
    assert token_files.token_file_directory(no_docs, tokenizer_file(), 2).count() == 0


class Recorder:
    """A tokenizer that notes the lines it is given."""

    def __init__(self, found: Tokenizer):
        self.found, self.lines = found, []

    def encode_batch(self, lines: list[str], **options):
        self.lines += lines
        return self.found.encode_batch(lines, **options)

    def encode_batch_fast(self, texts: list[str], **options):
        return self.found.encode_batch_fast(texts, **options)


def test_known_words_with_other_punctuation_are_not_encoded_again():
    encoder = token_files.WordIds(Path(tokenizer_file()).read_text(), 2)
    encoder.documents(["river stone"])
    encoder.tokenizer = recorder = Recorder(encoder.tokenizer)
    texts = ["river, (stone) river.stone!", "It'S stone's 'river' <\u0338river a<\u0338 \u0130! x\u00b2. \u0416, .'s", "river"]
    expected = [np.array(x.ids, "<u2").tobytes() for x in tokenizer().encode_batch(texts, add_special_tokens=False)]
    assert encoder.documents(texts[:1]) == expected[:1]
    assert recorder.lines and not any("river" in line or "stone" in line for line in recorder.lines)
    assert encoder.documents(texts) == expected


def test_known_words_with_capitals_are_not_encoded_again():
    encoder = token_files.WordIds(Path(tokenizer_file()).read_text(), 2)
    encoder.documents(["river stone"])
    encoder.tokenizer = recorder = Recorder(encoder.tokenizer)
    texts = ["River STONE. rIVER", "\u00c9t\u00c9 E\u0301 \u0130I \u03a3A\u03a3 <|ENDOFTEXT|> River", "a<|endoftext|>B It'S", None, "\u03a3A\u03a3 I'LL \u212a"]
    expected = [np.array(x.ids, "<u2").tobytes() for x in tokenizer().encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert encoder.documents(texts[:1]) == expected[:1]
    assert not any("river" in line.lower() or "stone" in line.lower() for line in recorder.lines)
    assert encoder.documents(texts) == expected


def test_perfect_hash_is_minimal():
    numbers = token_files.mix(np.arange(5000, dtype=np.uint64), 0)
    assert sorted(token_files.PerfectHash.build(numbers).slots(numbers)) == list(range(5000))


def test_benchmark_passages_are_found(spark, docs, no_docs):
    items = [(1, SHARED), (1, SHARED), (2, "seven copper"), (None, "garden"), (4, ""), (5, None), (6, prose(3, 14))]
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), columns=["doc_id", "spans"])
    split = lambda t: decontaminate.words_of((t or "").encode())
    expected = Counter()
    for i, text in TEXTS:
        words, hit, names = split(text), set(), set()
        for item, phrase in items:
            phrase = split(phrase)
            for at in range(max(1, len(phrase) - 12) if phrase else 0):
                window = phrase[at : at + 13]
                for k in range(len(words) - len(window) + 1):
                    if words[k : k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        names.update({str(item)} - {"None"})
        expected[i, len(words), len(hit), tuple(sorted(names))] += 1
    rows = found.select("doc.doc_id", "n_words", decontaminate.hit_words().alias("hit"), "items").collect()
    assert Counter((r.doc_id, r.n_words, r.hit, tuple(r["items"])) for r in rows) == expected
    assert decontaminate.drop_contaminated(docs, spark.createDataFrame(items[:1], "item_id long, text string")).columns == docs.columns
    assert decontaminate.find_passages(no_docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_benchmark_blocks_add_up(spark, docs, monkeypatch):
    items = spark.createDataFrame([(1, SHARED), (2, "seven copper"), (3, prose(3, 14))], "item_id long, text string")
    whole = sorted(map(str, decontaminate.find_passages(docs, items, ["doc_id"]).collect()))
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 5)
    assert sorted(map(str, decontaminate.find_passages(docs, items, ["doc_id"]).collect())) == whole


def test_simhash_groups_equal_pairwise_comparison(spark, docs, no_docs, monkeypatch):
    prints = []
    for _, text in TEXTS:
        words = (text or "").encode().translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")).split()
        hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    found = simhash.near_duplicate_groups(docs).collect()
    assert Counter((r.key, r.fingerprint % 2**64) for r in found) == Counter((i, p) for (i, _), p in zip(TEXTS, prints, strict=True))
    assert {r.group for r in found if r.key == 9} == {5} and {r.group for r in found if r.key in (7, 8)} == {1}
    assert simhash.one_of_each_group(docs).count() == len(set(prints))
    assert simhash.near_duplicate_groups(no_docs).count() == 0

    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(-(2**62), 2**62, 6)]
    values = sorted({b ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (60, 2))})
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if ((a ^ b) % 2**64).bit_count() <= 2:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for longest in (32, 1):
        monkeypatch.setattr(simhash, "PAIRED", longest)
        groups = {r.node: r.root for r in connected_components(simhash.links(table)).collect()}
        assert {v: groups.get(v, v) for v in values} == {v: root(v) for v in values}


def test_every_two_bytes_are_left_out_by_one_term():
    assert all(any({a, b} <= set(t) for t in simhash.LEFT_OUT) for a in range(8) for b in range(8))


def test_repeated_bytes_are_removed(docs, no_docs):
    texts = [(2**63 - 1 if i is None else i, (t or "").encode()) for i, t in TEXTS]
    expected = Counter()
    for key, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if any(k < key and text[at : at + 50] in other for k, other in texts):
                gone[at : at + 50] = b"\1" * 50
        expected[key, bytes(b for b, g in zip(text, gone, strict=True) if not g)] += 1
    found = passages.without_repeats(docs, columns=["doc_id", "spans"]).select("doc.doc_id", "kept").collect()
    assert Counter((2**63 - 1 if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in found) == expected
    cut = passages.cut_repeats(docs)
    assert cut.columns == docs.columns and {r.doc_id for r in cut.collect()} == {None, 1, 2, 3, 4, 5, 7, 8}
    assert passages.without_repeats(no_docs).count() == 0


def test_shards_are_contiguous_and_balanced(docs, no_docs):
    rows = shards.balanced_shards(docs, 3).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert sum(sizes.values()) == sum(len((t or "").encode()) + 1 for _, t in TEXTS)
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows))) for s in sizes)
    order = sorted(rows, key=lambda r: (r.shard, r.slot))
    assert [r.key for r in order] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    assert shards.balanced_shards(no_docs).count() == 0


def test_fingerprints_compare_spans(spark):
    text = prose(7, 200)
    rows = [(1, text, text, text[:600] + prose(8, 100)), (2, None, "", "x"), (3, "short", "short", "shore")]
    found = fingerprints.compare_fingerprints(spark.createDataFrame(rows, "id int, text string, same string, other string"), "text", ["same", "other"], ["id"])
    by_id = {r.doc.id: r for r in found.collect()}
    assert all(r.same.likeness == 1 and r.same.fingerprint == r.fingerprint for r in by_id.values())
    assert 0.2 < by_id[1].other.likeness < 0.9 and by_id[2].other.likeness == 0
    assert by_id[1].other.common >= 600 and by_id[3].other.common == 4


def test_scores_add_up_words_and_known_bytes_are_likelier(docs, no_docs):
    found = ppm.score_documents(docs, F.col("doc_id") != 3, ["doc_id"]).collect()
    learned = [ppm.words_of((t or "").encode()) for i, t in TEXTS if i not in (3, None)]
    counts = Counter(w for words in learned for w in words)
    total, kinds = sum(counts.values()), len(counts)
    words = next(ppm.words_of(t.encode()) for i, t in TEXTS if i == 3)
    row = next(r for r in found if r.doc.doc_id == 3)
    assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
    assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words))
    assert all(r.score < 0 for r in found)
    assert ppm.score_documents(no_docs, F.lit(True), ["doc_id"]).count() == 0


def test_byte_chances_sum_to_one_at_most(spark):
    learned = ["banana", "bandana", "ban", "cab"]
    others = ["ban", "nab", "xyz", *(chr(a) for a in range(33, 127) if not chr(a).isupper())]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(learned + others)], "doc_id long, text string")
    found = {r.doc.doc_id: r.score for r in ppm.score_documents(rows, F.col("doc_id") < 4, ["doc_id"]).collect()}
    scores = [found[4 + i] for i in range(len(others))]
    assert 0 < sum(10**x for x in scores) <= 1
    assert scores[0] > scores[1] > scores[2]


def chance(texts: list[bytes], context: bytes, byte: int) -> float:
    """Chance of a byte after a context, by counting in whole texts."""
    every = {order: Counter(t[i - order : i + 1] for t in texts for i in range(6, len(t))) for order in (6, 2)}
    result, excluded, grams = 1.0, set(), every[6]
    for order in range(6, -1, -1):
        grams = every.get(order) or Counter(g[1:] for g in grams)
        after = {g[-1]: n for g, n in grams.items() if g[:-1] == context[6 - order :]}
        left = {b: n for b, n in after.items() if b not in excluded}
        if byte in left:
            return result * (left[byte] - 0.75) / sum(left.values())
        if left:
            result *= 0.75 * len(left) / sum(left.values())
        excluded |= set(after)
    return result / (256 - len(excluded))


@pytest.mark.parametrize(("shard", "piece"), [(1 << 20, 1 << 23), (3, 10)])
def test_scores_exclude_what_longer_contexts_have_seen(spark, monkeypatch, shard, piece):
    monkeypatch.setattr(ppm, "SHARD_GRAMS", shard)
    monkeypatch.setattr(ppm, "PIECE_BYTES", piece)
    texts = ["the old bridge by the river", "a stone by the old garden", "the old bridge", "bridge old the", "by the rivers", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    padded = [b"\n" * 6 + (t or "").encode() + b"\n" for t in texts]
    grams = np.concatenate([x for t in padded[:2] for x in ppm.grams_of(t[6:], 6)])
    short = np.unique(np.concatenate([x for t in padded[:2] for x in ppm.grams_of(t[6:], 2)]), return_counts=True)
    levels = ppm.all_levels(*np.unique(grams, return_counts=True), ppm.short_levels(*short))
    for context in (b"by the", b"\n\n\n\n\n\n", b"xyzold", b"zzzzzz"):
        after = np.arange(256) | sum(b << 8 * (i + 1) for i, b in enumerate(context))
        expected = [chance(padded[:2], context, b) for b in range(256)]
        assert 10 ** ppm.log_chances(levels, after) == pytest.approx(expected)
        assert sum(expected) == pytest.approx(1)
    found = {r.doc.doc_id: r.score for r in ppm.score_documents(rows, F.col("doc_id") < 2, ["doc_id"]).collect()}
    for i, text in enumerate(padded):
        assert found[i] == pytest.approx(sum(np.log10(chance(padded[:2], text[k - 6 : k], text[k])) for k in range(6, len(text))), rel=1e-6)
    assert found[2] > found[3] + 1


def test_grades_separate_held_out_documents(spark):
    # Made-up labels: one rude word marks toxic texts, capitals with exclamation marks poor ones.
    rows = []
    for i in range(600):
        text = prose(i, 30)
        rows.append((i, [text, text.upper().replace(" ", "!! "), f"{text} dolt"][i % 3], [2, 1, 0][i % 3]))
    table = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, grade int")
    model = quality.fit_grades(table.drop("grade"), table.where("doc_id < 400").select("doc_id", "grade"))
    found = quality.grade(table, model).collect()
    held_out = [r for r in found if r.doc.doc_id is not None and r.doc.doc_id >= 400]
    assert np.mean([r.keep == (r.doc.grade == 2) for r in held_out]) > 0.95
    assert len(found) == 601
    empty = quality.fit_grades(table.drop("grade"), table.where("false").select("doc_id", "grade"))
    assert all(r.keep for r in quality.grade(table, empty).collect())


def test_main_text_leaves_out_the_rest_of_a_page(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style><script>var a='</p>';</script></head><body><header>Top</header>"
        "<nav><a href='/'>Home</a></nav><div class='ad'>Buy</div><article><h1>Head &amp; line</h1><p>First <b>bo</b>ld<br>{}"
        "<p>Second  &eacute;.</p><div class='comments'>Nice</div></article><aside>More</aside><form>Mail</form><footer>End</footer></body>"
    )
    long = "words that tell a story " * 5
    rows = [(1, "https://a.example/1", page.replace("{}", long)), (2, "https://a.example/2", None), (3, None, "<p>only <i>this</i>"), (4, "x", "")]
    found = {r.doc.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {1: f"Head & line First bold {long.strip()} Second é.", 2: "", 3: "only this", 4: ""}
    assert not re.search("Top|Home|Buy|Nice|More|Mail|End", found[1])


def extracted(spark, pages: list[str]) -> list[str]:
    rows = [(i, "https://a.example/", page) for i, page in enumerate(pages)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.doc.page_id)]


def test_main_text_has_the_whole_article(spark):
    long = ("words that tell a story " * 20).strip()
    usual = f"<body><article><h1>Title</h1><p>Lead.</p><div class=entry-content>{long}</div></article></body>"
    elsewhere = f"<body><article>Short.</article><div class=story><p>{long}</p></div><p>End.</p></body>"
    two = f"<body><article class=a>{long}</article><article class=b>Second part.</article></body>"
    assert extracted(spark, [usual, usual, usual, elsewhere, two]) == [f"Title Lead. {long}"] * 3 + [f"Short. {long} End.", f"{long} Second part."]


def test_names_that_contain_a_word_do_not_drop_prose(spark):
    kept = (
        "<div class=article-header><h1>Title</h1></div><section id=related-work><p>Others did this.</p></section>"
        "<section id=social-history>Old times.</section><h2 id=search-results>Results</h2><div class=header>By me</div>"
    )
    dropped = "<div class=related-stories><a href=/1>One more story</a> and <a href=/2>another</a></div><div class='x comments'>Nice</div>"
    assert extracted(spark, [f"<body><article>{kept}{dropped}</article></body>"]) == ["Title Others did this. Old times. Results By me"]


def test_comments_adverts_and_cookie_notices_never_stay(spark):
    parts = ["<div class='user-comments'>", "<div id=reader-comments>", "<ol class=commentlist>", "<div class='cookie-bar'>", "<div class=ad-slot>"]
    unwanted = "".join(f"{tag}Plain words without any link.{'</ol>' if tag[1] == 'o' else '</div>'}" for tag in parts)
    assert extracted(spark, [f"<body><article><p>Told.</p>{unwanted}<p>End.</p></article></body>"]) == ["Told. End."]


def test_broken_markup_takes_linear_time():
    sizes = {}
    for n in (20_000, 100_000):
        start = time.process_time()
        for html in ("<div class=a>" * n + "text", "<div><p>" * n + "</p>" * n, '<a "' * n, "<b '<i \"" * n, "<a " * n):
            html_text.Page(html).text(None)
        sizes[n] = time.process_time() - start
    assert sizes[100_000] < 15 * sizes[20_000]


def test_anchors_do_not_depend_on_how_many_are_found_at_a_time(monkeypatch):
    rng = np.random.default_rng(5)
    texts = [rng.integers(97, 100, size).astype(np.uint8).tobytes() for size in (0, 49, 50, 700, 3000, 12)] + [b"a" * 900]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array(range(len(texts)), pa.int64())], ["text", "key"])
    whole = passages.Slice(batch)
    for block in (1, 64, 701):
        monkeypatch.setattr(passages, "BLOCK", block)
        parts = passages.Slice(batch)
        assert parts.anchors.tolist() == whole.anchors.tolist() and parts.hashes.tolist() == whole.hashes.tolist()


def test_sorted_passages_tell_up_to_which_length_neighbours_are_known():
    """Neighbours that sorting has told apart are not compared again from their first byte on."""
    text = np.append(np.random.default_rng(3).integers(97, 99, 400), passages.OUTSIDE).astype(np.uint8)
    text[200:300] = text[:100]
    order, ranks, known = passages.suffix_order(text)
    assert known >= 7
    starts = [text[i : i + known].tobytes() for i in order]
    assert [a == b for a, b in zip(starts, starts[1:], strict=False)] == (np.diff(ranks[order]) == 0).tolist()
