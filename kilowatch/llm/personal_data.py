"""Find personal data and credentials in texts, with SQL functions only.

Four kinds have a format that can be checked: e-mail addresses, network addresses,
card numbers with their check digit and international telephone numbers. They are
always reported. What else looks like a secret or a private number is proposed
generously by wider patterns, whose spans may overlap, and judged by boosted trees
on the format of the span and on the characters around it.

The trees learn from spans that a rule can judge: what follows a credential's name
or has the form of an access key is one, a checked card or telephone number is private, and ordinary words, numbers
that fail their check digit and short numbers are harmless. Every example is shown
a second time without its surroundings, so that the format alone has to do as well
and keys are found where nothing announces them. All documents teach: examples that
look the same to the trees are one row with a weight. Scores are calibrated on spans
held out from learning: a kind's threshold is the lowest at which nearly all
held-out spans above it are personal. The finished trees are one SQL expression.

Patterns are possessive and start only where a run of their characters starts, so
that time grows with a text's length, not with its square.

Defined results: a null or empty text has no spans. Offsets count code points, ends
are exclusive. Repeated rows are each searched. Without examples of both sorts, or
without a safe threshold, a kind has no spans beyond the checked ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds with a checkable format, in the order in which they are reported. ``\\G`` is where the last match ended.
CHECKED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be worth trying: most texts hold none.
NEEDED = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
#: Wider patterns for the rest: strings with digits, and groups of digits.
PROPOSED = {
    "secret": r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{8,}+",
    "number": r"(?<![A-Za-z0-9])[0-9](?:[ ().-]{0,2}[0-9])++",
}
#: Ordinary words, which only teach what is harmless.
WORDS = r"(?<![A-Za-z0-9_])[A-Za-z]{8,}+(?![A-Za-z0-9_])"

BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
#: Published prefixes of access keys.
KEYS = r"^(?:AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{30,}$"
CREDENTIAL = r"""(?i)(?:password|passwd|pwd|secret|token|api[_-]?key)["']?\s*[=:]\s*["']?$"""
#: Characters on each side of a span that features look at.
AROUND = 24
#: How many ordinary words weigh as much as one other example; texts hold so many that they would drown the rest.
WORDS_PER_EXAMPLE = 50
#: Share of personal spans among held-out ones above a threshold, and the fewest that prove it.
PRECISION, PROOF = 0.95, 20

FEATURES = ["length", "digits", "capitals", "small", "turns", "groups", "assigned", "quoted", "plus", "numbers_near"]
CONTEXT = {"assigned", "quoted", "plus", "numbers_near"}


def step(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns as a step of its own: what later lambdas refer to is computed once a row, not once an element."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes(kind: str, match: Column) -> Column:
    """Whether a match of a checked pattern is one of its kind."""
    digits = digits_of(match)
    if kind == "ip":
        return match.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def needs(text: str, kind: str) -> Column:
    needed = NEEDED.get(kind, "[0-9]")
    return F.col(text).contains(needed) if len(needed) == 1 else F.col(text).rlike(needed)


def find(df: DataFrame, text: str, pattern: str, out: str, where: Column | None = None) -> DataFrame:
    """Add all matches from left to right: ``start``, ``end``, ``match`` and the characters ``before`` and ``after``.

    Spark's functions return matches without their places. The pieces between them have known lengths, so places are
    running sums, taken in blocks: a text with very many matches costs little more than its length. Texts without a
    match, or for which ``where`` is false, are done at once and have an empty array.
    """
    hits = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    df = step(df, _hits=hits if where is None else F.when(where, hits))
    df = step(df, _gaps=F.when(F.size("_hits") > 0, F.split(text, pattern, -1)))
    df = step(df, _sizes=F.zip_with("_gaps", "_hits", lambda g, h: (F.char_length(g) + F.coalesce(F.char_length(h), F.lit(0))).cast("long")))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)

    block = 512
    blocks = F.transform(F.expr(f"sequence(0, size(_hits) div {block})"), lambda b: F.struct(
        total(F.slice("_sizes", 1, b * block)).alias("before"), F.slice("_sizes", b * block + 1, F.lit(block)).alias("sizes")))
    df = step(df, _blocks=blocks)
    df = step(df, _starts=F.flatten(F.transform("_blocks", lambda b: F.transform(b["sizes"], lambda _, i: b["before"] + total(F.slice(b["sizes"], 1, i))))))

    def span(hit: Column, i: Column) -> Column:
        start = F.get("_starts", i) + F.char_length(F.get("_gaps", i))
        return F.struct(
            start.alias("start"), (start + F.char_length(hit)).alias("end"), hit.alias("match"),
            F.right(F.get("_gaps", i), F.lit(AROUND)).alias("before"), F.left(F.get("_gaps", i + 1), F.lit(AROUND)).alias("after"),
        )

    spans = F.when(F.col("_gaps").isNotNull(), F.transform("_hits", span))
    none = F.filter(F.transform(F.array(F.lit("")), span), lambda _: F.lit(False))
    return step(df, **{out: F.coalesce(spans, none)}).drop("_gaps", "_hits", "_sizes", "_blocks", "_starts")


def with_checked(df: DataFrame) -> DataFrame:
    """Add an array of accepted spans for each checked kind, and ``masked``, the text with blanks in their places."""
    df = df.withColumn("masked", F.col("text"))
    for kind, pattern in CHECKED.items():
        df = find(df, "text", pattern, "_found", needs("text", kind))
        df = step(df, **{kind: F.filter("_found", lambda s: passes(kind, s["match"]))}).drop("_found")
        some = F.size(kind) > 0
        hits = F.regexp_extract_all(F.col("masked"), F.lit(pattern), F.lit(0))
        df = step(df, _gaps=F.when(some, F.split("masked", pattern, -1)), _hits=F.when(some, hits))

        def blank(gap: Column, hit: Column) -> Column:
            return F.concat(gap, F.when(hit.isNull(), "").when(passes(kind, hit), F.repeat(F.lit(" "), F.char_length(hit))).otherwise(hit))

        blanked = F.array_join(F.zip_with("_gaps", "_hits", blank), "")
        df = step(df, _masked=F.coalesce(blanked, F.col("masked"))).drop("_gaps", "_hits", "masked").withColumnRenamed("_masked", "masked")
    return df


def features(span: Column, kind: str) -> Column:
    """What the trees see of a proposed span: its format, and whether an assignment, a quote, a plus or digits are near."""
    match, before = span["match"], span["before"]

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(match, pattern, ""))

    values = {
        "length": F.length(match), "digits": count("[^0-9]"), "capitals": count("[^A-Z]"), "small": count("[^a-z]"),
        "turns": F.length(F.regexp_replace(F.regexp_replace(match, "[A-Za-z]++", "a"), "[0-9]++", "9")),
        "groups": count("[A-Za-z0-9]"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("int"), "quoted": before.rlike(r"[\"']$").cast("int"),
        "plus": before.rlike(r"\+ ?$").cast("int"), "numbers_near": F.length(digits_of(F.concat(before, span["after"]))),
    }
    return F.struct(*[values[f].cast("double").alias(f) for f in FEATURES], F.lit(kind).alias("kind"))


def examples(docs: DataFrame) -> DataFrame:
    """Spans that a rule can judge, from all documents: features, ``kind``, ``label`` and whether they are ``held_out``.

    Equal ones are one row with a ``weight``, their number; ordinary words count for less.
    """
    df = docs.select("text")
    for name, pattern in (PROPOSED | {"word": WORDS}).items():
        df = find(df, "text", pattern, name)

    def judged(kind: str, spans: str, label: Column) -> DataFrame:
        return df.select(F.explode(spans).alias("s")).select(features(F.col("s"), kind).alias("f"), label.alias("label"), (F.pmod(F.xxhash64("s.match"), F.lit(4)) == 0).alias("held_out"), F.lit(1 / WORDS_PER_EXAMPLE if spans == "word" else 1.0).alias("weight"))

    match = F.col("s.match")
    digits = F.length(digits_of(match))
    announced = F.when(F.col("s.before").rlike(CREDENTIAL) | match.rlike(KEYS), 1).when(match.rlike("^[0-9_]*+$"), 0)
    private = F.when(passes("card", match) | F.col("s.before").rlike(r"\+ ?$") & digits.between(8, 15), 1).when((digits < 7) | (digits >= 16), 0)
    found = reduce(DataFrame.unionByName, [
        judged("secret", "secret", announced), judged("number", "number", private),
        judged("secret", "word", F.lit(0)),
    ]).where("label is not null")
    bare = F.struct(*[F.lit(0.0).alias(f) if f in CONTEXT else F.col(f"f.{f}") for f in FEATURES], F.col("f.kind"))
    kinds = found.groupBy("f", "label", "held_out", "weight").agg(F.count("*").alias("spans"))
    each = kinds.select(F.explode(F.array("f", bare)).alias("f"), "label", "held_out", "weight", "spans")
    sums = F.sum(F.col("weight") * F.col("spans")).alias("weight")
    return each.groupBy("f", "label", "held_out").agg(sums).select("f.*", "label", "held_out", "weight")


def tree_sql(node) -> str:
    """A fitted tree as nested conditions on the fields of ``f``."""
    if node.subtreeDepth() == 0:
        return repr(node.prediction())
    name = FEATURES[node.split().featureIndex()]
    return f"if(f.{name} <= {node.split().threshold()!r}D, {tree_sql(node.leftChild())}, {tree_sql(node.rightChild())})"


def score_sql(model: GBTClassificationModel) -> str:
    """The boosted trees' weighted sum as one expression; the higher, the surer."""
    trees = zip(model.treeWeights, model.trees, strict=True)
    return " + ".join(f"{weight!r}D * {tree_sql(tree._call_java('rootNode'))}" for weight, tree in trees)


def learn(docs: DataFrame) -> tuple[str, dict[str, float]]:
    """Fit and calibrate on the ``text`` of all ``docs``: the score's expression and a threshold for each kind."""
    labelled = examples(docs).persist()
    known, test = labelled.where("not held_out"), labelled.where("held_out")
    if known.select("label").distinct().count() < 2:
        labelled.unpersist()
        return "0D", {}
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
    model = GBTClassifier(labelCol="label", weightCol="weight", maxDepth=3, maxIter=10, seed=7).fit(rows.select("features", "label", "weight"))
    score = score_sql(model)
    # Few different scores exist, one for each combination of leaves.
    scored = test.select("kind", "label", "weight", F.struct(*FEATURES).alias("f")).select("kind", "label", "weight", F.round(F.expr(score), 2).alias("score"))
    counts = scored.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("weight")).alias("personal"), F.sum("weight").alias("all"))
    thresholds: dict[str, float] = {}
    sums: dict[str, tuple[float, float]] = {}
    for kind, value, personal, count in counts.orderBy(F.desc("score")).collect():
        right, total = sums.get(kind, (0, 0))
        sums[kind] = right, total = right + personal, total + count
        if total >= PROOF and right >= PRECISION * total:
            thresholds[kind] = value
    labelled.unpersist()
    return score, thresholds


def personal_spans(docs: DataFrame, columns: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """Search every whole text: ``doc`` (the given columns), the checked spans as arrays ``email``, ``ip``, ``card`` and
    ``phone``, and the judged ones as ``number`` and ``secret``. Each span has ``start``, ``end`` and ``match``."""
    names = docs.columns if columns is None else columns
    texts = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
    )
    score, thresholds = learn(texts.select("text"))
    df = with_checked(texts)
    for kind, pattern in PROPOSED.items():
        if kind not in thresholds:
            df = df.withColumn(kind, F.filter("email", lambda _: F.lit(False)))
            continue
        df = find(df, "masked", pattern, "_spans", needs("masked", kind))
        df = step(df, _judged=F.transform("_spans", lambda s: F.struct(s.alias("s"), features(s, kind).alias("f"))))
        chosen = F.expr(f"transform(filter(_judged, x -> {score.replace('f.', 'x.f.')} >= {thresholds[kind]!r}D - 0.005D), x -> x.s)")
        df = step(df, **{kind: chosen}).drop("_spans", "_judged")
    return df.select("doc", *CHECKED, *[F.col(k) for k in reversed(PROPOSED)])


def span_list(kinds: list[str]) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, kind by kind."""
    return F.array_join(F.concat(*[
        F.transform(k, lambda s: F.concat_ws(":", F.lit(k), s["start"].cast("string"), s["end"].cast("string"))) for k in kinds
    ]), ",")


def redacted(text: Column, kinds: list[str]) -> Column:
    """The text with every character of the given spans replaced by an asterisk; ``text`` must be the searched one."""
    spans = F.concat(*[F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))) for k in kinds])
    return F.aggregate(spans, text, lambda t, s: F.overlay(
        t, F.repeat(F.lit("*"), (s["end"] - s["start"]).cast("int")), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
