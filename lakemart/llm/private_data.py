"""Personal data in texts: sure patterns, and further spans by weak supervision.

Sure patterns find e-mail and IP addresses, card numbers and phone numbers. Looser patterns
find candidates that these miss (a card number with a wrong check digit, an address spelled
``name (at) host``). Labelers vote on each candidate: patterns, lists of known prefixes and
endings, and words before it. Expectation-maximisation estimates from all candidates how
reliable each labeler is, and a classifier trained on the estimated labels decides.

Everything is a column expression: a text is split at the matches of a pattern, and running
sums over the lengths of the pieces give the places.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.session import work_dir

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers keep long runs from exhausting the stack. The look-behinds keep the
# search from starting again at every character of a run, unless the last match ended there.
SURE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser forms of each kind; the labelers decide on their matches.
LOOSE = {
    "email": r"(?i)(?:\G|(?<![a-z0-9._%+-]))[a-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[a-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[a-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9a-fA-F:]))[0-9a-fA-F]{1,4}+(?::[0-9a-fA-F]{1,4}+){7}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,18}+(?![0-9])",
    "phone": r"(?:\G|(?<![0-9.,/-]))\(?[0-9]{2,5}+\)?(?:[\x20./-]?[0-9]{2,5}+){2,4}(?![0-9])",
}
#: Beginnings (cards, phones) and endings (addresses) that are known for each kind.
KNOWN = {
    "email": r"(?i)(com|net|org|edu|gov|info|de|fr|es|uk|eu)$",
    "ip": r"^[23fF]",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\(?0",
}
#: Words before a span that speak for each kind.
CUES = {
    "email": r"(?i)(mail|contact|write|reach|kontakt|correo|courriel)",
    "ip": r"(?i)(\bip\b|address|host|server|login|from)",
    "card": r"(?i)(card|visa|master|amex|credit|karte|carte|tarjeta|pay)",
    "phone": r"(?i)(phone|tel|call|mobile|fax|handy|ruf|llam|appel)",
}
#: Characters before a span that the cue words may lie in.
CONTEXT = 40
#: Steps of the running sums that are taken at a time.
BLOCK = 256
LABELERS = ("shape", "known", "cue", "alone", "check")


def _running(values: str, step: str) -> str:
    """SQL for the running results of ``step`` over (last, x), beginning with 0, for an array of bigints; linear but for blocks of BLOCK."""
    block = f"slice({values}, cast(b * {BLOCK} + 1 as int), {BLOCK})"
    scan = f"aggregate(block, array(acc.total), (found, x) -> concat(found, array({step.format(last='element_at(found, -1)')})))"
    return (
        f"aggregate(transform(sequence(0, greatest(0, cast((size({values}) - 1) div {BLOCK} as int))), b -> {block}),"
        " named_struct('total', 0L, 'parts', cast(array() as array<array<bigint>>)),"
        f" (acc, block) -> named_struct('total', element_at({scan}, -1), 'parts', concat(acc.parts, array(slice({scan}, 1, size(block))))),"
        " acc -> concat(flatten(acc.parts), array(acc.total)))"
    )


def located(docs: DataFrame, text: str, pattern: str, to: str, context: int = 0) -> DataFrame:
    """Add ``to``: an array of ``(start, end, value, before)`` with the matches of a pattern, left to right.

    Places count code points, the end is exclusive. ``before`` holds up to ``context``
    characters between the match and the last one. A null text has no matches.
    """
    found, gaps, at = f"{to}_found", f"{to}_gaps", f"{to}_at"
    docs = docs.withColumn(found, F.coalesce(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array().cast("array<string>")))
    some = F.size(found) > 0
    docs = docs.withColumn(gaps, F.when(some, F.split(text, pattern, -1)))
    steps = f"transform({found}, (m, i) -> cast(length(m) + length({gaps}[i]) as bigint))"
    docs = docs.withColumn(f"{to}_steps", F.when(some, F.expr(steps))).withColumn(at, F.when(some, F.expr(_running(f"{to}_steps", "{last} + x"))))
    start = f"{at}[i] + length({gaps}[i])"
    before = f"right({gaps}[i], {context})" if context else "''"
    spans = f"transform({found}, (m, i) -> named_struct('start', {start}, 'end', {start} + length(m), 'value', m, 'before', {before}))"
    empty = F.array().cast("array<struct<start: bigint, end: bigint, value: string, before: string>>")
    return docs.withColumn(to, F.when(some, F.expr(spans)).otherwise(empty)).drop(found, gaps, f"{to}_steps", at)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the last digit of a digit string is its check digit."""
    backwards = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(backwards, i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 0, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
        return total + doubled

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(number), F.lit(1))), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """What a match of a sure pattern must fulfil besides."""
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits(value)).between(16, 19) & luhn(digits(value))
    return F.length(digits(value)).between(8, 15) if kind == "phone" else F.lit(True)


def votes(kind: str, span: Column) -> dict[str, Column]:
    """What each labeler says of a candidate: 1 speaks for personal data, 0 doesn't."""
    value, before = span["value"], span["before"]
    size = F.length(digits(value))
    shape = {"email": ~value.contains(" "), "ip": value.contains(":"), "card": size.isin(15, 16), "phone": size.between(9, 12)}[kind]
    said = {
        "shape": shape,
        "known": value.rlike(KNOWN[kind]),
        "cue": before.rlike(CUES[kind]),
        "alone": (before == "") | before.rlike(r"[\s(:]$"),
        "check": luhn(digits(value)) if kind == "card" else value.rlike(r"[\x20()./@:-]"),
    }
    return {name: vote.cast("int") for name, vote in said.items()}


@dataclass
class SpanModel:
    """Weights of the span classifier; without candidates nothing is added."""

    weights: dict[str, float]
    base: float = -1.0

    def accepts(self, kind: str, span: Column) -> Column:
        total = F.lit(self.base + self.weights.get(kind, 0.0))
        for name, vote in votes(kind, span).items():
            total = total + self.weights.get(name, 0.0) * vote
        return total >= 0


def reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns the share of true candidates, and for each labeler its chance to vote 1 on a true
    and on a false one. It starts from the share of votes for a candidate.
    """
    chance = {p: (sum(p) + 0.5) / (len(p) + 1) for p in patterns}
    total, share, rates = sum(patterns.values()), 0.5, []
    for _ in range(rounds):
        true = sum(n * chance[p] for p, n in patterns.items())
        share = (true + 1) / (total + 2)
        rates = []
        for k in range(len(LABELERS)):
            yes = sum(n * chance[p] for p, n in patterns.items() if p[k])
            no = sum(n * (1 - chance[p]) for p, n in patterns.items() if p[k])
            rates.append(((yes + 1.5) / (true + 2), (no + 0.5) / (total - true + 2)))
        for p in patterns:
            odds = math.log(share / (1 - share))
            odds += sum(math.log(a / b) if v else math.log((1 - a) / (1 - b)) for v, (a, b) in zip(p, rates))
            chance[p] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return share, rates


def fit(found: DataFrame) -> SpanModel:
    """Estimate the labelers from all candidates of :func:`search`, then train the span classifier.

    Only vote patterns and their counts reach the driver: at most 4 kinds times 32 patterns.
    """
    cast = [F.struct(F.lit(kind).alias("kind"), *[v.alias(n) for n, v in votes(kind, F.col(f"{kind}_span")).items()]) for kind in KINDS]
    each = [found.select(F.explode(f"{kind}_loose").alias(f"{kind}_span")).select(vote.alias("vote")) for kind, vote in zip(KINDS, cast)]
    seen = each[0].union(each[1]).union(each[2]).union(each[3]).groupBy("vote").count().select("vote.*", "count").collect()
    rows = []
    for kind in KINDS:
        patterns = {tuple(r[n] for n in LABELERS): r["count"] for r in seen if r["kind"] == kind}
        if patterns:
            share, rates = reliabilities(patterns)
            for p, n in patterns.items():
                true = share * math.prod(a if v else 1 - a for v, (a, _) in zip(p, rates))
                false = (1 - share) * math.prod(b if v else 1 - b for v, (_, b) in zip(p, rates))
                rows += [(kind, p, 1.0, n * true / (true + false)), (kind, p, 0.0, n * false / (true + false))]
    if not rows:
        return SpanModel({})
    names = [*LABELERS, *KINDS]
    values = [F.struct(*[F.lit(float(x)).alias(n) for n, x in zip(names, [*p, *(k == kind for k in KINDS)])], F.lit(y).alias("label"), F.lit(w).alias("weight")) for kind, p, y, w in rows]
    table = found.sparkSession.range(1).select(F.inline(F.array(*values))).coalesce(1)
    table = VectorAssembler(inputCols=names, outputCol="features").transform(table)
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(table)
    return SpanModel(dict(zip(names, map(float, model.coefficients))), float(model.intercept))


def search(docs: DataFrame, text: str) -> DataFrame:
    """Add the valid matches of the sure patterns (``<kind>_sure``), and the candidates beside them (``<kind>_loose``)."""
    def sure(kind: str) -> Column:
        return F.filter(f"{kind}_all", lambda s: valid(kind, s["value"]))

    for kind in KINDS:
        docs = located(docs, text, SURE[kind], f"{kind}_all")
        docs = docs.withColumn(f"{kind}_sure", sure(kind)).drop(f"{kind}_all")
    docs = docs.withColumn("taken", F.concat(*[f"{kind}_sure" for kind in KINDS]))
    for kind in KINDS:
        docs = located(docs, text, LOOSE[kind], f"{kind}_wide", CONTEXT)
        free = lambda s: ~F.exists("taken", lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))
        docs = docs.withColumn(f"{kind}_loose", F.filter(f"{kind}_wide", free)).drop(f"{kind}_wide")
        docs = docs.withColumn("taken", F.concat("taken", f"{kind}_loose"))
    return docs.drop("taken")


def accepted(model: SpanModel, kind: str) -> Column:
    """Sure spans of a kind and the candidates that the model accepts, of :func:`search`, as ``(kind, start, end)`` by start."""
    more = F.filter(f"{kind}_loose", lambda s: model.accepts(kind, s))
    return F.array_sort(F.concat(named(kind, F.col(f"{kind}_sure")), named(kind, more)))


def named(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, base_spans, spans)`` of every document: arrays of ``(kind, start, end)``.

    ``base_spans`` are those of the sure patterns; ``spans`` has these and the accepted
    candidates. Both are sorted by kind as in KINDS, then by start. Null counts as an empty
    text. Spans are stored once, without the texts, and read twice.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "private-data")
    search(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text").drop("text").write.parquet(path)
    found = spark.read.parquet(path)
    model = fit(found)
    base = F.concat(*[named(kind, F.col(f"{kind}_sure")) for kind in KINDS])
    return found.select(F.col("key").alias(key), base.alias("base_spans"), F.concat(*[accepted(model, kind) for kind in KINDS]).alias("spans"))


def written(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def replaced(text: str, spans: str) -> Column:
    """The text with the kind of each span in its place, as in ``<email>``.

    ``spans`` are sorted by start. Those that overlap are cut out as one, named by the first. The
    text is cut in parts of BLOCK spans first, so that no place is looked up from its beginning.
    """
    reach = _running(f"transform({spans}, s -> s.end)", "greatest({last}, x)")
    heads = f"filter(transform({spans}, (s, i) -> named_struct('kind', s.kind, 'start', s.start, 'after', reach[i])), s -> s.start >= s.after)"
    size = f"cast(size(heads) / {BLOCK} as int)"
    blocks = f"transform(sequence(0, {size}), b -> slice(heads, b * {BLOCK} + 1, {BLOCK}))"
    cut = (
        f"transform(filter({blocks}, block -> size(block) > 0), block ->"
        f" transform(array(substr({text}, cast(block[0].after + 1 as int), cast(element_at(block, -1).start - block[0].after as int))), part ->"
        " array_join(transform(block, s -> concat(substr(part, cast(s.after - block[0].after + 1 as int), cast(s.start - s.after as int)), '<', s.kind, '>')), ''))[0])"
    )
    rest = f"substr({text}, cast(element_at(reach, -1) + 1 as int))"
    whole = f"transform(array({heads}), heads -> concat(array_join({cut}, ''), {rest}))[0]"
    return F.expr(f"case when size({spans}) = 0 then {text} else transform(array({reach}), reach -> {whole})[0] end")


def redact(docs: DataFrame, model: SpanModel | None = None, text: str = "text") -> DataFrame:
    """Put the kind of personal data, as in ``<email>``, in place of each span that :func:`find` reports; null stays null.

    Overlapping spans are replaced as one. Without a model, one is fitted to these documents: their
    spans are stored with them, so that texts are searched once.
    """
    spark = docs.sparkSession
    own = {name: f"given_{i}" for i, name in enumerate(docs.columns)}
    found = search(docs.select(*[F.col(name).alias(new) for name, new in own.items()]), own[text])
    if model is None:
        path = work_dir(spark, "private-data")
        found.write.parquet(path)
        found = spark.read.parquet(path)
        model = fit(found)
    order = lambda a, b: F.when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1)).otherwise(F.signum(b["end"] - a["end"]).cast("int"))
    spans = found.withColumn("spans", F.array_sort(F.concat(*[accepted(model, kind) for kind in KINDS]), order))
    return spans.withColumn(own[text], replaced(own[text], "spans")).select(*[F.col(new).alias(name) for name, new in own.items()])
