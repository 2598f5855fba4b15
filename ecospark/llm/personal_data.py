"""Personal data by strict patterns and by weakly supervised votes.

Strict patterns always count. Wider candidates are judged by three labelers
(pattern, word list, context) whose reliabilities expectation-maximisation
estimates from the corpus; its posteriors train a final naive Bayes span
classifier. Column functions only; no Python runs on the executors.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecospark.llm.common import table, with_row

KINDS = ("email", "ip", "card", "phone")

#: A match may start where the one before ended or where no earlier character
#: could have started it; without this, long runs are tried from each character.
LOCAL = "[A-Za-z0-9._%+-]"
START = rf"(?:(?<!{LOCAL})|\G)"
STRICT = {
    "email": rf"{START}{LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Wider forms: "name (at) host (dot) com", and numbers with an area code but no plus sign.
WIDE = {
    "email": rf"{START}{LOCAL}++ ?(?:@|[(\[](?:at|AT)[)\]]) ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[](?:dot|DOT)[)\]] ?)[A-Za-z0-9-]++)++",
    "ip": STRICT["ip"],
    "card": STRICT["card"],
    "phone": rf"{STRICT['phone']}|(?<![0-9.-])(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}(?![0-9])",
}
#: What a text must hold for a kind to be sought at all.
HINT = {"email": r"@|[(\[](?:at|AT)[)\]]", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": "[0-9]"}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Public mail domains' endings, card issuers' first digits, calling codes, and first parts of routable addresses.
LISTED = {
    "email": r"(?i)[.)\] ](?:com|org|net|edu|gov|info|io|eu|de|fr|es|uk|us)$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6011|65)",
    "phone": r"^(?:\+(?:1|33|34|39|41|43|44|49)(?![0-9]{11})|\(?[2-9][0-9]{2})",
    "ip": r"^(?!0+\.|127\.|22[4-9]\.|2[3-5][0-9]\.)",
}
CONTEXT = {
    "email": r"(?i)(?:mail|contact|write|courriel|correo)[^.!?]*$",
    "card": r"(?i)(?:card|visa|credit|payment|karte|carte|tarjeta)[^.!?]*$",
    "phone": r"(?i)(?:phone|call|tel|fax|mobile)[^!?]*$",
    "ip": r"(?i)(?:\bip\b|server|host|address|adresse)[^!?]*$",
}
LABELERS = ("pattern", "listed", "context")
#: Before any data: share of true candidates, and how often each labeler votes for true and for false ones.
PRIOR = {"true": 0.5, "hits": (0.8, 0.8, 0.3), "slips": (0.1, 0.4, 0.02)}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a digit string is right."""
    def doubled(d: Column) -> Column:
        return F.when(d > 4, 2 * d - 9).otherwise(2 * d)

    def add(total: Column, i: Column) -> Column:
        d = F.substr(F.reverse(digits), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, doubled(d)).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_strict(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is valid."""
    if kind == "email":
        return value.rlike(f"^{STRICT['email']}$")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    size = F.length(_digits(value))
    if kind == "phone":
        return value.startswith("+") & size.between(9, 15)
    return F.when(size.between(13, 19), _luhn(_digits(value))).otherwise(False)


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_blocks(items: Column, start: Column, step, size: int) -> Column:
    """Fold ``items`` by ``step(state, block)`` for every ``size`` of them; all states, ``start`` first.

    A fold that appends to one array copies it each time, which is quadratic;
    here no copied array is longer than a block or the list of blocks."""
    firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(size))
    return F.aggregate(firsts, F.array(start), lambda states, i: F.array_append(
        states, step(F.element_at(states, -1), F.slice(items, i, F.lit(size)))))


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All leftmost matches as structs of start, end (code points), value and
    the 40 characters before. Positions follow from the text between matches."""
    span = "array<struct<start:int,end:int,value:string,before:string>>"
    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        new = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), F.right(part["gap"], F.lit(40)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(new)).alias("spans"))

    def state(at: Column) -> Column:
        return F.struct(at.alias("at"), F.array().cast(span).alias("spans"))

    found = _bound(F.filter(both, lambda p: p["value"].isNotNull()), lambda parts: F.flatten(F.transform(
        _in_blocks(parts, state(F.lit(0)), lambda last, block: F.aggregate(block, state(last["at"]), step), 256), lambda s: s["spans"])))
    return F.when(text.rlike(HINT[kind]), found).otherwise(F.array().cast(span))


def strict_spans(text: Column, kind: str) -> Column:
    return F.filter(matches(text, kind, STRICT[kind]), lambda s: is_strict(kind, s["value"]))


def candidates(text: Column, kind: str) -> Column:
    """Wider matches with the labelers' votes, and traits for the final classifier."""
    def describe(s: Column) -> Column:
        votes = (is_strict(kind, s["value"]), s["value"].rlike(LISTED[kind]), s["before"].rlike(CONTEXT[kind]))
        size = F.least(F.length(_digits(s["value"])), F.lit(20)).cast("string")
        traits = [F.concat(F.lit(f"{kind} {name} "), v.cast("string")) for name, v in zip(LABELERS, votes)]
        traits.append(F.concat(F.lit(f"{kind} digits "), size))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"),
                        F.array(*(v.cast("int") for v in votes)).alias("votes"), F.array(*traits).alias("traits"))

    wide = matches(text, kind, WIDE[kind])
    if kind == "card":
        wide = F.filter(wide, lambda s: F.length(_digits(s["value"])).between(13, 19))
    return F.transform(wide, describe)


def _posterior(votes: Column, model: Column) -> Column:
    """Probability that a candidate with these votes is personal data."""
    def likelihood(rates: Column) -> Column:
        return reduce(lambda a, b: a * b, (F.when(F.get(votes, F.lit(j)) == 1, F.get(rates, F.lit(j)))
                                           .otherwise(1 - F.get(rates, F.lit(j))) for j in range(len(LABELERS))))

    yes, no = model["share"] * likelihood(model["hits"]), (1 - model["share"]) * likelihood(model["slips"])
    return yes / (yes + no)


def estimate_reliabilities(pattern_counts: Column, rounds: int = 50, strength: float = 100.0) -> Column:
    """Expectation-maximisation over an array of (votes, n) structs.

    The prior counts as ``strength`` observations of either class, so few
    candidates change little and none at all leave the prior as it is."""
    arr = lambda values: F.array(*(F.lit(float(v)) for v in values))
    start = F.struct(F.lit(PRIOR["true"]).alias("share"), arr(PRIOR["hits"]).alias("hits"), arr(PRIOR["slips"]).alias("slips"))
    zero = F.struct(F.lit(strength).alias("yes"), F.lit(strength).alias("no"),
                    arr(strength * h for h in PRIOR["hits"]).alias("hits"), arr(strength * s for s in PRIOR["slips"]).alias("slips"))

    def one_round(model: Column, _: Column) -> Column:
        def add(sums: Column, p: Column) -> Column:
            yes = p["n"] * _posterior(p["votes"], model)
            no = p["n"] - yes
            return F.struct((sums["yes"] + yes).alias("yes"), (sums["no"] + no).alias("no"),
                            F.zip_with(sums["hits"], p["votes"], lambda s, v: s + v * yes).alias("hits"),
                            F.zip_with(sums["slips"], p["votes"], lambda s, v: s + v * no).alias("slips"))

        return F.aggregate(pattern_counts, zero, add, lambda t: F.struct(
            (t["yes"] / (t["yes"] + t["no"])).alias("share"), F.transform(t["hits"], lambda h: h / t["yes"]).alias("hits"),
            F.transform(t["slips"], lambda s: s / t["no"]).alias("slips")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, one_round)


def train_span_classifier(docs: DataFrame) -> dict[str, float]:
    """Log-odds of each trait (at most a few hundred) and, under "", of a candidate as such."""
    spans = docs.select(F.explode(F.concat(*(candidates(F.col("text"), k) for k in KINDS))).alias("c"))
    counts = spans.groupBy("c.votes", "c.traits").agg(F.count("*").alias("n"))
    seen = F.array_agg(F.struct("votes", F.col("n").cast("double").alias("n")))
    by_votes = counts.groupBy("votes").agg(F.sum("n").alias("n"))
    reliable = by_votes.agg(estimate_reliabilities(seen).alias("m")).first()["m"]
    model = F.struct(F.lit(reliable["share"]).alias("share"), *(F.array(*map(F.lit, reliable[k])).alias(k) for k in ("hits", "slips")))
    judged = counts.withColumn("yes", F.col("n") * _posterior(F.col("votes"), model))
    sums = judged.select("n", "yes", F.explode(F.array_append("traits", "")).alias("trait")).groupBy("trait").agg(
        F.sum("yes").alias("yes"), (F.sum("n") - F.sum("yes")).alias("no")).collect()
    yes, no = next(((r["yes"], r["no"]) for r in sums if not r["trait"]), (0.0, 0.0))
    odds = {r["trait"]: math.log((r["yes"] + 1) / (yes + 2) * (no + 2) / (r["no"] + 1)) for r in sums if r["trait"]}
    return odds | {"": math.log((yes + 1) / (no + 1))}


def personal_spans(text: Column, odds: dict[str, float], min_probability: float = 0.6) -> dict[str, tuple[Column, Column]]:
    """Per kind, the strict spans and all spans of a text column.

    A candidate joins them if no strict span overlaps it and the classifier
    gives it ``min_probability``."""
    weights = F.create_map(*(F.lit(x) for pair in sorted(odds.items()) for x in pair))
    least = math.log(min_probability / (1 - min_probability))
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    strict = {k: bare(strict_spans(text, k)) for k in KINDS}
    found = {}
    for kind in KINDS:
        def likely(c: Column) -> Column:
            score = F.aggregate(c["traits"], F.lit(odds[""]), lambda total, t: total + F.coalesce(F.try_element_at(weights, t), F.lit(0.0)))
            return (F.get(c["votes"], F.lit(0)) == 0) & (score >= least)

        def without_strict(some: Column) -> Column:
            def free(known: Column) -> Column:
                return F.filter(some, lambda c: reduce(lambda a, b: a & b, (
                    ~F.exists(known[k], lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])) for k in KINDS)))

            # Most texts have no such candidate and need no second look at their strict spans.
            return F.when(F.size(some) == 0, some).otherwise(_bound(F.struct(*(strict[k].alias(k) for k in KINDS)), free))

        added = _bound(F.filter(candidates(text, kind), likely), without_strict)
        found[kind] = (strict[kind], F.array_sort(F.concat(strict[kind], bare(added))))
    return found


def _listed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def find_personal_data(docs: DataFrame, odds: dict[str, float]) -> DataFrame:
    """Per row doc_id, the number of strict spans of each kind, their SHA-256
    digest, and all spans as kind:start:end in code points. Null and empty
    texts have none; repeated rows are judged alike."""
    spans = personal_spans(F.coalesce("text", F.lit("")), odds)
    found = docs.select("doc_id", *(c.alias(f"{part}_{k}") for k in KINDS for part, c in zip(("strict", "all"), spans[k])))
    joined = lambda part: F.array_join(F.concat(*(_listed(k, F.col(f"{part}_{k}")) for k in KINDS)), ",")
    return found.select("doc_id", *(F.size(f"strict_{k}").cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(joined("strict"), 256).alias("base_sha256"), joined("all").alias("spans"))


def redact(docs: DataFrame, odds: dict[str, float]) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets."""
    spans = personal_spans(docs["text"], odds)

    def labelled(kind: str) -> Column:
        return F.transform(spans[kind][1], lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                              F.lit(f"[{kind.upper()}]").alias("label")))

    named = F.array_sort(F.concat(*map(labelled, KINDS)))
    rows = with_row(docs, spans=named)
    text = F.col("document.text")

    def cut_block(last: Column, block: Column) -> Column:
        """The text from the end of the last block to the end of this one, redacted."""
        end = F.greatest(last["at"], F.coalesce(F.array_max(F.transform(block, lambda s: s["end"])), F.lit(0)))

        def cut(piece: Column) -> Column:
            def step(done: Column, s: Column) -> Column:
                gap = F.substr(piece, done["at"] - last["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
                return F.struct(F.greatest(s["end"], done["at"]).alias("at"),
                                F.when(s["start"] >= done["at"], F.concat(done["text"], gap, s["label"])).otherwise(done["text"]).alias("text"))

            return F.aggregate(block, F.struct(last["at"].alias("at"), F.lit("").alias("text")), step)

        return _bound(F.substr(text, last["at"] + 1, end - last["at"]), cut)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = _bound(_in_blocks(F.col("spans"), start, cut_block, 64), lambda done: F.concat(
        F.array_join(F.transform(done, lambda d: d["text"]), ""), F.substr(text, F.element_at(done, -1)["at"] + 1)))
    return rows.withColumn("clean", F.when(F.size("spans") > 0, clean).otherwise(text)).select(
        *(F.col("clean").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = table(spark, data_dir, "documents")
    return find_personal_data(docs, train_span_classifier(docs))
