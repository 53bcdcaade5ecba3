"""Personal data in documents: patterns, and spans that weak labelers agree on.

Base patterns find e-mail and IP addresses, card and phone numbers, and those spans
always count. Looser patterns propose more: addresses spelt out to hide from
robots, and phone numbers without a country code. Labelers vote on every span by its
format, a gazetteer, the words before it and a plausibility check. Expectation
maximisation estimates from the votes alone how reliable each labeler is for each
kind, and the resulting probabilities train a naive Bayes span classifier, which
decides on the proposed spans.

Everything runs as built-in SQL functions inside a document's row. The driver sees
one count per combination of votes, a table that does not grow with the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import read_documents, staged

KINDS = ("email", "ip", "card", "phone")

# A match starts a run of its characters or goes on where the last match ended. The
# lookbehinds only save the search from trying every later start inside a run, and
# possessive groups keep long runs off the regex engine's stack.
_NAME, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@{_HOST}+(?:\.{_HOST}+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSED_PATTERNS = {
    "email": rf"(?<!{_NAME}){_NAME}{{1,64}}+ ?[\[(] ?(?:at|AT|@) ?[\])] ?{_HOST}{{1,63}}(?:(?: ?[\[(] ?(?:dot|DOT) ?[\])] ?|\.){_HOST}{{1,63}}){{1,4}}+",
    "phone": r"(?<![0-9A-Za-z+.,/-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{2,4}(?:[ .-][0-9]{2,4})?(?![0-9.,-])",
}

LABELERS = ("format", "gazetteer", "context", "check")
STRICT_FORMATS = {
    "email": r"^[A-Za-z][A-Za-z0-9._-]*@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$",
    "ip": r"^(?:[1-9][0-9]{0,2})(?:\.[0-9]{1,3}){3}$",
    "card": r"^(?:[0-9]{4}[ -]?){3}[0-9]{1,7}$",
    "phone": r"^(?:\+[0-9]{1,3}[ .-]|\([0-9]+\)|0)[0-9(). -]+$",
}
# Common top-level domains, leading digits of card networks, and calling codes or trunk prefixes.
GAZETTEERS = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|us|ca)$",
    "ip": r"^(?!0\.|127\.|255\.)",
    "card": r"^(?:3[47]|4|5[1-5]|6)",
    "phone": r"^(?:\+(?:1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])|\(|0)",
}
CONTEXTS = {
    "email": r"(?i)(?:mail|contact|write to|correo|kontakt|courriel)\W*$",
    "ip": r"(?i)(?:\bip|address|host|server|from|adresse|servidor)\W*$",
    "card": r"(?i)(?:card|visa|carte|karte|tarjeta)\W*(?:n[o°r]\W*|number\W*)?$",
    "phone": r"(?i)(?:phone|tel|call|fax|mobile?|cell|telefon|t[ée]l[ée](?:phone|fono))\W*(?:n[o°r]\W*|number\W*)?$",
}
MISLEADING = r"(?i)(?:version|isbn|issn|order|invoice|ref|article|build|page|section|\bid|\$|€)\W*$"

PREFIX_BLOCK = 500


def running_starts(lengths: Column) -> Column:
    """Sum of all earlier elements, for each element of an array column.

    Sums run in blocks, because appending to an array copies it.
    """
    def starts(values: Column, first: Column) -> Column:
        sums = F.aggregate(values, F.array(first), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
        return F.slice(sums, 1, F.size(values))

    zero = F.lit(0).cast("long")
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / PREFIX_BLOCK).cast("int")),
                         lambda b: F.slice(lengths, b * PREFIX_BLOCK + 1, PREFIX_BLOCK))
    sums = F.transform(blocks, lambda block: F.aggregate(block, zero, lambda a, x: a + x))
    block_starts = starts(sums, zero)
    return F.flatten(F.transform(F.arrays_zip(blocks.alias("block"), block_starts.alias("first")), lambda x: starts(x["block"], x["first"])))


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    digits = F.translate(value, "+ ().-", "")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _votes(kind: str, value: Column, before: Column) -> dict[str, Column]:
    """1 (personal data), -1 (not) or 0 (no opinion) of each labeler."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {
        "format": F.when(value.rlike(STRICT_FORMATS[kind]), 1).otherwise(-1),
        "gazetteer": F.when(value.rlike(GAZETTEERS[kind]), 1).otherwise(-1),
        "context": F.when(before.rlike(CONTEXTS[kind]), 1).when(before.rlike(MISLEADING), -1).otherwise(0),
        "check": (F.when(digits.between(9, 15), 1).otherwise(-1) if kind == "phone" else F.lit(0)),
    }


def _spans(kind: str, pattern: str, base: bool, found: str, around: str) -> Column:
    """The valid matches in column ``found``, placed by the texts ``around`` them."""
    lengths = F.transform(F.col(found), lambda value, k: (F.length(F.get(around, k)) + F.length(value)).cast("long"))
    placed = F.arrays_zip(F.col(found).alias("value"), running_starts(lengths).alias("at"))

    def span(x: Column, k: Column) -> Column:
        value, gap = x["value"], F.get(around, k)
        start = (x["at"] + F.length(gap)).cast("long")
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + F.length(value)).alias("end"), F.lit(base).alias("base"),
                        F.struct(*(v.cast("tinyint").alias(k) for k, v in _votes(kind, value, F.right(gap, F.lit(24))).items())).alias("votes"),
                        (_valid(kind, value) if base else F.lit(True)).alias("valid"))

    return F.when(F.size(found) > 0, F.filter(F.transform(placed, span), lambda x: x["valid"]))


def candidate_spans(documents: DataFrame) -> DataFrame:
    """doc_id and every base and proposed span of the whole text, with its votes."""
    searches = [(kind, pattern, True) for kind, pattern in BASE_PATTERNS.items()]
    searches += [(kind, pattern, False) for kind, pattern in PROPOSED_PATTERNS.items()]
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    matched = texts.select("*", *(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(f"found{i}")
                                  for i, (_, pattern, _) in enumerate(searches)))
    split = matched.select("*", *(F.when(F.size(f"found{i}") > 0, F.split("text", pattern, -1)).alias(f"around{i}")
                                  for i, (_, pattern, _) in enumerate(searches))).drop("text")
    none = F.array()
    spans = split.select("doc_id", *(F.coalesce(_spans(kind, pattern, base, f"found{i}", f"around{i}"), none).alias(f"spans{i}")
                                     for i, (kind, pattern, base) in enumerate(searches)))
    n = len(BASE_PATTERNS)
    both = spans.select("doc_id", F.concat(*(f"spans{i}" for i in range(n))).alias("base"),
                        F.concat(*(f"spans{i}" for i in range(n, len(searches)))).alias("proposed"))
    fresh = F.filter("proposed", lambda p: ~F.exists("base", lambda b: (b["start"] < p["end"]) & (p["start"] < b["end"])))
    return both.select("doc_id", F.concat("base", fresh).alias("spans"))


Counts = dict[tuple[int, tuple[int, ...]], int]


def estimate(counts: Counts, rounds: int = 50) -> dict[tuple[int, tuple[int, ...]], float]:
    """Probability that spans with these votes are personal data, by expectation maximisation.

    Each labeler has, per kind, a rate of positive votes on true and on false spans.
    The first guess is the balance of votes; no labels are needed.
    """
    belief = {key: (1 + sum(v > 0 for v in key[1])) / (2 + sum(v != 0 for v in key[1])) for key in counts}
    for _ in range(rounds):
        true, false = defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)
        for (kind, votes), n in counts.items():
            p = belief[kind, votes]
            for i, vote in [(None, 1), *enumerate(votes)]:
                if vote:
                    true[kind, i, vote] += n * p
                    false[kind, i, vote] += n * (1 - p)
        for kind, votes in belief:
            odds = math.log(true[kind, None, 1] / false[kind, None, 1])
            for i, vote in enumerate(votes):
                if vote:
                    odds += math.log(true[kind, i, vote] / (true[kind, i, 1] + true[kind, i, -1]))
                    odds -= math.log(false[kind, i, vote] / (false[kind, i, 1] + false[kind, i, -1]))
            belief[kind, votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def classifier_weights(counts: Counts, belief: dict) -> dict[str, float]:
    """Log odds of a naive Bayes classifier trained on the estimated probabilities: one per
    kind and labeler's vote, no opinion included, and a prior per kind."""
    true, false = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
    for (kind, votes), n in counts.items():
        for key in (f"{kind}", *(f"{kind}:{i}:{v}" for i, v in enumerate(votes))):
            true[key] += n * belief[kind, votes]
            false[key] += n * (1 - belief[kind, votes])
    prior = {k: math.log(true[k] / false[k]) for k in true if ":" not in k}
    return {k: math.log(true[k] / false[k]) - (0 if k in prior else prior[k.split(":")[0]]) for k in true}


def personal_data(documents: DataFrame) -> DataFrame:
    """The personal data in every row of ``documents``.

    Columns: doc_id, n_email, n_ip, n_card and n_phone (base spans), base_sha256 and
    spans. A span is written kind:start:end in code points, end exclusive; spans are in
    text order, joined by commas. base_sha256 is the digest of the base spans written
    so, and ``spans`` holds those and the ones the classifier adds. A null text has no
    spans. Repeated rows are all returned; other columns of ``documents`` are ignored;
    an empty table gives an empty result.
    """
    rows = staged(candidate_spans(documents), "personal-data")
    votes = rows.select(F.explode("spans").alias("span")).groupBy("span.kind", "span.votes").count().collect()
    counts = {(r["kind"], tuple(r["votes"])): r["count"] for r in votes}
    weights = classifier_weights(counts, estimate(counts))
    odds = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else None

    def accepted(span: Column) -> Column:
        kind = span["kind"].cast("string")
        keys = [kind, *(F.concat(kind, F.lit(f":{i}:"), span["votes"][name].cast("string")) for i, name in enumerate(LABELERS))]
        return sum((F.coalesce(F.element_at(odds, key), F.lit(0.0)) for key in keys), F.lit(0.0)) > 0

    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["base"])
    kept = F.filter("spans", lambda s: s["base"] | accepted(s)) if weights else F.col("spans")
    kinds = F.transform(base, lambda s: s["kind"])
    return rows.select(
        "doc_id", *((F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(written(base), 256).alias("base_sha256"), written(kept).alias("spans"))


def personal_data_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds e-mail or IP addresses, card or phone numbers."""
    return personal_data(read_documents(spark, sf_dir))
