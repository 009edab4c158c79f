"""Finds secrets in texts: by patterns, and by how random a string looks.

Three patterns find credentials with a telling form or name.  Other long strings go through
a battery of randomness tests, chosen by the encoding that their characters suggest: how
evenly the alphabet is used (chi-squared), how often digits, capitals and small letters
take turns (runs), and whether a character tells something about the next one (serial
correlation).  How high a string must score follows from all strings of like encoding and
length, so that few of those reported are ordinary words.  All of it runs on DataFrame
functions, within each row.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import work_dir

#: Kinds found by patterns, in the order in which spans with the same start are listed.
#: Each with the least number of characters that its group must hold.
PATTERNS = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
               r"([A-Za-z0-9+/_.=-]+)", 6),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

#: Strings that the randomness tests look at.
STRING = r"([A-Za-z0-9+/_.=-]{20,})"


@dataclass(frozen=True)
class Encoding:
    """An alphabet in the order of its values, and what strings written in it look like."""

    name: str
    form: str
    alphabet: str

    def shares(self) -> list[float]:
        """Which part of the alphabet digits, capitals, small letters and signs are."""
        kinds = [str.isdigit, str.isupper, str.islower, lambda c: not c.isalnum()]
        return [sum(map(kind, self.alphabet)) / len(self.alphabet) for kind in kinds]


_DIGITS, _SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: The first that fits counts.
ENCODINGS = [
    Encoding("hex", r"^([0-9a-f]+|[0-9A-F]+)$", _DIGITS + "abcdef"),
    Encoding("base32", r"^[A-Z2-7]+$", _SMALL + "234567"),
    Encoding("small", r"^[a-z0-9]+$", _DIGITS + _SMALL),
    Encoding("base64", r"^[A-Za-z0-9+/_-]+$", _SMALL.upper() + _SMALL + _DIGITS + "+/"),
]

#: Probabilities that may serve as a limit; strings below the first are never reported.
LEVELS = [0.01, 0.03, 0.1, 0.3, 0.5]

SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def _held(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, of the same type, with the value computed once and not for each use."""
    return F.aggregate(F.array(F.lit(0)), value, lambda held, _: then(held))


def _running(values: Column) -> Column:
    """Running totals of an array, in as many passes as its length has binary digits."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + F.lit(1))).cast("int"))
    return F.aggregate(passes, values, lambda sums, k: F.transform(
        sums, lambda v, i: v + F.coalesce(
            F.get(sums, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0).cast("long"))))


def matches(rows: DataFrame, text: str, pattern: str, name: str) -> DataFrame:
    """Adds the leftmost non-overlapping matches: (start, end, value), counted in characters.

    ``pattern`` has one group, the value.  Every match is taken together with what stands
    between it and the one before, so that lengths add up to places.
    """
    whole = F.lit(rf"(?s)\G(.*?)({pattern})")
    any_there = F.col(text).rlike(pattern)
    parts = [F.when(any_there, F.regexp_extract_all(text, whole, F.lit(i))) for i in (1, 2, 3)]
    rows = rows.withColumns(dict(zip(("_gaps", "_hits", "_values"), parts, strict=True)))
    rows = rows.withColumn("_ends", _running(F.transform(F.arrays_zip("_gaps", "_hits"), lambda x: (
        F.length(x["_gaps"]) + F.length(x["_hits"])).cast("long"))))
    return rows.withColumn(name, F.transform(
        F.arrays_zip("_ends", "_hits", "_values"), lambda x: F.struct(
            (x["_ends"] - F.length(x["_hits"])).alias("start"), x["_ends"].alias("end"),
            x["_values"].alias("value")))).drop("_gaps", "_hits", "_values", "_ends")


def _above(z: Column) -> Column:
    """The chance that a standard normal value is greater, by a logistic approximation."""
    z = F.least(F.greatest(z, F.lit(-12.0)), F.lit(12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(value: Column, encoding: Encoding) -> Column:
    """How likely a random string of this encoding gives test results as unusual as ``value``.

    The three tests' probabilities are combined by Fisher's method.
    """
    k, text = len(encoding.alphabet), F.translate(value, "-_", "+/")
    if encoding.name != "base64":
        text = F.lower(text)
    n = F.length(text).cast("double")
    # Chi-squared against equal use, turned into a normal value by its cube root.
    squares = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: total + (
        F.pow(F.length(text) - F.length(F.replace(text, c, F.lit(""))), F.lit(2))))
    spread = 2 / (9 * (k - 1))
    even = (F.cbrt((squares * k / n - n) / (k - 1)) - (1 - spread)) / math.sqrt(spread)

    # Changes between digits, capitals, small letters and signs, which a random string makes
    # by the shares of these kinds in the alphabet.
    shares = encoding.shares()
    change = 1 - sum(p * p for p in shares)
    twice = sum(p * (1 - p) ** 2 for p in shares)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        text, "[0-9]", "0"), "[A-Z]", "A"), "[a-z]", "a"), "[+/]", "+")
    changes = F.regexp_count(kinds, F.lit("0(?!0|$)|A(?!A|$)|a(?!a|$)|\\+(?!\\+|$)"))
    variance = (n - 1) * (change - change ** 2) + 2 * (n - 2) * (twice - change ** 2)
    runs = (changes - (n - 1) * change) / F.sqrt(variance)

    mean, square = (k - 1) / 2, (k * k - 1) / 12
    codes = F.transform(F.split(text, ""), lambda c: F.call_function(
        "locate", c, F.lit(encoding.alphabet)) - F.lit(mean + 1))
    products = F.aggregate(codes, F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("last")),
                           lambda held, x: F.struct((held["sum"] + held["last"] * x).alias("sum"),
                                                    x.cast("double").alias("last")))["sum"]
    serial = products / (square * F.sqrt(n - 1))

    tests = [_above(even), 2 * _above(F.abs(runs)), 2 * _above(F.abs(serial))]
    half = -sum(F.log(F.greatest(p, F.lit(1e-30))) for p in tests)
    return F.exp(-half) * (1 + half + half * half / 2)


def _tested(found: Column) -> Column:
    """(start, end, group, level) of strings: what they are compared with, and which of
    ``LEVELS`` their tests reach, counted from 1."""
    def test(x: Column) -> Column:
        bare, result = F.regexp_replace(x["value"], "[.=]", ""), F.lit(None)
        for encoding in reversed(ENCODINGS):
            result = F.when(bare.rlike(encoding.form), F.struct(
                F.concat(F.lit(encoding.name + " "), F.floor(F.log2(F.length(bare))).cast("string"))
                .alias("group"), randomness(bare, encoding).alias("p"))).otherwise(result)
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), result.alias("test"))

    def level(x: Column) -> Column:
        reached = sum((x["test"]["p"] >= p).cast("int") for p in LEVELS)
        return F.struct(x["start"].alias("start"), x["end"].alias("end"),
                        x["test"]["group"].alias("group"), reached.alias("level"))

    return F.transform(F.filter(F.transform(found, test), lambda x: x["test"].isNotNull()), level)


def _limits(strings: DataFrame, false_share: float) -> dict[str, int]:
    """From which level on the strings of each group are reported.

    Random strings reach a probability of p in 1 - p of all cases, so those above one half
    tell how many there are at every level; what is there beyond them is ordinary text.
    The lowest level counts at which that is at most ``false_share`` of the strings, but for
    two standard deviations of chance.  There are a few groups for each encoding.
    """
    counts = strings.groupBy("group").agg(*[
        F.count(F.when(F.col("level") > i, F.lit(1))).alias(f"n{i}") for i in range(len(LEVELS))])
    upper, limit = F.col(f"n{len(LEVELS) - 1}"), F.lit(None).cast("int")
    for i in reversed(range(len(LEVELS))):
        expected = upper * ((1 - LEVELS[i]) / (1 - LEVELS[-1]))
        fits = F.col(f"n{i}") * (1 - false_share) - expected <= 2 * F.sqrt(upper + F.lit(1))
        limit = F.when(fits, F.lit(i + 1)).otherwise(limit)
    return {r["group"]: r["limit"] for r in counts.select("group", limit.alias("limit")).collect()}


def _at_least(characters: int) -> Callable[[Column], Column]:
    return lambda x: F.length(x["value"]) >= characters


def _spans(found: Column, kind: str) -> Column:
    """The places of what was found as ``SPANS``; null counts as nothing."""
    return F.coalesce(F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
        x["end"].alias("end"))).cast(SPANS), F.array().cast(SPANS))


def of_kind(secrets: Column, *kinds: str) -> Column:
    """Only the spans of these kinds."""
    return F.filter(secrets, lambda x: x["kind"].isin([KINDS.index(k) for k in kinds]))


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """(doc_id, secrets) for every row of ``docs``, which needs doc_id and text.

    ``secrets`` lists spans as (start, kind, end) by start, then kind: ``kind`` is a place in
    ``KINDS``, and places are characters, the end exclusive.  Every match of ``PATTERNS``
    that is long enough is there.  Strings of 20 or more characters that look random are
    added as kind ``random``, unless a pattern's span ends where they do; about
    ``false_share`` of them may be ordinary text.  Null and empty texts have no secrets.

    Texts are read once, and no row is moved; only places and test results are stored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    for kind, (pattern, _) in PATTERNS.items():
        rows = matches(rows, "_text", pattern, kind)
    rows = matches(rows, "_text", STRING, RANDOM)
    known = [_spans(F.filter(F.col(kind), _at_least(least)), kind)
             for kind, (_, least) in PATTERNS.items()]
    path = f"{work_dir(docs.sparkSession, 'secrets')}/found"
    rows.select("doc_id", F.concat(*known).alias("known"),
                _tested(F.col(RANDOM)).alias("strings")).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)

    limits = _limits(found.select(F.explode("strings").alias("x")).select("x.*"), false_share)
    pairs = [F.lit(x) for pair in limits.items() if pair[1] is not None for x in pair]
    limit = F.create_map(*pairs) if pairs else F.lit(None).cast("map<string,int>")
    added = _spans(F.filter("strings", lambda x: x["level"] >= limit[x["group"]]), RANDOM)
    # By their ends, a random string comes right behind a known span with the same one.
    by_end = F.array_sort(F.transform(F.concat("known", added), lambda x: F.struct(
        x["end"].alias("end"), x["kind"].alias("kind"), x["start"].alias("start"))))
    new = _held(by_end, lambda all_: F.filter(all_, lambda x, i: (
        (x["kind"] < len(PATTERNS)) | (i == 0)
        | (F.get(all_, i - 1)["end"] != x["end"]))))
    return found.select("doc_id", F.array_sort(F.transform(new, lambda x: F.struct(
        x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))))
        .alias("secrets"))


def listed(secrets: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")
