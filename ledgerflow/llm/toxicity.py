"""Toxicity scores from boosted trees over dense text features.

The features are densities of insulting words, from a short fixed list and from a
lexicon learned from labelled texts, their nearness to words that address the reader,
and rates of capitals, punctuation and obfuscated spelling.  Isotonic regression on
rows that the trees did not see turns the trees' output into a calibrated score.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ledgerflow.llm.tasks import schema_with, slices, texts, whole_row
from ledgerflow.session import checkpoint_root
from ledgerflow.udf import ship_by_value

#: Common insults, lower case: English, German, French and Spanish.
INSULTS = frozenset("""
bastard clown coward disgusting dumb fool garbage idiot imbecile jerk loser moron pathetic
scum stupid trash ugly vermin worthless
abschaum arschloch blödmann dummkopf feigling idioten idiotin trottel versager widerlich
abruti connard crétin débile imbécile minable ordure pourriture raclure
asqueroso basura cobarde escoria estúpido idiota imbécil inútil patético
""".split())

#: Words that address the reader, in the same languages.
SECOND_PERSON = frozenset("""
you your you're yours yourself du dich dir dein deine euch ihr tu te toi ton ta vous votre
tú ti tu usted ustedes vosotros
""".split())

#: Letters that are often replaced by a digit or sign.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")

STEMS = (4, 5, 6)
SKETCH = 4
NEAR = 4
FEATURES = ("insult_density", "learned_density", "learned_words", "near_you", "capitals",
            "shouted_words", "exclamation", "punctuation", "obfuscated", "log_words")

_INSULT, _LEARNED, _YOU, _SHOUTED, _OBFUSCATED = 1, 2, 4, 8, 16
_EDGES = ".,;:!?\"'()[]{}«»„“”*&%$#|¡¿"


class WordFlags(dict):
    """Looks up what a word is; words met before are remembered up to a limit."""

    def __init__(self, learned: frozenset[str]):
        super().__init__()
        self.learned = learned

    def __missing__(self, word: str) -> int:
        bare = word.strip(_EDGES)
        low = bare.lower()
        flags = _INSULT if low in INSULTS else 0
        if low in self.learned or any(low[:n] + "-" in self.learned for n in STEMS):
            flags |= _LEARNED
        if low in SECOND_PERSON:
            flags |= _YOU
        if len(bare) > 2 and bare.isupper():
            flags |= _SHOUTED
        if len(low) > 3 and not low.isalpha():
            plain = low.translate(LOOKALIKES)
            plain = "".join(c for c in plain if c.isalpha())
            if low[0].isalpha() and low[-1].isalpha() and not low.isdigit():
                flags |= _OBFUSCATED
            if plain in INSULTS or plain in self.learned:
                flags |= _INSULT
        if len(self) > 500_000:
            self.clear()
        self[word] = flags
        return flags


def text_features(text: str, flags: WordFlags) -> list[float]:
    """The features of one whole text, in the order of ``FEATURES``."""
    words = text.split()
    f = np.fromiter(map(flags.__getitem__, words), np.uint8, len(words))
    n, size = max(1, len(words)), max(1, len(text))
    bad = np.flatnonzero(f & (_INSULT | _LEARNED))
    you = np.flatnonzero(f & _YOU)
    near = 0
    if len(bad) and len(you):
        at = np.searchsorted(you, bad)
        gap = np.minimum(np.abs(bad - you[np.minimum(at, len(you) - 1)]),
                         np.abs(bad - you[np.maximum(at - 1, 0)]))
        near = int((gap <= NEAR).sum())
    raw = np.frombuffer(text.encode(), np.uint8)
    share = np.bincount(raw, minlength=128)
    marks = int(share[33:48].sum() + share[58:65].sum() + share[91:97].sum())
    learned = int((f & _LEARNED > 0).sum())
    return [float((f & _INSULT > 0).sum()) / n, learned / n, float(min(learned, 50)), near / n,
            float(share[65:91].sum()) / size, float((f & _SHOUTED > 0).sum()) / n,
            float(share[33]) / size, marks / size, float((f & _OBFUSCATED > 0).sum()) / n,
            float(np.log1p(len(words)))]


def add_features(docs: DataFrame, learned: frozenset[str]) -> DataFrame:
    """Adds the array ``_features`` and drops the text."""
    schema = schema_with(docs.drop("text"), "_features", ArrayType(DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = WordFlags(learned)
        for part in (part for batch in batches for part in slices(batch, "text")):
            found = [text_features(text, flags) for text in texts(part, "text")]
            rest = part.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(found)],
                                             [*rest.schema.names, "_features"])

    return docs.mapInArrow(run, schema)


def _terms(text: str) -> set[str]:
    words = {w.strip(_EDGES).lower() for w in text.split()}
    return words | {w[:n] + "-" for w in words for n in STEMS if len(w) >= n}


def learn_lexicon(labelled: DataFrame, least: int = 6, share: float = 0.7,
                  size: int = 5_000) -> frozenset[str]:
    """Words and word beginnings (``stem-``) that mark toxic texts.

    ``labelled`` has doc_id, text and toxic.  A term must occur in ``least`` toxic texts and at
    least ``share`` of the texts with it, at equal numbers of both kinds, must be toxic;
    of those the ``size`` most frequent are returned.  Texts of one label that share the
    ``SKETCH`` least hashes of their long words are copies of each other and count once, so
    that the rare words of an often-copied text do not look like a sign of toxicity.
    """
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            long_words = [{w for w in t.split() if len(w) > 7} or {t} for t in batch["text"]]
            batch["mark"] = [str(sorted(zlib.crc32(w.encode()) for w in words)[:SKETCH])
                             for words in long_words]
            yield batch

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                total[toxic].update(_terms(text))
        terms = list(total[1])  # a term of no toxic text here adds nothing to the numerator
        clean = [t for t in total[0] if t not in total[1]]
        yield pd.DataFrame({"term": terms + clean,
                            "bad": [total[1][t] for t in terms] + [0] * len(clean),
                            "good": [total[0][t] for t in terms + clean]})

    once = (labelled.select("doc_id", "text", "toxic").mapInPandas(
        sketch, "doc_id long, text string, toxic int, mark string").groupBy("mark", "toxic")
        .agg(F.min(F.struct("doc_id", "text")).alias("_one")).select("_one.text", "toxic"))
    counts = once.mapInPandas(count, "term string, bad long, good long")
    kinds = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    rate = F.col("bad") / kinds.get(1, 1)
    chosen = (counts.groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
              .where((F.length("term") > 2) & (F.col("bad") >= least)
                     & (rate / (rate + F.col("good") / kinds.get(0, 1)) >= max(share, 0.5))
                     & (F.col("bad") / (F.col("bad") + F.col("good")) >= share))
              .orderBy(F.desc("bad"), "term").limit(size))
    return frozenset(r["term"] for r in chosen.collect())


@dataclass
class ToxicityModel:
    """A lexicon, boosted trees and their calibration; ``rate`` is used without trees."""

    learned: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    rate: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Returns ``docs`` without its text but with ``score``, from 0 to 1.

        Only the text is used.  Every row is scored; null and empty texts are texts
        without words.
        """
        if self.trees is None:
            return docs.drop("text", "score").withColumn("score", F.lit(self.rate))
        found = add_features(docs.drop("score"), self.learned)
        found = found.withColumn("_vector", array_to_vector("_features"))
        found = self.trees.transform(found)
        found = found.withColumn("_tree_score", vector_to_array("_probability")[1])
        found = self.calibration.transform(found)
        return found.withColumn("score", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "_score"))
                                ).select(*docs.drop("text", "score").columns, "score")


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, seed: int = 7
        ) -> ToxicityModel:
    """Trains a model on labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; other rows are
    ignored).  About ``max_rows`` labelled documents are used, drawn by a hash of their
    id; this bound keeps training equally long for any corpus.  Without both kinds of
    labels, the model gives every text the share of toxic labels (0 without labels).
    """
    checkpoint_root(docs.sparkSession)
    marked = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    total = marked.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    chosen = marked.where(draw < int(1_000_000 * min(1.0, max_rows / max(total, 1))))
    # At most about max_rows ids are chosen, so they can be sent to every task.
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "doc_id").checkpoint())
    kinds = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    if len(kinds) < 2:
        return ToxicityModel(frozenset(), None, None, float(bool(kinds.get(1))))
    learned = learn_lexicon(sample)
    rows = add_features(sample, learned).select(
        "doc_id", F.col("toxic").cast("double").alias("toxic"),
        array_to_vector("_features").alias("_vector")).coalesce(4).checkpoint()
    held = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(4)) == 0
    learner = GBTClassifier(featuresCol="_vector", labelCol="toxic", predictionCol="_class",
                            maxIter=20, maxDepth=3, seed=seed)
    learner.setRawPredictionCol("_raw").setProbabilityCol("_probability")
    trees = learner.fit(rows.where(~held))
    scored = trees.transform(rows.where(held)).select(
        "toxic", vector_to_array("_probability")[1].alias("_tree_score"))
    if not scored.head(1):
        scored = trees.transform(rows).select(
            "toxic", vector_to_array("_probability")[1].alias("_tree_score"))
    calibration = IsotonicRegression(featuresCol="_tree_score", labelCol="toxic",
                                     predictionCol="_score").fit(scored)
    return ToxicityModel(learned, trees, calibration, 0.0)


#: One document in four is never learned from: those whose id's CRC-32 leaves this remainder.
HELD_OUT = 2


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for measuring and never learned from; null ids are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == HELD_OUT,
                      F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Scores every document: doc_id, held_out, score and predicted (1 from ``threshold``).

    The model learns from labelled rows that are not held out.  One row per input row,
    repeated rows included; null and empty texts are scored as texts without words.
    """
    model = fit(docs, labels.where(~held_out()))
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score under ``threshold``, with all their columns."""
    model = fit(docs, labels.where(~held_out()))
    kept = docs.select("text", whole_row(docs))
    return model.score(kept).where(F.col("score") < threshold).select("_row.*")


ship_by_value(__name__)
