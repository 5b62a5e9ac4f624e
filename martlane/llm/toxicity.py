"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled texts: they share a body of
ordinary words, and one of them also holds the words that toxic texts use far
more than ordinary ones do. A text is cut into windows of a few words, and each
window is compressed with either dictionary. Where the toxic dictionary saves
bytes, the window resembles toxic text, also in word forms never seen before.
Calibrated weights turn a text's savings into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.llm.labelled import class_share, class_weights, logistic_fit, training_sample
from martlane.llm.workers import find_package

WINDOW_WORDS = 16
LEVEL = 9
# zstandard's usual dictionary size, in bytes.
DICTIONARY_BYTES = 110_000
# The most that toxic words take of it; beyond that, the rarest ones are left out.
TOXIC_BYTES = DICTIONARY_BYTES // 4
# Labelled texts of either class that the dictionaries and weights are fitted on.
TRAINING_TEXTS = 4_000
# A word is toxic if toxic texts use it this many times as often, and the
# log-likelihood ratio of the two rates is at least this large.
TOXIC_RATIO = 4.0
TOXIC_EVIDENCE = 30.0
# Bytes saved in one window from which on its saving counts.
TOXIC_SAVING = 4

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _word_uses(sample: DataFrame) -> DataFrame:
    """For each word, the different words it follows in toxic and in ordinary
    texts. Copies of one text repeat their contexts and so count once."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    pairs = (sample.select("target", words.alias("word"))
             .withColumn("before", F.concat(F.array(F.lit("")), "word"))
             .select("target", F.explode(F.arrays_zip("before", "word")).alias("pair"))
             .select("target", "pair.*").where("word is not null").distinct())
    return pairs.groupBy("word").agg(F.count_if(F.col("target") == 1).alias("toxic"),
                                     F.count_if(F.col("target") == 0).alias("ordinary"))


def _dictionaries(sample: DataFrame) -> tuple[bytes, bytes]:
    uses = _word_uses(sample).cache()
    total = uses.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).first()
    all_toxic, all_ordinary = (total.toxic or 0) + 1, (total.ordinary or 0) + 1
    toxic, ordinary = F.col("toxic"), F.col("ordinary")
    both = (toxic + ordinary) / F.lit(all_toxic + all_ordinary)
    evidence = 2 * (toxic * F.log(toxic / all_toxic / both)
                    + F.when(ordinary > 0, ordinary * F.log(ordinary / all_ordinary / both)).otherwise(0))
    marked = (toxic > 0) & (evidence >= TOXIC_EVIDENCE) & (
        (toxic + 0.5) / all_toxic >= TOXIC_RATIO * (ordinary + 0.5) / all_ordinary)
    # More words than this never fit into a dictionary.
    most = DICTIONARY_BYTES // 4
    bad = [r.word for r in uses.where(marked).orderBy(toxic.desc(), "word").limit(most).collect()]
    good = [r.word for r in uses.where(~marked | toxic.isNull()).orderBy(ordinary.desc(), "word").limit(most).collect()]
    uses.unpersist()
    # The most frequent words stand at the end, where references are shortest.
    bad_text = " ".join(reversed(bad)).encode()[-TOXIC_BYTES:]
    body = " ".join(reversed(good)).encode()
    shared = body[-(DICTIONARY_BYTES - len(bad_text)):]
    filler = body[:len(body) - len(shared)][-len(bad_text):] if bad_text else b""
    return bad_text + b" " + shared, filler + b" " + shared


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False)


def _savings(text: str | None, toxic, ordinary) -> tuple[float, ...]:
    """What a text's windows save with the toxic dictionary: the largest
    saving, the sum of the next two, all savings that count, and the windows."""
    words = _WORD.findall((text or "").lower())
    windows = [" ".join(words[i:i + WINDOW_WORDS]).encode() for i in range(0, len(words), WINDOW_WORDS)]
    saved = sorted((len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows), reverse=True)
    if not saved:
        return 0.0, 0.0, 0.0, 0.0
    return (saved[0], sum(saved[1:3]), np.log1p(sum(max(0, s - TOXIC_SAVING + 1) for s in saved)), np.log(len(saved)))


def _with_savings(docs: DataFrame, toxic: bytes, ordinary: bytes, weights, extra: str) -> DataFrame:
    """``docs`` scored with ``weights``, or with the savings where it is None."""
    find_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast((toxic, ordinary))

    def score(batches):
        pair = [_compressor(part) for part in content.value]
        for batch in batches:
            found = np.array([_savings(text, *pair) for text in batch.column("text").to_pylist()]).reshape(-1, 4)
            rest = [batch.column(i) for i in range(1, batch.num_columns)]
            if weights is None:
                result = pa.array(list(found), pa.list_(pa.float64()))
            else:
                result = 1 / (1 + np.exp(-np.clip(found @ np.array(weights[:-1]) + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*rest, pa.array(result)], [*batch.schema.names[1:], "score"])

    return docs.mapInArrow(score, f"{extra}, score {'array<double>' if weights is None else 'double'}")


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit on up to ``TRAINING_TEXTS`` labelled texts of either class.

    Three quarters of them give the dictionaries, the rest the weights. With
    too few labels the dictionaries are alike, and scores stay near the share
    of toxic labels.
    """
    sample = training_sample(docs.select("doc_id", "text"), labels, label, TRAINING_TEXTS)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))
    toxic, ordinary = _dictionaries(sample.where(part != 0))
    rows = _with_savings(sample.where(part == 0).select("text", F.col("target").cast("int").alias("target")),
                         toxic, ordinary, None, "target int").collect()
    share = class_share(labels, label)
    if len({r.target for r in rows}) < 2:
        return ToxicityModel(toxic, ordinary, (0.0,) * 4 + (float(np.log(share / (1 - share))),))
    target = np.array([r.target for r in rows])
    beta = logistic_fit(np.array([r.score for r in rows]), target, class_weights(target, share))
    return ToxicityModel(toxic, ordinary, tuple(beta.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row of ``docs``.

    Only the text counts. Null and empty texts, and texts without letters, get
    the score of a text that saves nothing. Repeated rows are scored alike, and
    an empty table gives no rows.
    """
    return _with_savings(docs.select("text", F.col("doc_id").cast("long")),
                         model.toxic, model.ordinary, model.weights, "doc_id long")
