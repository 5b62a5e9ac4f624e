"""Text quality with a factorisation machine.

Inputs are hashed words, statistics of the text's structure and numeric
metadata. Besides one weight per input, every pair of inputs has a weight: the
product of two short factor vectors. The sum over all pairs equals half the
difference between the square of the summed factors and the sum of their
squares, so a text is scored in time linear in its inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.llm.labelled import class_share, class_weights, training_sample
from martlane.llm.word_hashes import text_groups, word_hashes
from martlane.llm.workers import find_package

WORD_BUCKETS = 2048
FACTORS = 8
# Labelled texts of either class that the model is fitted on.
TRAINING_TEXTS = 3_000
EPOCHS = 20
BATCH = 128
_STATISTICS = 7


@dataclass(frozen=True)
class QualityModel:
    metadata: tuple[str, ...]
    mean: np.ndarray
    scale: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray


def _byte_classes() -> np.ndarray:
    """For each byte value: upper-case letter, digit, punctuation, line end."""
    table = np.zeros((4, 256), np.float32)
    table[0, 65:91] = 1
    table[1, 48:58] = 1
    table[2, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1
    table[3, 10] = 1
    return table


def text_inputs(texts: list[bytes | None]) -> np.ndarray:
    """One row of inputs per text: word buckets, then structure statistics."""
    hashes, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    bucket = (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    words = np.bincount(owner * WORD_BUCKETS + bucket, minlength=len(texts) * WORD_BUCKETS)
    words = np.sqrt(words.reshape(len(texts), WORD_BUCKETS).astype(np.float32))
    filled = (words > 0).sum(axis=1)
    words /= np.sqrt(np.maximum(counts, 1))[:, None]
    repeats = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=len(texts))
    classes = _byte_classes()
    shares = np.array([classes @ np.bincount(np.frombuffer(text or b"", np.uint8), minlength=256)
                       / max(1, len(text or b"")) for text in texts])
    many = np.maximum(counts, 1)
    return np.column_stack([words, shares, np.log1p(counts), repeats / many, filled / np.minimum(many, WORD_BUCKETS)]
                           ).astype(np.float32)


def machine_output(inputs: np.ndarray, bias: float, linear: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Bias, linear part and all pairs, by the sum-of-squares identity."""
    return bias + inputs @ linear + 0.5 * ((inputs @ factors) ** 2 - inputs ** 2 @ factors ** 2).sum(axis=1)


def _fit_machine(inputs: np.ndarray, target: np.ndarray, weight: np.ndarray) -> tuple:
    """Minimise the weighted logistic loss with Adam steps."""
    random = np.random.default_rng(0)
    parts = [np.zeros(1), np.zeros(inputs.shape[1]), random.normal(0, 0.01, (inputs.shape[1], FACTORS))]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(inputs))
        for begin in range(0, len(order), BATCH):
            rows = order[begin:begin + BATCH]
            x = inputs[rows]
            output = machine_output(x, *parts)
            error = weight[rows] * (1 / (1 + np.exp(-np.clip(output, -30, 30))) - target[rows]) / len(rows)
            slopes = [np.array([error.sum()]), x.T @ error + 1e-5 * parts[1],
                      x.T @ (error[:, None] * (x @ parts[2])) - parts[2] * (x ** 2).T.dot(error)[:, None]
                      + 1e-5 * parts[2]]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                parts[i] = parts[i] - 0.01 * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return float(parts[0][0]), parts[1].astype(np.float32), parts[2].astype(np.float32)


def _selected(docs: DataFrame, metadata: tuple[str, ...], *more) -> DataFrame:
    numbers = [F.coalesce(F.col(f"`{name}`").cast("double"), F.lit(0.0)) for name in metadata]
    return docs.select(F.col("text").cast("binary").alias("text"),
                       F.array(*numbers).cast("array<double>").alias("metadata"), *more)


def _batch_inputs(batch, metadata: tuple[str, ...]):
    """Inputs of a batch, group by group, each with its range of rows."""
    texts = batch.column("text").to_pylist()
    numbers = np.array(batch.column("metadata").to_pylist(), np.float64).reshape(len(texts), len(metadata))
    numbers = np.sign(numbers) * np.log1p(np.abs(numbers))
    for a, b in text_groups(texts, 1 << 20):
        for begin in range(a, b, 512):
            end = min(b, begin + 512)
            yield begin, end, np.column_stack([text_inputs(texts[begin:end]), numbers[begin:end]])


def _probability(inputs: np.ndarray, model: QualityModel) -> np.ndarray:
    scaled = np.clip((inputs - model.mean) / model.scale, -8, 8)
    output = machine_output(scaled, model.bias, model.linear, model.factors)
    return (1 / (1 + np.exp(-np.clip(output, -30, 30)))).astype(np.float64)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                metadata: tuple[str, ...] = ()) -> QualityModel:
    """Fit on up to ``TRAINING_TEXTS`` labelled texts of either class.

    ``metadata`` names numeric columns of ``docs`` that may be used. With
    labels of one class only, every text scores near that class's share.
    """
    find_package(docs.sparkSession)
    sample = training_sample(docs, labels, label, TRAINING_TEXTS)

    def gather(batches):
        for batch in batches:
            for begin, end, inputs in _batch_inputs(batch, metadata):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.astype("<f2").tobytes() for row in inputs], pa.binary()),
                     batch.column("target").slice(begin, end - begin)], ["inputs", "target"])

    rows = (_selected(sample, metadata, F.col("target").cast("int").alias("target"))
            .mapInArrow(gather, "inputs binary, target int").collect())
    width = WORD_BUCKETS + _STATISTICS + len(metadata)
    inputs = np.array([np.frombuffer(r.inputs, "<f2") for r in rows], np.float32).reshape(-1, width)
    target = np.array([r.target for r in rows], np.float32)
    share = class_share(labels, label)
    mean, scale = np.zeros(width, np.float32), np.ones(width, np.float32)
    if len(set(target.tolist())) < 2:
        return QualityModel(metadata, mean, scale, float(np.log(share / (1 - share))),
                            np.zeros(width, np.float32), np.zeros((width, FACTORS), np.float32))
    mean[WORD_BUCKETS:] = inputs[:, WORD_BUCKETS:].mean(axis=0)
    scale[WORD_BUCKETS:] = inputs[:, WORD_BUCKETS:].std(axis=0) + 1e-3
    weight = class_weights(target, share).astype(np.float32)
    return QualityModel(metadata, mean, scale, *_fit_machine(np.clip((inputs - mean) / scale, -8, 8), target, weight))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row of ``docs``.

    Null texts count as empty, null metadata as 0. Repeated rows are scored
    alike, and an empty table gives no rows.
    """
    find_package(docs.sparkSession)
    fitted = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        machine = fitted.value
        for batch in batches:
            for begin, end, inputs in _batch_inputs(batch, machine.metadata):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(begin, end - begin),
                                                  pa.array(_probability(inputs, machine))], ["doc_id", "score"])

    return _selected(docs, model.metadata, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(
        score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    """The rows of ``docs``, all columns, that score ``threshold`` or more."""
    find_package(docs.sparkSession)
    fitted = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        machine = fitted.value
        for batch in batches:
            numbers = [batch.column(name).cast(pa.float64()).fill_null(0) for name in machine.metadata]
            rows = pa.RecordBatch.from_pydict({
                "text": batch.column("text").cast(pa.binary()),
                "metadata": pa.array(zip(*numbers) if numbers else [()] * batch.num_rows, pa.list_(pa.float64()))})
            scores = [_probability(inputs, machine) for _, _, inputs in _batch_inputs(rows, machine.metadata)]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
