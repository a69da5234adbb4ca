"""A quality classifier trained from weak labels.

Overlapping heuristics vote on every document, and a label model estimates their accuracies from
their agreement. Its posteriors then train a logistic scorer on hashed features, which gives a
continuous score and also covers documents on which the heuristics abstain. A few synthetic texts
augment the training set, so the scorer also learns the labels for junk missing from the sample.
"""

import random
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.llm.corpus import ensure_file_backed, use_small_batches
from dawnchorus.llm.label_model import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    apply_labelling_functions,
    fit_label_model,
)
from dawnchorus.llm.text_signals import FEATURE_BITS, TextSignals
from dawnchorus.llm.words import offsets_from_counts, iter_text_chunks

# Added to the word count when normalising features, so a very short text stays near the prior.
_DAMPING_WORDS = 5
_RIDGE_PENALTY = 0.02
# Synthetic examples: the number per kind, and each kind's alphabet and word lengths.
_PROBES_PER_KIND = 8
_PROBE_KINDS = {
    "bcdfghjklmnpqrstvwxz": range(3, 10),
    string.ascii_letters + string.digits + "+/": range(70, 3_000),
}


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _select_utf8_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.make_valid_utf8("text").alias("text"))


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model, whose prior is the scorer's bias, and the feature weights."""

    label_model: LabelModel
    weights: np.ndarray

    def _scores(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks([pa.record_batch({"text": texts})]):
            signals = TextSignals(chunk["text"])
            (rows, features), word_counts = signals.features(), signals.word_counts
            sums = np.bincount(
                rows, self.weights[features].sum(axis=0) * signals.sizes, len(chunk)
            )
            logits = (
                sums / (word_counts + _DAMPING_WORDS) + self.label_model.prior_log_odds
            )
            yield _sigmoid(logits) * (word_counts > 0)

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words."""

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([[], *self._scores(texts)]))

        return F.arrow_udf(score_texts, "double")(F.make_valid_utf8(text))


def _count_votes(
    docs: DataFrame, labellers: Sequence[LabellingFunction]
) -> tuple[np.ndarray, ...]:
    """Return the distinct vote patterns (at most 3^labellers) with document and word counts."""

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            signals = TextSignals(chunk["text"])
            votes = apply_labelling_functions(
                labellers, signals.measures(), signals.word_counts
            )
            yield pa.record_batch({"votes": list(votes), "words": signals.word_counts})

    doc_votes = _select_utf8_text(docs).mapInArrow(
        compute_votes, "votes array<bigint>, words bigint"
    )
    pattern_counts = (
        doc_votes.filter("words > 0")
        .groupBy("votes")
        .agg(F.count("*"), F.sum("words"))
        .collect()
    )
    table = np.array(
        sorted([*votes, *counts] for votes, *counts in pattern_counts), np.int64
    )
    table = table.reshape(-1, len(labellers) + 2)
    return table[:, :-2], table[:, -2], table[:, -1]


def _build_training_examples(
    sample: DataFrame, labellers: Sequence[LabellingFunction], model: LabelModel
) -> DataFrame:
    """Return the posterior ``label`` and sparse features of each non-blank document."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            signals = TextSignals(chunk["text"])
            (rows, features), word_counts = signals.features(), signals.word_counts
            keys, key_indices = np.unique(
                rows << FEATURE_BITS | features, return_inverse=True
            )
            feature_counts = np.bincount(
                key_indices.ravel(), np.tile(signals.sizes, len(features))
            )
            rows, features = np.divmod(keys, 1 << FEATURE_BITS)
            offsets = offsets_from_counts(np.bincount(rows, minlength=len(chunk)))
            frequencies = (
                feature_counts / (word_counts[rows] + _DAMPING_WORDS)
            ).astype(np.float32)
            columns = {
                "label": model.posterior(
                    apply_labelling_functions(
                        labellers, signals.measures(), word_counts
                    )
                ),
                "features": pa.ListArray.from_arrays(
                    offsets, features.astype(np.int32)
                ),
                "shares": pa.ListArray.from_arrays(offsets, frequencies),
            }
            yield pa.record_batch(columns).filter(word_counts > 0)

    schema = "label double, features array<int>, shares array<float>"
    return _select_utf8_text(sample).mapInArrow(featurise, schema)


def _generate_probe_texts() -> pa.Table:
    rng, texts = random.Random(0), []
    for alphabet, lengths in list(_PROBE_KINDS.items()) * _PROBES_PER_KIND:
        text = ""
        while len(text) < 1_500:
            text += "".join(rng.choices(alphabet, k=rng.choice(lengths))) + " "
        texts.append(text)
    return pa.table({"text": texts})


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], num_params: int
) -> np.ndarray:
    """Run L-BFGS from zero to convergence on a convex objective returning (value, gradient)."""
    x, history = np.zeros(num_params), []
    value, grad = objective(x)
    while True:
        step, alphas = -grad, []
        for delta_x, delta_grad in reversed(history):
            alphas.insert(0, delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[0] * delta_grad
        if history:
            step *= history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
        for (delta_x, delta_grad), alpha in zip(history, alphas):
            step = step + delta_x * (alpha - delta_grad @ step / (delta_x @ delta_grad))
        while (trial := objective(x + step))[0] > value + 1e-4 * grad @ step:
            step /= 2
        if value - trial[0] <= 1e-6 * value:
            return x
        history = [*history[-7:], (step, trial[1] - grad)]
        x, (value, grad) = x + step, trial


def _fit_scorer(examples: pa.Table, bias: float) -> np.ndarray:
    """Fit a ridge logistic regression on soft labels and return its weights."""
    labels, rows = examples["label"].to_numpy(), pc.list_parent_indices(
        examples["features"]
    )
    rows, features = rows.to_numpy(), pc.list_flatten(examples["features"]).to_numpy()
    active_features, features = np.unique(features, return_inverse=True)
    frequencies = pc.list_flatten(examples["shares"]).to_numpy()

    def loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(rows, weights[features] * frequencies, len(labels)) + bias
        errors = _sigmoid(logits) - labels
        grad = np.bincount(features, errors[rows] * frequencies)
        log_loss = (np.logaddexp(0, logits) - labels * logits).sum()
        return (
            log_loss + _RIDGE_PENALTY / 2 * weights @ weights,
            grad + _RIDGE_PENALTY * weights,
        )

    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[active_features] = _minimise(loss_and_grad, len(active_features))
    return weights


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_words: int = 3_000_000,
    seed: int = 0,
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on a bounded, weakly labelled sample.

    The sample consists of whole documents totalling about ``sample_words`` words, selected by a
    seeded hash of id and text. Duplicate rows each count towards the votes but are deduplicated in
    the sample. Null and blank texts are ignored, and ids may be null. A model fitted on empty
    input keeps every text of ordinary words.
    """
    use_small_batches(docs.sparkSession)
    docs = ensure_file_backed(docs.select("doc_id", "text"))
    votes, doc_counts, word_counts = _count_votes(docs, labellers)
    label_model = fit_label_model(votes, doc_counts)
    uniform_hash = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 53)) / (
        1 << 53
    )
    sample = docs.filter(
        uniform_hash < sample_words / max(int(word_counts.sum()), 1)
    ).distinct()
    sample = sample.select("text").union(
        docs.sparkSession.createDataFrame(_generate_probe_texts()).coalesce(1)
    )
    examples = _build_training_examples(sample, labellers, label_model)
    examples = examples.withColumn("order", F.xxhash64(*examples.columns)).toArrow()
    weights = _fit_scorer(examples.sort_by("order"), label_model.prior_log_odds)
    return QualityModel(label_model, weights)


def score_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add a ``quality_score`` to each row, and a ``kept`` flag for scores of ``threshold`` or more.

    If no model is given, one is fitted on ``docs``. Texts of any length are scored in full,
    identical texts get the same score, and null or blank texts score 0. Existing columns with the
    two output names are overwritten and all others are preserved. Empty input gives empty output.
    """
    docs = ensure_file_backed(docs)
    model = model or fit_quality_model(docs)
    scored = docs.withColumn("quality_score", model.score(F.col("text")))
    return scored.withColumn("kept", F.col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``kept``, with their columns unchanged."""
    docs = ensure_file_backed(docs)
    return docs.filter(
        (model or fit_quality_model(docs)).score(F.col("text")) >= threshold
    )
