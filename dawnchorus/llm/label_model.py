"""Heuristic labelling functions for text quality, and an unsupervised model of their accuracy.

The model is that of Dawid and Skene (1979): given a document's true class, labellers vote
independently, each with its own confusion matrix. Expectation-maximisation fits the matrices.
Abstentions are ignored; otherwise short texts, on which all labellers abstain, would form a class.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

JUNK, GOOD, ABSTAIN = range(3)
# Prior pseudo-counts by class and vote. They assume that labellers are better than chance, which
# makes the classes identifiable and prevents a corpus without junk from being split in two.
_PRIOR_VOTES = np.array([[4.0, 6.0], [0.01, 10.0]])
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LabellingFunction:
    """Labels a text when a measure reaches or passes the ``junk`` or ``good`` threshold.

    Requires at least ``least_words`` words. Long runs without spaces count by their byte length.
    """

    measure: str
    junk: float
    good: float
    least_words: int = 20

    def votes(
        self, measures: Mapping[str, np.ndarray], word_counts: np.ndarray
    ) -> np.ndarray:
        """Return one vote per text, abstaining between the thresholds and on short texts."""
        junk_score = (measures[self.measure] - self.good) / (self.junk - self.good)
        conditions = [word_counts < self.least_words, junk_score >= 1, junk_score <= 0]
        return np.select(conditions, [ABSTAIN, JUNK, GOOD], ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction("plain", junk=0.5, good=0.7),
    LabellingFunction("capitals", junk=0.4, good=0.1),
    LabellingFunction("bare_marks", junk=0.2, good=0.05),
    LabellingFunction("piled_marks", junk=0.25, good=0.08),
    LabellingFunction("symbols", junk=0.2, good=0.05),
    LabellingFunction("exclaimed", junk=0.25, good=0.05),
    LabellingFunction("sentence_ends", junk=0.01, good=0.03, least_words=50),
    LabellingFunction("repeated_words", junk=0.85, good=0.6),
    LabellingFunction("repeated_triples", junk=0.5, good=0.25),
    LabellingFunction("repeated_lines", junk=0.5, good=0.25),
    LabellingFunction("unspeakable", junk=0.4, good=0.1),
    LabellingFunction("blobs", junk=0.5, good=0.1),
)


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) and vote probabilities by labeller and class (``confusion``)."""

    shares: np.ndarray
    confusion: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each labeller, excluding abstentions."""
        joint = self.confusion * self.shares[:, None]
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))

    @property
    def prior_log_odds(self) -> float:
        """The prior log-odds that a document is good."""
        return float(np.log(self.shares[GOOD] / self.shares[JUNK]))

    def joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint probability of each row of votes and each class."""
        likelihoods = np.insert(self.confusion, ABSTAIN, 1.0, axis=2)
        return (
            likelihoods[np.arange(votes.shape[1]), :, votes].prod(axis=1) * self.shares
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good for each row of votes."""
        joint = self.joint(votes)
        return joint[:, GOOD] / joint.sum(axis=1)


def fit_label_model(votes: np.ndarray, doc_counts: np.ndarray) -> LabelModel:
    """Run EM to convergence on distinct vote patterns and their document counts."""
    one_hot_votes = np.equal.outer(votes, [JUNK, GOOD])
    expected_counts = np.zeros((len(votes), 2))
    prev_objective = -np.inf
    while True:
        vote_counts = _PRIOR_VOTES + np.einsum(
            "pc,plv->lcv", expected_counts, one_hot_votes
        )
        class_counts = expected_counts.sum(axis=0) + [1, 2]
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        joint = model.joint(votes)
        expected_counts = doc_counts[:, None] * joint / joint.sum(axis=1, keepdims=True)
        log_prior = (_PRIOR_VOTES * np.log(model.confusion)).sum() + np.log(
            model.shares
        ) @ [1, 2]
        objective = doc_counts @ np.log(joint.sum(axis=1)) + log_prior
        if objective - prev_objective <= _TOLERANCE * abs(objective):
            return model
        prev_objective = objective


def apply_labelling_functions(
    labellers: Sequence[LabellingFunction],
    measures: Mapping[str, np.ndarray],
    word_counts: np.ndarray,
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    return np.stack(
        [labeller.votes(measures, word_counts) for labeller in labellers], axis=1
    )
