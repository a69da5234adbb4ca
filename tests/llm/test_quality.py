"""Tests for the label model on simulated votes and the quality classifier on held-out labels."""

import base64
import math
import random
import re
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dawnchorus.llm import quality, queries
from dawnchorus.llm.corpus import read_corpus
from dawnchorus.llm.label_model import (
    ABSTAIN,
    GOOD,
    JUNK,
    LABELLING_FUNCTIONS,
    fit_label_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus,
    query_duckdb,
    words_of,
)

PROSE = (
    "The count began at dawn, when the valley was still cold. We stood at each point for five "
    "minutes and noted every bird that we saw or heard.\nA wren sang from the hedge, and later two "
    "buzzards circled over the wood. By nine the wind had risen, so we walked back along the river."
)


@pytest.fixture(scope="module")
def model(spark, sample) -> quality.QualityModel:
    return quality.fit_quality_model(read_corpus(spark, sample))


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.8, 0.7, 0.6, 0.55])
    true_labels = (rng.random((40_000, 1)) < 0.7).astype(int)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, 1 - true_labels)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    predictions = label_model.posterior(votes) > 0.5
    assert (predictions == true_labels[:, 0]).mean() > (
        majority_vote == true_labels[:, 0]
    ).mean() + 0.03


def test_scorer_agrees_with_held_out_labels(spark, larger_sample, model):
    labels_df = read_corpus(spark, larger_sample, "labels").filter("doc_id >= 1000")
    docs_df = read_corpus(spark, larger_sample).join(labels_df, "doc_id")
    scored_df = quality.score_quality(docs_df, model)
    retention_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.08


def test_filter_retains_high_quality_corpus(spark, sample):
    good_ids_df = (
        read_corpus(spark, sample, "labels").filter("quality = 1").select("doc_id")
    )
    docs_df = read_corpus(spark, sample).join(good_ids_df, "doc_id")
    assert quality.drop_low_quality(docs_df).count() >= 0.995 * good_ids_df.count()


def test_model_is_independent_of_partitioning(spark, sample, model):
    refitted_model = quality.fit_quality_model(
        read_corpus(spark, sample).repartition(3, "doc_id")
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_scores_edge_case_rows(spark, many_chunks, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, PROSE), (8, PROSE), (8, PROSE)]
    docs_df = create_corpus(spark, [*rows, (9, PROSE.upper().replace(" ", "!! "))])
    scored_df = quality.score_quality(docs_df.withColumn("kept", F.lit("old")), model)
    scores = dict(scored_df.select("doc_id", "quality_score").collect())
    assert [scores[n] for n in range(3)] == [0, 0, 0] and scores[None] == scores[
        8
    ] > 0.9
    assert max(scores[5], scores[9]) < 0.1 and 0 <= scores[4] <= 1
    assert (
        scored_df.count() == docs_df.count()
        and dict(scored_df.dtypes)["kept"] == "boolean"
    )
    filtered_df = quality.drop_low_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.filter(F.col("text") == PROSE).count() == 3
    )
    assert_conflicting_columns_preserved(filtered_df)


def test_rejects_blobs_and_unpronounceable_text(spark, model):
    # All of these texts are synthetic.
    rng = random.Random(5)
    junk_texts = [
        "x" * 50_000,
        "é" * 50_000,
        "!@#$%^&*" * 5_000,
        base64.b64encode(rng.randbytes(60_000)).decode(),
        base64.encodebytes(rng.randbytes(6_000)).decode(),
        " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(500)),
    ]
    good_texts = [
        f"{PROSE} See https://example.org/{'page/' * 30}",
        "今朝は谷で鳥の声を数えました。" * 9,
    ]
    scored_df = quality.score_quality(
        create_corpus(spark, enumerate(junk_texts + good_texts)), model
    )
    kept_by_id = dict(scored_df.select("doc_id", "kept").collect())
    assert [kept_by_id[n] for n in sorted(kept_by_id)] == [False] * len(junk_texts) + [
        True
    ] * len(good_texts)


PROSE_MARKS = ".,;:!?'\"()-–—…‘’“”«»¿¡"
SYMBOLS = "".join(char for char in string.punctuation if char not in PROSE_MARKS)


def reference_word_features(text: str) -> list[dict]:
    """Return the expected classifier features for each word."""
    words = words_of(text)
    normalized = [word.strip(PROSE_MARKS + SYMBOLS).lower() for word in words]
    seen, features = set(), []
    for pos, word in enumerate(words):
        stripped = word.strip(PROSE_MARKS + SYMBOLS)
        trigram = tuple(normalized[pos : pos + 3])
        is_all_caps = stripped.isupper() and len(stripped) > 1
        is_unpronounceable = (
            bool(re.fullmatch("[b-df-hj-np-tv-xz]{3,}", normalized[pos]))
            and not is_all_caps
        )
        is_blob = len(word) > 60 and (word.isascii() or len(set(word)) <= 8)
        flags = {
            "plain": word.isalpha() and not is_all_caps and not is_unpronounceable,
            "capitals": is_all_caps,
            "titled": stripped.istitle(),
            "digits": stripped.isdigit(),
            "bare_marks": not stripped,
            "piled_marks": len(word) - len(stripped) > 1,
            "symbols": word != word.strip(SYMBOLS),
            "exclaimed": word.endswith("!"),
            "sentence_ends": word[-1] in '.!?。！？"”»',
            "unspeakable": is_unpronounceable,
        }
        flags = {name: flag and not is_blob for name, flag in flags.items()} | {
            "blobs": is_blob
        }
        shape = sum(flag << bit for bit, flag in enumerate(flags.values()))
        repeat_flags = {
            "repeated_words": normalized[pos] in seen,
            "repeated_triples": trigram in seen,
        }
        size = len(word.encode()) // 32 if is_blob else 1
        features.append(
            {
                **flags,
                **repeat_flags,
                "core": normalized[pos],
                "shape": shape,
                "size": size,
            }
        )
        seen |= {normalized[pos], trigram}
    return features


def reference_votes(text: str) -> dict[int, int]:
    """Return votes keyed by labelling function index, omitting abstentions."""
    words = reference_word_features(text)
    lines = [line.encode() for line in text.split("\n")]
    size = sum(word["size"] for word in words)
    votes = {}
    for lf_index, lf in enumerate(LABELLING_FUNCTIONS):
        if lf.measure == "repeated_lines":
            total_bytes = sum(map(len, lines))
            fraction = (total_bytes - sum(map(len, set(lines)))) / total_bytes
        else:
            fraction = sum(word["size"] for word in words if word[lf.measure]) / size
        junk_score = (fraction - lf.good) / (lf.junk - lf.good)
        if size >= lf.least_words and not 0 < junk_score < 1:
            votes[lf_index] = JUNK if junk_score >= 1 else GOOD
    return votes


def reference_score(text: str, model: quality.QualityModel) -> float:
    weighted_sum, size, prev_shape = 0.0, 0, -1
    for word in reference_word_features(text):
        repeat_bits = word["repeated_words"] + 2 * word["repeated_triples"]
        word_hash = int.from_bytes(
            xxhash.xxh3_128_digest(word["core"].encode())[:8], "little"
        )
        features = [
            word_hash,
            word["shape"],
            prev_shape << 16 | word["shape"],
            word["shape"] << 2 | repeat_bits,
        ]
        feature_hashes = (
            (4 * value + kind) * 0x2545F4914F6CDD1D
            for kind, value in enumerate(features, 1)
        )
        weighted_sum += word["size"] * sum(
            float(model.weights[h % 2**64 >> 46]) for h in feature_hashes
        )
        size = size + word["size"]
        prev_shape = word["shape"]
    margin = weighted_sum / (size + 5) + model.label_model.prior_log_odds
    return 1 / (1 + math.exp(-margin)) if size else 0.0


def test_votes_label_model_and_scores_match_python_reference(spark, sample, model):
    docs = query_duckdb(sample, "SELECT doc_id, text FROM documents")
    votes_per_doc = [
        reference_votes(doc["text"]) for doc in docs if words_of(doc["text"])
    ]
    posteriors = [(0.0, 0.0)] * len(votes_per_doc)
    for _ in range(40):
        class_counts = np.sum(posteriors, axis=0) + [1, 2]
        vote_counts = np.array([[[4, 6], [0.01, 10]]] * len(LABELLING_FUNCTIONS))
        for votes, posterior in zip(votes_per_doc, posteriors):
            for lf_index, vote in votes.items():
                vote_counts[lf_index, :, vote] += posterior
        confusion = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        joint_probs = [
            class_counts * math.prod(confusion[n, :, v] for n, v in doc_votes.items())
            for doc_votes in votes_per_doc
        ]
        posteriors = [joint / joint.sum() for joint in joint_probs]
    assert model.label_model.confusion == pytest.approx(confusion, abs=1e-3)

    scores = dict(
        queries.quality_scores(spark, sample)
        .select("doc_id", "quality_score")
        .collect()
    )
    expected = {doc["doc_id"]: reference_score(doc["text"], model) for doc in docs}
    assert scores == pytest.approx(expected, abs=1e-5)
