import random

import numpy as np
import pyarrow as pa
import pytest

from caseload.llm.label_model import UNKNOWN, LabelModel, fit_logistic, sigmoid
from caseload.llm.toxic_cues import count_hits, learn_cues
from caseload.llm.toxicity import drop_toxic, score_toxicity
from tests.llm.samples import collect_sorted, make_df, random_words

LABELS_SCHEMA = "doc_id long, toxic int"


def make_synthetic_corpus():
    """Generate documents where every tenth has English insults or synthetic ones sharing a stem."""
    rng = random.Random(5)
    vocabulary = random_words(rng, 3000)
    english_insults = ["idiot", "Stupid", "trash", "MORON", "pathetic"]
    synthetic_insults = ["zorg" + suffix for suffix in random_words(rng, 200)]
    rows = []
    for doc_id in range(900):
        words = rng.choices(vocabulary, k=rng.randint(10, 200))
        if doc_id % 10 == 0:
            words += rng.sample(
                english_insults if doc_id % 20 else synthetic_insults, 3
            )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    return rows


def test_scores_held_out_documents_and_edge_cases(spark):
    rows = make_synthetic_corpus()
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(450)]
    labels += [(0, 0), (0, 1), (None, 1), (451, None), (77777, 1)]
    long_text = " ".join([rows[1][1]] * 800)
    edge_cases = [
        (1001, None),
        (1002, ""),
        (None, rows[1][1]),
        (1003, long_text),
        rows[0],
        rows[1],
    ]
    edge_cases += [(1010, long_text + " stupid pathetic idiot trash")]
    scores = score_toxicity(
        make_df(spark, rows + edge_cases), make_df(spark, labels, LABELS_SCHEMA)
    ).collect()
    assert len(scores) == len(rows + edge_cases) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.doc_id for row in scores if row.score >= 0.7} == {
        *range(0, 900, 10),
        1010,
    }
    assert len({(r.text_hash, r.score) for r in scores}) == len(
        {r.text_hash for r in scores}
    )


def test_falls_back_to_fixed_labeling_functions_without_labels(spark):
    rows = make_synthetic_corpus()
    filtered_df = drop_toxic(make_df(spark, rows), make_df(spark, [], LABELS_SCHEMA))
    expected_df = make_df(spark, [row for row in rows if row[0] % 20 != 10])
    assert collect_sorted(filtered_df, "*") == collect_sorted(expected_df, "*")


def test_learns_rare_cue_despite_frequent_near_duplicates(spark):
    # Synthetic data: near-duplicates with thousands of words and stems, plus a rarer fake insult.
    rng = random.Random(6)
    duplicated_text = " ".join(random_words(rng, 1000))
    neutral_words = random_words(rng, 50)
    rows = [(f"{duplicated_text} {n}", 1) for n in range(30)]
    rows += [
        (" ".join([*rng.sample(neutral_words, 10), "zorgle"]), 1) for _ in range(12)
    ]
    rows += [(" ".join(rng.sample(neutral_words, 10)), 0) for _ in range(300)]
    cues = learn_cues(
        make_df(spark, rows, "text string, toxic int").select("text", "toxic")
    )
    assert count_hits(pa.array(["zorgle", " ".join(neutral_words)]), cues)[
        "learned"
    ].tolist() == [1, 0]


def test_empty_input(spark):
    assert (
        score_toxicity(
            make_df(spark, []), make_df(spark, [(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )


def test_count_hits_matches_whole_words_and_patterns():
    # The abusive text is synthetic test data.
    texts = [
        "Idiot, idiot! Shut up, you loser.",
        "idiotic foolproof scumble",
        "1d10t zorgle zorg",
    ]
    hits = count_hits(pa.array(texts), ["zorg*", "scumble"])
    actual = [
        {name: int(counts[i]) for name, counts in hits.items() if counts[i]}
        for i in range(3)
    ]
    assert actual == [
        {"n_words": 6, "insults": 3, "attacks": 1, "commands": 1},
        {"n_words": 3, "learned": 1},
        {"n_words": 3, "disguises": 1, "learned": 1},
    ]


def test_label_model_recovers_accuracies_and_discounts_correlated_votes():
    rng = np.random.default_rng(0)
    true_labels = (rng.random(50_000) < 0.2).astype(int)
    vote_rates = np.array(
        [[0.02, 0.05, 0.1, 0.03, 0.04, 0.3], [0.8, 0.7, 0.9, 0.6, 0.75, 0.5]]
    )
    votes = rng.random((len(true_labels), 6)) < vote_rates[true_labels]
    votes = np.c_[votes, votes[:, [5, 5, 5]]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), UNKNOWN))

    posteriors = model.posterior(votes)
    assert model.positive_share == pytest.approx(0.2, abs=0.02)
    assert (posteriors @ votes / posteriors.sum())[:6] == pytest.approx(
        vote_rates[1], abs=0.04
    )
    assert (model.parents[5:] >= 5).sum() == 3
    assert model.posterior(np.arange(9)[None] >= 5)[0] < 0.05


def test_fit_logistic_recovers_weights_from_soft_targets():
    features = np.random.default_rng(1).normal(size=(500, 2))
    weights = fit_logistic(
        features, sigmoid(features @ [2, -1] - 0.5), np.full(500, 100)
    )
    assert weights == pytest.approx([-0.5, 2, -1], abs=0.01)
