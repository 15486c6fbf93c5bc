import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from caseload.llm import jaccard_join
from caseload.llm.graph import connected_components
from caseload.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_classes,
)
from caseload.llm.shingles import minhash_signatures
from caseload.llm.staging import stage_table
from caseload.llm.words import Words
from caseload.session import session_conf
from tests.llm.samples import (
    collect_sorted,
    connected,
    make_df,
    random_words,
    random_text,
)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position, word in zip(
        rng.sample(range(len(words)), num_edits), random_words(rng, num_edits)
    ):
        words[position] = word
    return " ".join(words)


def make_near_duplicates():
    rng = random.Random(6)
    base = random_text(rng, 120)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    texts = [apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(130)]
    texts += [f"{random_text(rng, 40)} {passage}" for _ in range(120)]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    for _ in range(40):
        words = random_words(rng, 49)
        # These two share 40 of their 50 shingles, which is exactly the threshold.
        texts += [" ".join(words), " ".join([*words[:20], "changed", *words[21:]])]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        base.upper().replace(" ", ",\n"),
    ]
    texts += [
        "two words",
        "Two words!",
        "two others",
        "?!",
        "?!",
        "??",
        None,
        None,
        "",
        " ",
    ]
    rows = list(zip(rng.sample(range(-5, 1000), len(texts)), texts))
    return [
        *rows,
        (2000, "a b c"),
        (2000, "a b c"),
        (2000, "d e f"),
        (None, base),
        (None, "g"),
    ]


def brute_force(rows):
    def get_shingles(text):
        words = re.findall(r"\w+", text.lower()) or text.split()
        return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}

    shingles = [get_shingles(text or "") for _, text in rows]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 9 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    degrees = Counter(node for pair in pairs for node in pair)
    roots = connected(len(rows), pairs)
    for index, (doc_id, _) in enumerate(rows):
        member_ids = [row[0] for row, root in zip(rows, roots) if root == roots[index]]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, min_id, degrees[index], doc_id == min_id


def test_matches_brute_force_with_deep_recursion_and_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_NODES", 32)
    rows = make_near_duplicates()
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        clusters_df = jaccard_classes(
            make_df(spark, rows), JoinSettings(small_bucket=4)
        )
    actual = collect_sorted(clusters_df, "doc_id", "class_id", "n_links", "kept")
    assert actual == sorted(brute_force(rows), key=repr)


def test_keeps_exactly_one_row_per_cluster(spark):
    text = random_text(random.Random(7), 100)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (5, "other"),
    ]
    rows += [(8, None), (9, None)]
    deduplicated_df = drop_near_duplicates(make_df(spark, rows))
    assert collect_sorted(deduplicated_df, "*") == collect_sorted(
        make_df(spark, [rows[1], *rows[4:]]), "*"
    )


def test_empty_input(spark):
    assert jaccard_classes(make_df(spark, [])).collect() == []


def test_deeper_recursion_and_higher_recall_require_more_runs():
    default = JoinSettings()
    high_recall = JoinSettings(recall=0.99999)
    assert (
        1
        < default.runs_needed(3)
        < default.runs_needed(12)
        < high_recall.runs_needed(12)
    )
    assert JoinSettings(threshold=1).runs_needed(12) == 1


@pytest.mark.parametrize("size", [10, 100, 5000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    unions = np.random.default_rng(size).integers(0, 2**64, (300, size), np.uint64)
    a = minhash_signatures(list(unions[:, size // 10 :]))
    b = minhash_signatures(list(unions[:, : -size // 10]))
    estimates = (a == b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01) and estimates.std() < 0.05


def test_splits_unicode_words_without_crossing_text_boundaries():
    words = Words(pa.array(["Größe—3.5, 1,000x", "", "日本 a_b", "c…d."]))
    decoded = words.vocabulary.take(words.codes).to_pylist()
    assert decoded == ["Größe", "3.5", "1,000x", "日本", "a", "b", "c", "d"]
    assert words.offsets.tolist() == [0, 3, 3, 6, 8]


def test_connected_components_on_sorted_path_graphs(spark):
    edges_df = stage_table(
        spark.range(120).filter("id <> 60").selectExpr("id AS a", "id + 1 AS b")
    )
    components = dict(connected_components(edges_df).collect())
    assert components[0] != components[120]
    assert components == {
        node: components[0 if node <= 60 else 120] for node in range(121)
    }
