import random

import pytest
from pyspark.sql import DataFrameWriter

from caseload.llm import edit_join
from tests.llm.samples import make_df, random_text
from tests.support import get_physical_plan


def similar(spark, texts, min_similarity=0.8, lines_per_task=1000):
    rows = [(n, n, len(text), text) for n, text in enumerate(texts)]
    lines_df = make_df(
        spark, rows, "node long, component long, length int, text string"
    )
    pairs = edit_join.find_similar_pairs(
        lines_df, min_similarity, lines_per_task
    ).collect()
    return sorted(tuple(sorted(pair)) for pair in pairs)


def test_no_lines_are_broadcast(spark, as_if_large, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda w, path: (
            plans.append(get_physical_plan(w._df)),
            original_write(w, path),
        ),
    )
    line, unrelated_line = (random_text(random.Random(seed), 20) for seed in (1, 2))
    assert similar(spark, [line, unrelated_line, f"a {line}"]) == [(0, 2)]
    assert plans and "Broadcast" not in "".join(plans)


def test_prunes_dissimilar_lines_with_shared_syllables_before_verification(
    spark, monkeypatch
):
    verified_pairs = []
    original_verify = edit_join.with_edit_verdict

    def spy_verify(pairs_df):
        verified_pairs.extend(
            sorted(pair) for pair in pairs_df.select("a", "b").collect()
        )
        return original_verify(pairs_df)

    monkeypatch.setattr(edit_join, "with_edit_verdict", spy_verify)
    # The synthetic lines use so few syllables that a fifth of their short chunks match by chance.
    rng = random.Random(3)
    syllables = [a + b for a in "tnrslm" for b in "aeiou"]
    texts = ["".join(rng.choices(syllables, k=2400)) for _ in range(8)]
    assert similar(spark, [*texts, texts[0][300:]]) == [(0, 8)]
    assert verified_pairs == [[0, 8]]


def test_ignores_spurious_chunk_matches_when_following_text_differs(spark, monkeypatch):
    verified_pairs = []
    original_verify = edit_join.with_edit_verdict

    def spy_verify(pairs_df):
        verified_pairs.extend(
            sorted(pair) for pair in pairs_df.select("a", "b").collect()
        )
        return original_verify(pairs_df)

    monkeypatch.setattr(edit_join, "with_edit_verdict", spy_verify)
    # The synthetic lines use so few syllables that even two consecutive chunks often match by chance.
    rng = random.Random(4)
    syllables = [a + b for a in "tnrs" for b in "aeio"]
    texts = ["".join(rng.choices(syllables, k=9000)) for _ in range(3)]
    assert similar(spark, [*texts, texts[0][300:]]) == [(0, 3)]
    assert verified_pairs == [[0, 3]]


@pytest.mark.parametrize("percent", [70, 80, 84])
def test_finds_pairs_with_max_allowed_edits_at_any_position(spark, percent):
    # Generate synthetic lines and corrupted copies, using a large alphabet to avoid chance matches.
    rng, alphabet, texts = (
        random.Random(percent),
        [chr(0x4E00 + n) for n in range(3000)],
        [],
    )
    for length in [*range(10, 80)] * 20 + [*range(80, 400), 4500, 4501]:
        line = rng.choices(alphabet, k=length)
        max_edits = length * (100 - percent) // 100
        chunk_size = length // (max_edits + 1)
        edited_line = list(line)
        chunks_to_edit = rng.choice(
            [range(max_edits), rng.sample(range(length // chunk_size), max_edits)]
        )
        edit_templates = rng.sample(["", "x", "x{}", "{}x"], rng.randint(1, 4))
        for chunk in chunks_to_edit:
            position = chunk * chunk_size + rng.randrange(chunk_size)
            edited_line[position] = rng.choice(edit_templates).format(
                edited_line[position]
            )
        texts += ["".join(line), "".join(edited_line)]
    expected = [(n, n + 1) for n in range(0, len(texts), 2)]
    assert similar(spark, texts, percent / 100) == expected
