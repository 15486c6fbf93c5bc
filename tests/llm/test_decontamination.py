import random

import pytest

from caseload.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from tests.llm.samples import collect_sorted, make_df, random_text

ITEMS_SCHEMA = "item_id long, text string"

# The questions and the people in them are fictional test data.
QUESTION_TEMPLATE = (
    "{a} buys {n} {u} of flour at the market and gives {m} {u} to {b}. Later {b} returns half of it"
    " to {a}. How much flour does {a} have in the end?"
)
QUESTION = QUESTION_TEMPLATE.format(a="Alice", b="Bruno", n=12, m=4, u="kg")
PASSAGE = random_text(random.Random(1), 40)
BENCHMARK = [
    (1, QUESTION),
    (1, QUESTION),
    (2, PASSAGE),
    (3, "what colour is a ripe quince"),
    (4, "yes or no"),
    (5, None),
    (6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (None, "an item without an id is still an item to look for"),
]

rng = random.Random(2)
CONTAMINATED_DOCS = {
    10: (f"{random_text(rng, 30)} {QUESTION} {random_text(rng, 30)}", 1, False),
    11: (
        QUESTION_TEMPLATE.format(
            a="Chen", b="Dörte", n="1,250.5", m="seven", u="pounds"
        ),
        1,
        True,
    ),
    12: (QUESTION.upper().replace(" ", " \n"), 1, False),
    13: (f"{random_text(rng, 60_000)} “{PASSAGE.title()}”", 2, False),
    14: (" ".join(PASSAGE.split()[10:23]), 2, False),
    15: ("So: what colour is a ripe quince?", 3, False),
    16: ("An item without an id is still an item to look for.", None, False),
    None: (PASSAGE, 2, False),
}
CLEAN_DOCS = {
    20: random_text(rng, 500),
    21: " ".join(PASSAGE.split()[10:22]),
    22: "Chen buys 3 kg of flour at the market and gives 1 cup to Dora. Later Emil returns half of"
    " it to Fay. How much flour does Gus have in the end?",
    23: "Answer yes or no",
    24: "9 8 7 6 5 4 3 2 1 0 20 30 40 50",
    25: None,
    26: "",
    27: " ".join(PASSAGE.split()[:7]),
    28: " ".join(PASSAGE.split()[7:14]),
    10: "another text under an id that has a leak",
}
ROWS = [
    *((doc_id, leak[0]) for doc_id, leak in CONTAMINATED_DOCS.items()),
    *CLEAN_DOCS.items(),
    (11, CONTAMINATED_DOCS[11][0]),
]


@pytest.fixture
def benchmark(spark):
    return make_df(spark, BENCHMARK, ITEMS_SCHEMA)


def test_flags_leaks_but_not_inconsistent_substitutions(spark, benchmark):
    flags_df = flag_contamination(make_df(spark, ROWS), benchmark)
    expected = [
        (doc_id, True, *leak[1:])
        for doc_id, leak in [*CONTAMINATED_DOCS.items(), (11, CONTAMINATED_DOCS[11])]
    ]
    expected += [(doc_id, False, None, False) for doc_id in CLEAN_DOCS]
    columns = ("doc_id", "contaminated", "item_id", "reparameterised")
    assert collect_sorted(flags_df, *columns) == sorted(expected, key=repr)


def test_reports_leak_position_and_length(spark, benchmark):
    leaks_df = find_leaks(
        make_df(spark, [(1, f"one two three {PASSAGE} {QUESTION}")]), benchmark
    )
    columns = ("item_id", "first_word", "matched_words", "item_words")
    assert collect_sorted(leaks_df, *columns) == [(1, 43, 32, 32), (2, 3, 40, 40)]


def test_drop_contaminated_preserves_clean_rows(spark, benchmark):
    clean_df = drop_contaminated(make_df(spark, ROWS), benchmark)
    assert collect_sorted(clean_df, "*") == collect_sorted(
        make_df(spark, CLEAN_DOCS.items()), "*"
    )


def test_empty_tables(spark, benchmark):
    assert flag_contamination(make_df(spark, []), benchmark).collect() == []
    flags_df = flag_contamination(
        make_df(spark, ROWS), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted(flags_df, "contaminated") == [(False,)] * len(ROWS)


def test_multiword_number_matches_single_placeholder(spark):
    # The questions are synthetic test data.
    template = "A tank holds {} litres and loses {} litres every day, so when are all {} litres gone?"
    items = [(1, template.format(80, 4, 80)), (2, "What is 2 million plus 7 halved?")]
    rows = [
        (1, "Sheet 1/2 asks: " + template.format("two hundred", "3/4", "two hundred")),
        (2, template.format("twenty-five", 2, "twenty-five")),
        (3, template.format("two hundred", "3/4", "two thousand")),
        (4, "what is 9 plus one thousand halved"),
        (5, "7 8 9"),
        (6, "1 " * 50_000),
    ]
    leaks_df = find_leaks(make_df(spark, rows), make_df(spark, items, ITEMS_SCHEMA))
    actual = leaks_df.select(
        "doc_id", "item_id", "first_word", "reparameterised"
    ).collect()
    assert sorted(actual) == [(1, 1, 4, True), (2, 1, 0, True), (4, 2, 0, True)]
