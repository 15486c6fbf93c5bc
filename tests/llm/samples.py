"""Small test corpora. All texts are synthetic."""

import random
import string

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    bucket component copies copy count doc fingerprint first found ids length line lines links
    n_tokens n_words node offset original position removed row rule score shard size start
    text_hash token verdict weight window words
""".split()

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\n",
    "it's  İstanbul ''s 'll x're THEY'VE'd",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "tabs\tand\r\nbreaks \n\n  here.And,there . , ",
    "café café ΣΑΣ straße ẞ ǅ Å ×÷",
    "日本語のテキスト 😀😀 12½ ٣٤ 3.14 1,000",
    "no  break  em　\nwide\u0085 next\x00\x1c\x7f end",
    "'",
    "=" * 999,
    "a" * 3001 + "b" + "ab" * 900,
]


def make_df(spark, rows, schema=DOCS_SCHEMA):
    """Build a DataFrame of up to three partitions, with extra columns that collide with internal names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: F.lit(name)
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(table, schema).coalesce(3).withColumns(extra_columns)


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def make_edge_case_documents(rng: random.Random, count: int = 60) -> list[tuple]:
    """Generate documents of varying length with null, negative and duplicate ids, duplicate rows and null texts."""
    texts = EDGE_CASE_TEXTS + [
        random_text(rng, rng.randint(1, 120)) for _ in range(count)
    ]
    long_text = random_text(rng, 25_000)
    rows = [
        *enumerate(texts),
        (900, long_text),
        (900, long_text),
        (901, None),
        (-5, "minus"),
    ]
    rows += [
        (None, "no id"),
        (None, None),
        (3, "an id that is taken"),
        (3, "an id that is taken"),
    ]
    rng.shuffle(rows)
    return rows


def connected(num_nodes: int, edges) -> list[int]:
    """Return the smallest node in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def collect_sorted(df, *columns):
    """Collect the selected columns of a DataFrame as a sorted list of tuples."""
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)
