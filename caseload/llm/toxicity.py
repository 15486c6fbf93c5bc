"""Toxicity scoring with weak supervision (Ratner et al., 2016).

A single pass counts each text's lexicon and pattern hits, which the labelling functions vote on. A
label model learns their accuracies and correlations from the vote patterns of all documents. Its
posterior labels train a logistic regression on the counts, which Spark then applies to every row.
"""

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.batches import slice_text_batches
from caseload.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    select_texts,
    exclude_documents,
)
from caseload.llm.label_model import UNKNOWN, LabelModel, fit_logistic
from caseload.llm.staging import stage_table
from caseload.llm.toxic_cues import LEXICONS, SOURCES, count_hits, learn_cues
from caseload.llm.workers import Batches, map_batches

REJECTION_SCORE = 0.7

_LEXICON_HITS = f"({' + '.join(LEXICONS)})"

# Labelling functions vote "toxic" or abstain. Their count bounds the vote pattern histogram's size.
_VOTERS = (
    *(f"{source} >= 1" for source in SOURCES),
    f"{_LEXICON_HITS} >= 1",
    f"{_LEXICON_HITS} >= 2",
    "learned >= 2",
    "learned >= greatest(1, n_words / 100)",
    "learned >= greatest(2, n_words / 250)",
    "learned >= greatest(3, n_words / 500)",
    "learned >= greatest(5, n_words / 1000)",
)
_FEATURES = (
    *(f"sign({source})" for source in (*SOURCES, _LEXICON_HITS)),
    *(f"log1p({hits})" for hits in (_LEXICON_HITS, "learned")),
    *(f"double({hits} >= 2)" for hits in (_LEXICON_HITS, "learned")),
    *(f"sign({hits}) * log1p(n_words / 100)" for hits in (_LEXICON_HITS, "learned")),
)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 6000,
    max_training_rows: int = 100_000,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``score`` from 0 to 1 for each row's full ``text``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for any subset of the documents and may be
    empty. The labels anchor the label model, and additional cues are learned from at most
    ``examples_per_class`` examples of each class. The classifier is fitted on at most
    ``max_training_rows`` rows with posterior labels. A row's score depends only on its text.

    Null text is scored as empty, i.e. with no hits. Labels containing nulls are ignored, and
    conflicting labels resolve to toxic. Null ids, duplicate ids and duplicate rows are preserved,
    other columns are ignored, and empty input gives empty output.
    """
    labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    labels = stage_table(
        labels.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    )
    cues = learn_cues(_sample_examples(docs, labels, examples_per_class))

    def count_batch_hits(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            key_cols = {name: batch[name] for name in DOCUMENT_KEY}
            yield pa.record_batch(key_cols | count_hits(batch["text"], cues))

    schema = ", ".join(f"{name} long" for name in (*DOCUMENT_KEY, "n_words", *SOURCES))
    hits = stage_table(map_batches(select_keyed_texts(docs), count_batch_hits, schema))
    intercept, *weights = _fit_classifier(
        hits, _fit_label_model(hits, labels), max_training_rows
    )
    terms = (F.expr(feature) * weight for feature, weight in zip(_FEATURES, weights))
    score = 1 / (1 + F.exp(-reduce(add, terms, F.lit(intercept))))
    return hits.select(*DOCUMENT_KEY, score.alias("score"))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = REJECTION_SCORE
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, keeping all columns."""
    toxic_docs = score_toxicity(docs, labels).filter(F.col("score") >= threshold)
    return exclude_documents(docs, toxic_docs)


def _sample_examples(docs: DataFrame, labels: DataFrame, n_per_class: int) -> DataFrame:
    """Return ``text`` and ``toxic`` for a deterministic stratified sample, with one text per id."""
    class_counts = dict(labels.groupBy("toxic").count().collect())
    clean, toxic = (
        _sample_by_hash(
            labels.filter(F.col("toxic") == label),
            class_counts.get(label, 0),
            n_per_class,
            "doc_id",
        )
        for label in (0, 1)
    )
    sample = select_texts(docs).join(F.broadcast(clean.union(toxic)), "doc_id")
    sample = sample.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return sample.select("text", "toxic").distinct()


def _sample_by_hash(df: DataFrame, n_rows: int, size: int, *key_cols: str) -> DataFrame:
    """Sample at most ``size`` rows by key hash. Prefiltering keeps each task's sort input small."""
    key_hash = F.xxhash64(*key_cols)
    return (
        df.filter(key_hash % max(1, n_rows // (2 * size)) == 0)
        .orderBy(key_hash)
        .limit(size)
    )


def _vote_pattern() -> Column:
    """Encode the labelling function votes as a bitmask."""
    bits = (f"shiftleft(int({voter}), {bit})" for bit, voter in enumerate(_VOTERS))
    return F.expr(" | ".join(bits)).alias("pattern")


def _decode_votes(patterns: pa.ChunkedArray) -> np.ndarray:
    return patterns.to_numpy()[:, None] >> np.arange(len(_VOTERS)) & 1 == 1


def _fit_label_model(hits: DataFrame, labels: DataFrame) -> LabelModel:
    patterns = hits.select("doc_id", _vote_pattern()).join(labels, "doc_id", "left")
    histogram = (
        patterns.fillna({"toxic": UNKNOWN})
        .groupBy("pattern", "toxic")
        .count()
        .toArrow()
    )
    histogram = histogram.sort_by([("pattern", "ascending"), ("toxic", "ascending")])
    counts = histogram["count"].to_numpy()
    known_labels = histogram["toxic"].to_numpy()
    return LabelModel.fit(_decode_votes(histogram["pattern"]), counts, known_labels)


def _fit_classifier(hits: DataFrame, model: LabelModel, max_rows: int) -> list[float]:
    sample = _sample_by_hash(hits, hits.count(), max_rows, *DOCUMENT_KEY)
    features = F.array(*map(F.expr, _FEATURES)).alias("features")
    sample = sample.groupBy("n_words", *SOURCES).count().orderBy("n_words", *SOURCES)
    sample = sample.select(_vote_pattern(), features, "count").toArrow()
    matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_FEATURES))
    )
    posteriors = model.posterior(_decode_votes(sample["pattern"]))
    return fit_logistic(matrix, posteriors, sample["count"].to_numpy()).tolist()
