"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Both sides are split into verbatim and templated word windows, which are joined on their hashes.
Matches with the same offset form an alignment. An alignment must fill the item's slots
consistently: all mentions of a slot take the same value, and distinct names stay distinct.
Otherwise, only its verbatim windows count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.batches import slice_text_batches
from caseload.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    text_or_empty,
    exclude_documents,
)
from caseload.llm.staging import stage_table
from caseload.llm.templates import LITERAL, NAME, Template
from caseload.llm.workers import Batches, map_batches

_ITEM_KEY = ("item_id", "item_hash")
# A bitmap filters out most windows before the shuffle. Cap it at 2**27 bits for any benchmark size.
_MAX_INDEX_BITS = 27


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching benchmark items.

    An item has leaked if matching windows cover ``enough_words`` words or the fraction
    ``enough_share`` of it. Items shorter than a window must match in full, and those under
    ``shortest_item`` words are too generic to indicate a leak. ``slot_tolerance`` is the number of
    conflicts allowed per slot.
    """

    window_words: int = 8
    enough_words: int = 13
    enough_share: float = 0.7
    shortest_item: int = 5
    slot_tolerance: float = 0.2


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    The output has ``doc_id``, ``text_hash``, ``item_id``, ``matched_words``, ``item_words``,
    ``first_word`` (where the match starts in the document) and a ``reparameterised`` flag. Matching
    ignores case and punctuation. Null and empty texts never match, null ids are treated as regular
    ids, duplicate rows on either side count once, and other columns are ignored.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    items = items.withColumn("item_hash", F.xxhash64("text"))
    widths = range(
        min(settings.shortest_item, settings.window_words), settings.window_words + 1
    )
    item_windows = _hash_windows(items, _ITEM_KEY, widths)
    item_windows = stage_table(
        item_windows.filter(f"size(words) = least(full_width, {settings.window_words})")
    )

    n_windows, widths = item_windows.agg(
        F.count("*"), F.collect_set(F.size("words"))
    ).first()
    doc_windows = _hash_windows(
        select_keyed_texts(docs),
        DOCUMENT_KEY,
        widths,
        _broadcast_hash_bitmap(item_windows, n_windows),
    )
    doc_windows = doc_windows.selectExpr(
        *DOCUMENT_KEY,
        "window",
        "position AS found_at",
        "term AS found_term",
        "words AS found",
    )
    alignments = _align_matches(
        doc_windows.join(item_windows, "window"), settings.slot_tolerance
    )

    leaks = alignments.groupBy(*DOCUMENT_KEY, *_ITEM_KEY).agg(
        F.size(F.collect_set("covered")).alias("matched_words"),
        F.max("n_words").alias("item_words"),
        F.min("first_word").alias("first_word"),
        F.bool_or("is_changed").alias("reparameterised"),
    )
    threshold = F.least(
        F.lit(settings.enough_words), F.col("item_words") * settings.enough_share
    )
    return leaks.filter(F.col("matched_words") >= threshold).drop("item_hash")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and longest ``find_leaks`` match.

    Ties are broken by the smallest item id. An empty benchmark flags no rows, and empty input
    returns an empty result.
    """
    longest_first = (-F.col("matched_words")).alias("order")
    match = F.struct(longest_first, "item_id", "matched_words", "reparameterised")
    leaks = find_leaks(docs, benchmark, settings).groupBy(*DOCUMENT_KEY)
    leaks = leaks.agg(F.count("*").alias("n_items"), F.min(match).alias("match"))
    doc_keys = select_keyed_texts(docs).drop("text").toDF("row_id", "row_hash")
    join_condition = F.col("row_id").eqNullSafe(F.col("doc_id")) & (
        F.col("row_hash") == F.col("text_hash")
    )
    return doc_keys.join(leaks, join_condition, "left").selectExpr(
        "row_id AS doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "match.item_id",
        "nvl(match.matched_words, 0) AS matched_words",
        "nvl(match.reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the documents matched by ``find_leaks``, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, settings))


def _hash_windows(
    df: DataFrame,
    key_cols: Sequence[str],
    widths: Sequence[int],
    wanted: Broadcast | None = None,
) -> DataFrame:
    def extract_windows(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            template = Template(batch["text"])
            for width in widths:
                for windows in template.windows(width, wanted and wanted.value):
                    for name in key_cols:
                        windows = windows.append_column(
                            name, batch[name].take(windows["row"])
                        )
                    yield windows.drop_columns("row")

    fields = (
        "window long, position long, term long, n_words long, full_width long, "
        "words array<string>, kinds array<byte>"
    )
    return map_batches(
        df, extract_windows, ", ".join([fields, *(f"{name} long" for name in key_cols)])
    )


def _broadcast_hash_bitmap(windows: DataFrame, n_windows: int) -> Broadcast:
    """Broadcast a bitmap of window hash prefixes. The join removes false positives."""
    index_bits = min(n_windows.bit_length() + 10, _MAX_INDEX_BITS)
    bits = windows.select(F.shiftrightunsigned("window", 64 - index_bits).alias("bit"))
    masks = bits.groupBy(F.expr("bit DIV 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT))) AS mask")
    )
    masks = masks.toArrow()
    bitmap = np.zeros(2**index_bits // 64, "<i8")
    bitmap[masks["word"].to_numpy()] = masks["mask"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _align_matches(matches: DataFrame, slot_tolerance: float) -> DataFrame:
    """Return one row per item word ``covered`` by an alignment. Item length bounds group size."""
    words = matches.select(
        *DOCUMENT_KEY,
        *_ITEM_KEY,
        "n_words",
        "position",
        "found_at",
        (F.col("found_term") - F.col("term")).alias("shift"),
        (F.col("found") == F.col("words")).alias("is_verbatim"),
        F.posexplode(F.arrays_zip("kinds", "words", "found")).alias("nth", "filling"),
    )
    index = F.col("position") + F.col("nth")
    alignments = words.groupBy(*DOCUMENT_KEY, *_ITEM_KEY, "n_words", "shift").agg(
        F.collect_set(index).alias("matched"),
        F.collect_set(F.when(F.col("is_verbatim"), index)).alias("verbatim"),
        F.min("found_at").alias("matched_from"),
        F.min(F.when(F.col("is_verbatim"), F.col("found_at"))).alias("verbatim_from"),
        F.collect_set(
            F.when(F.col("filling.kinds") != LITERAL, F.col("filling"))
        ).alias("filled"),
    )

    def count_conflicts(bindings: Column, field: str) -> Column:
        return F.size(bindings) - F.size(F.array_distinct(bindings[field]))

    slot_bindings = F.col("filled")
    name_bindings = F.filter(slot_bindings, lambda binding: binding["kinds"] == NAME)
    n_conflicts = count_conflicts(slot_bindings, "words") + count_conflicts(
        name_bindings, "found"
    )
    is_consistent = n_conflicts <= slot_tolerance * F.size(
        F.array_distinct(slot_bindings["words"])
    )
    is_changed = is_consistent & (F.size("verbatim") < F.size("matched"))
    first_word = F.when(is_consistent, F.col("matched_from")).otherwise(
        F.col("verbatim_from")
    )
    return alignments.withColumns(
        {"is_changed": is_changed, "first_word": first_word}
    ).withColumn(
        "covered",
        F.explode(F.when(is_consistent, F.col("matched")).otherwise(F.col("verbatim"))),
    )
