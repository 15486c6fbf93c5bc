"""Signals for the toxicity labelling functions: fixed lexicons, regex patterns and learned cues."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    slice_text_batches,
)
from caseload.llm.staging import stage_table
from caseload.llm.words import Words
from caseload.llm.workers import Batches, map_batches

# Abusive words by category and language.
LEXICONS = {
    "insults": "cretin dimwit dumbass fool idiot idiots imbecile jerk loser losers moron morons",
    "belittling": "brainless clown dumb incompetent pathetic stupid useless worthless",
    "disgust": "disgusting filth filthy garbage repulsive scum trash vermin vile",
    "profanity": "asshole bastard bitch bullshit crap fuck fucker fucking shit wanker",
    "spanish": "asqueroso basura cabrón estúpido gilipollas idiota imbécil mierda pendejo",
    "french": "abruti connard crétin débile merde ordure salaud salope",
    "german": "abschaum arschloch depp dummkopf scheiße trottel vollidiot wichser",
}

# Regular expressions for abusive phrases, obfuscated words and all-caps shouting.
PATTERNS = {
    "attacks": r"(?i)\byou(?: are|'re)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid|ugly)",
    "commands": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|kill yourself|screw you)\b",
    "threats": r"(?i)\bi(?: will|'ll| am going to) (?:kill|hurt|beat|destroy) you\b",
    "hatred": r"(?i)\b(?:i hate you|nobody likes you|waste of (?:space|air|oxygen))\b",
    "disguises": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|1d[i1][o0]t|id1[o0]t|m0r[o0]n|l0ser)",
    "shouting": r"[A-Z]{3} [A-Z]{2,} [A-Z]{3,}!",
}

SOURCES = (*LEXICONS, *PATTERNS, "learned")

_LEXICON_WORDS = " ".join(LEXICONS.values()).split()

# A cue is a whole word, or a stem of one of these lengths followed by a wildcard.
_STEM_LENGTHS, _STEM_MARK = range(3, 10), "*"
# Cap each text's hits per cue so that a single text cannot get a cue selected.
_MAX_HITS_PER_TEXT = 3
_MIN_DOC_FREQUENCY = 2
# Minimum toxic-to-clean frequency ratio and minimum log-likelihood gain for a cue.
_LEAST_RATIO, _LEAST_GAIN = 12, 10


def count_hits(texts: pa.Array, cues: Sequence[str]) -> dict[str, np.ndarray]:
    """Return each text's ``n_words`` and its hit count for each of ``SOURCES``.

    Lexicons count every occurrence of their words, while patterns give a 0/1 match flag. Learned
    cues are less reliable, so they count each distinct word only once.
    """
    words = Words(texts)
    counts = {"n_words": np.diff(words.offsets)}
    in_lexicon = pc.is_in(words.lowered, pa.array(_LEXICON_WORDS)).to_numpy(
        zero_copy_only=False
    )
    positions = np.flatnonzero(in_lexicon[words.codes])
    matched_words = words.lowered.take(words.codes[positions])
    for name, entries in LEXICONS.items():
        match_indices = np.flatnonzero(
            pc.is_in(matched_words, pa.array(entries.split()))
        )
        counts[name] = np.diff(positions[match_indices].searchsorted(words.offsets))

    combined_pattern = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
    candidate_rows = np.flatnonzero(pc.match_substring_regex(texts, combined_pattern))
    for name, pattern in PATTERNS.items():
        counts[name] = np.zeros(len(texts), np.int64)
        counts[name][candidate_rows] = pc.match_substring_regex(
            texts.take(candidate_rows), pattern
        )

    vocabulary, row_ids, codes = words.distinct()
    matches_cue = np.zeros(len(vocabulary), bool)
    for forms in _cue_forms(vocabulary) if cues else ():
        matches_cue |= pc.is_in(forms, pa.array(cues)).to_numpy(zero_copy_only=False)
    return counts | {
        "learned": np.bincount(row_ids[matches_cue[codes]], minlength=len(texts))
    }


def learn_cues(examples: DataFrame) -> list[str]:
    """Learn non-lexicon words and stems in ``text`` that predict ``toxic``, from a bounded sample.

    Spark counts every word and stem by class. Cues are then selected greedily from the
    discriminative candidates, breaking ties by specificity. Each hit halves a toxic text's weight,
    so selection favours texts not yet covered over incidental words in heavily duplicated ones.
    """
    examples = stage_table(
        map_batches(examples, _weight_examples, "text string, toxic int, weight double")
    )
    toxic_weight, n_clean = examples.agg(
        F.sum("weight"), F.count_if(F.col("toxic") == 0)
    ).first()
    if not toxic_weight or not n_clean:
        return []
    schema = "cue string, toxic_texts double, toxic double, clean double"
    counts = map_batches(examples, _count_cues, schema).groupBy("cue").sum()
    counts = counts.toDF("cue", "toxic_texts", "toxic", "clean")
    ratio = (F.col("toxic") / toxic_weight) / ((F.col("clean") + 1) / n_clean)
    candidate_counts = counts.filter(
        (F.col("toxic_texts") >= _MIN_DOC_FREQUENCY) & (ratio >= _LEAST_RATIO)
    )
    score = F.round(F.col("toxic") * F.log(ratio), 6)
    candidate_counts = candidate_counts.orderBy(
        score.desc(), F.length("cue").desc(), F.desc("cue")
    )
    candidates = candidate_counts.select("cue").toArrow()["cue"].to_pylist()
    if not candidates:
        return []

    match_candidates = partial(_match_cues, wanted=candidates)
    matches = map_batches(
        examples, match_candidates, "toxic int, weight double, cues array<int>"
    )
    return _select_cues(candidates, matches.toArrow().combine_chunks().to_batches()[0])


def _select_cues(candidates: list[str], matches: pa.RecordBatch) -> list[str]:
    is_toxic = matches["toxic"].to_numpy() == 1
    cue_ids = matches["cues"].flatten().to_numpy()
    row_ids = offsets_to_parent_indices(
        sizes_to_offsets(matches["cues"].value_lengths().to_numpy())
    )
    clean_hits = (
        np.bincount(cue_ids[~is_toxic[row_ids]], minlength=len(candidates)) + 1e-9
    )
    weights = np.array(matches["weight"])
    is_eligible = np.ones(len(candidates), bool)
    selected = []
    while True:
        toxic_hits = np.bincount(cue_ids, weights[row_ids], len(candidates)) + 1e-9
        base_rate = weights.sum() / (weights.sum() + (~is_toxic).sum())
        precision = toxic_hits / (toxic_hits + clean_hits)
        gains = toxic_hits * np.log(precision / base_rate)
        gains += clean_hits * np.log(
            clean_hits / (toxic_hits + clean_hits) / (1 - base_rate)
        )
        gains[~is_eligible | (precision <= base_rate)] = 0
        best = gains.round(6).argmax()
        if gains[best] < _LEAST_GAIN:
            return sorted(selected)
        selected.append(candidates[best])
        weights[row_ids[cue_ids == best]] /= 2
        is_eligible &= [not _cues_overlap(selected[-1], other) for other in candidates]


def _cues_overlap(a: str, b: str) -> bool:
    """Return whether any word could match both cues."""
    prefix_matches = (
        x.endswith(_STEM_MARK) and y.startswith(x[:-1]) for x, y in ((a, b), (b, a))
    )
    return a == b or any(prefix_matches)


def _cue_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length. Lexicon and too-short words become null."""
    vocabulary = pc.if_else(
        pc.is_in(vocabulary, pa.array(_LEXICON_WORDS)), None, vocabulary
    )
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length)
        wildcard_stems = pc.binary_join_element_wise(stems, _STEM_MARK, "")
        yield pc.if_else(pc.greater(lengths, length), wildcard_stems, None)


def _cue_hits(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For each form, yield the distinct cues and each match's row index, cue index and hit count."""
    vocabulary, row_ids, codes = Words(texts).distinct()
    for forms in _cue_forms(vocabulary):
        forms = forms.dictionary_encode()
        cue_ids = forms.indices.fill_null(-1).to_numpy()[codes]
        pairs, hits = np.unique(
            (row_ids << 32 | cue_ids)[cue_ids >= 0], return_counts=True
        )
        hits = np.minimum(hits, _MAX_HITS_PER_TEXT)
        yield forms.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, hits


def _weight_examples(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        hits = count_hits(batch["text"], cues=[])
        weights = batch["toxic"].to_numpy() * 0.5 ** sum(
            hits[name] for name in LEXICONS
        )
        yield batch.append_column("weight", pa.array(weights))


def _count_cues(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        for cues, row_ids, cue_ids, hits in _cue_hits(batch["text"]):
            toxic, weights = (
                batch[name].to_numpy()[row_ids] for name in ("toxic", "weight")
            )
            terms = {
                "toxic_texts": toxic,
                "toxic": hits * weights,
                "clean": hits * (1 - toxic),
            }
            if len(cues):
                sums = {
                    name: np.bincount(cue_ids, term, len(cues))
                    for name, term in terms.items()
                }
                yield pa.record_batch({"cue": cues, **sums})


def _match_cues(batches: Batches, wanted: list[str]) -> Batches:
    """Replace each text with the indices of the ``wanted`` cues it matches, one entry per hit."""
    for batch in slice_text_batches(batches):
        matches = []
        for cues, row_ids, cue_ids, hits in _cue_hits(batch["text"]):
            wanted_ids = (
                pc.index_in(cues, pa.array(wanted)).fill_null(-1).to_numpy()[cue_ids]
            )
            matches.append(
                np.repeat(row_ids << 32 | wanted_ids, hits * (wanted_ids >= 0))
            )
        matches = np.sort(np.concatenate(matches))
        offsets = np.searchsorted(matches >> 32, np.arange(len(batch) + 1))
        cue_ids = pa.ListArray.from_arrays(offsets, matches.astype(np.int32))
        yield batch.drop_columns("text").append_column("cues", cue_ids)
