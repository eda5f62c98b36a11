"""Select discriminative terms for one class of labelled texts and count them in any text.

A word is a lowercased sequence of letters and digits. A term is either a word or a stem such as
`idiot*`, which matches every word with that prefix. Stems aggregate inflected forms that are too
rare to test individually, and match forms that never occur in the labelled texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    log,
    max_by,
    octet_length,
    struct,
    when,
)

from brickyield.llm.batches import (
    Words,
    as_list,
    map_texts,
    lengths_to_offsets,
    iter_slices,
    limit_arrow_batch_size,
    sanitize_text,
)
from brickyield.sources.scratch import materialized

# Cap on the occurrences that a single text can contribute to a word's count.
_MAX_COUNT_PER_TEXT = 3
_MIN_DOC_FREQUENCY = 2
_MIN_RATE_RATIO = 8.0
# Critical value of the log-likelihood ratio statistic at p = 0.0001.
_MIN_LOG_LIKELIHOOD_RATIO = 15.1
_STEM_LENGTHS = range(3, 9)
_STEM_MARK = "*"
_COUNT_COLUMNS = ("inside", "outside", "texts")


def select_discriminative_terms(examples: DataFrame, max_bytes: int) -> pa.Array:
    """Return terms that are strongly and significantly overrepresented where `marked` is true.

    Uses the log-likelihood ratio test from Dunning, "Accurate Methods for the Statistics of
    Surprise and Coincidence" (1993). Each word is assigned to its highest-scoring significant
    term, with ties going to the most specific. Each term is then retested on its assigned words,
    so a stem is not selected just because it is a prefix of one discriminative word.

    Returns every term that passes, or raises ValueError if their total size exceeds `max_bytes`.
    """
    limit_arrow_batch_size(examples.sparkSession)
    partial_counts = examples.select(
        sanitize_text().alias("text"), "marked"
    ).mapInArrow(
        _count_words, "word string, inside double, outside double, texts double"
    )
    with materialized(_sum_counts(partial_counts, "word")) as word_counts:
        totals = word_counts.agg(F.sum("inside"), F.sum("outside")).first()
        if not all(totals):
            return pa.array([], pa.string())

        word_terms = _explode_candidate_terms(word_counts)
        with materialized(_filter_significant_terms(word_terms, *totals)) as candidates:
            rank_key = struct("evidence", col("term") == col("word"), F.length("term"))
            best = max_by(struct("term", *_COUNT_COLUMNS), rank_key).alias("best")
            assigned = (
                word_terms.join(candidates, "term")
                .groupBy("word")
                .agg(best)
                .select("best.*")
            )
            with materialized(
                _filter_significant_terms(assigned, *totals).select("term")
            ) as terms:
                return _collect_terms(terms, max_bytes)


def term_counts(spark: SparkSession, vocabulary: pa.Array) -> Column:
    """Vectorize the text as a struct of `terms` (ascending vocabulary indices) and `counts`.

    A word maps to its exact match, or else to its longest stem in the vocabulary. Two aggregate
    terms follow the vocabulary: one for all in-vocabulary words and one for all out-of-vocabulary
    (OOV) words. Every text has the OOV term, whose count starts at 1. If it is the only term, its
    count stays 1, since any other count gives the same vector direction.
    """
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    stem_lengths = {
        len(term) - 1 for term in as_list(vocabulary) if term.endswith(_STEM_MARK)
    }
    in_vocab_term, oov_term, n_features = range(len(vocabulary), len(vocabulary) + 3)

    def count_terms(texts: pa.Array) -> pa.Array:
        words = _split_words(texts)
        terms = _positions(words.distinct, broadcast_vocab.value, stem_lengths)[
            words.codes
        ]
        match_indices = np.flatnonzero(terms >= 0)
        text_ids = words.offsets.searchsorted(match_indices, side="right") - 1
        n_matches = np.bincount(text_ids, minlength=len(texts))

        keys = [
            text_ids * n_features + terms[match_indices],
            text_ids * n_features + in_vocab_term,
        ]
        keys.append(np.arange(len(texts)) * n_features + oov_term)
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_ids, terms = np.divmod(keys, n_features)
        counts[terms == oov_term] += np.where(
            n_matches, np.diff(words.offsets) - n_matches, 0
        )
        offsets = lengths_to_offsets(np.bincount(text_ids))
        fields = [
            pa.ListArray.from_arrays(offsets, arr.astype("i4"))
            for arr in (terms, counts)
        ]
        return pa.StructArray.from_arrays(fields, ["terms", "counts"])

    return map_texts(count_terms, "struct<terms: array<int>, counts: array<int>>")


def _sum_counts(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _explode_candidate_terms(words: DataFrame) -> DataFrame:
    """Explode each word into one row per candidate `term`: the word itself and each stem."""
    word = col("word")
    stems = (
        when(F.length(word) >= length, concat(word.substr(1, length), lit(_STEM_MARK)))
        for length in _STEM_LENGTHS
    )
    return words.withColumn("term", explode(array(word, *stems))).filter(
        isnotnull("term")
    )


def _filter_significant_terms(
    word_terms: DataFrame, pos_total: float, neg_total: float
) -> DataFrame:
    """Return each `term` whose summed counts pass all thresholds, with its score as `evidence`."""
    pos_count = col("inside")
    neg_count = col("outside")

    def llr_component(observed: Column, class_total: float) -> Column:
        expected = (pos_count + neg_count) * class_total / (pos_total + neg_total)
        return coalesce(2 * observed * log(observed / expected), lit(0))

    log_likelihood_ratio = llr_component(pos_count, pos_total) + llr_component(
        neg_count, neg_total
    )
    significant = _sum_counts(word_terms, "term").filter(
        (col("texts") >= _MIN_DOC_FREQUENCY)
        & (pos_count / pos_total >= _MIN_RATE_RATIO * neg_count / neg_total)
        & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    return significant.select("term", log_likelihood_ratio.alias("evidence"))


def _collect_terms(terms: DataFrame, max_bytes: int) -> pa.Array:
    if (terms.agg(F.sum(octet_length("term"))).first()[0] or 0) > max_bytes:
        raise ValueError(
            f"The marking terms exceed {max_bytes} bytes; use fewer examples"
        )
    return terms.toArrow()["term"].combine_chunks().cast(pa.string()).sort()


def _positions(
    words: pa.Array, vocabulary: pa.Array, stem_lengths: set[int]
) -> np.ndarray:
    """Return the vocabulary index of each word's most specific term, or -1 if none matches."""
    matches = [pc.index_in(words, vocabulary)]
    for length in sorted(stem_lengths, reverse=True):
        stems = pc.utf8_slice_codeunits(words, 0, length)
        matches.append(
            pc.index_in(pc.binary_join_element_wise(stems, _STEM_MARK, ""), vocabulary)
        )
    return pc.coalesce(*matches, -1).to_numpy()


def _split_words(texts: pa.Array) -> Words:
    return Words.split(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-class word counts and positive-class document frequencies for each batch slice."""
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            words = _split_words(batch["text"][chunk])
            n_words = len(words.distinct)
            keys, counts = np.unique(
                words.text_numbers() * n_words + words.codes, return_counts=True
            )
            text_ids, codes = np.divmod(keys, max(n_words, 1))
            is_pos = batch["marked"][chunk].to_numpy(zero_copy_only=False)[text_ids]
            counts = np.minimum(counts, _MAX_COUNT_PER_TEXT)
            weights = {
                "inside": counts * is_pos,
                "outside": counts * ~is_pos,
                "texts": is_pos,
            }
            sums = {
                name: np.bincount(codes, arr).astype(float)
                for name, arr in weights.items()
            }
            yield pa.record_batch({"word": words.distinct, **sums})
