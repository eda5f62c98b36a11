"""Score toxicity with exact k-nearest neighbors (kNN) on TF-IDF cosine similarity.

With a full vocabulary, nearest neighbors share a topic regardless of toxicity. Instead, each word
or stem indicative of toxicity gets its own feature and also contributes to one aggregate feature,
while all other words share a final feature. Cosine similarity then reflects both the density of
discriminative terms and which ones appear.

A term's weight is the square root of its count times its inverse document frequency. The `k`
nearest labelled examples are found with a block-max index and weighted by inverse squared distance.
Their votes are calibrated to probabilities by Platt scaling, fitted on leave-one-out votes.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    expr,
    lit,
    size,
    xxhash64,
)

from brickyield.llm.batches import WorkerSingleton
from brickyield.llm.block_max import BlockMaxIndex
from brickyield.llm.selection import draw, text_digest, exclude_by_digest
from brickyield.llm.terms import select_discriminative_terms, term_counts
from brickyield.sources.scratch import materialize

# The density of discriminative terms is a stronger signal than which ones appear.
_ANY_TERM_BOOST = 3.0
# Added to each cosine distance so that an exact match has a large but finite weight.
_MIN_DISTANCE = 0.01
# Prior intercept and slope for calibration, and the strength of regularization towards them.
_PRIOR = np.array([-4.0, 8.0])
_PRIOR_STRENGTH = 0.01
_VECTOR_CACHE_SIZE = 1 << 14
_KNN_VOTE_SCHEMA = (
    "struct<vote: double, evidence: array<struct<doc_id: long, similarity: double, "
    "toxic: long, clean: long>>>"
)


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    k: int = 15,
    max_examples: int = 100_000,
    max_postings: int = 4_000_000,
) -> DataFrame:
    """Return one row per document with its `doc_id`, text `digest`, `score` and `evidence`.

    The score is the probability that the text is toxic and depends only on the text. The evidence
    lists the neighbors that voted, nearest first. Examples with the same vector are merged into
    one entry with the smallest `doc_id` and their `toxic` and `clean` counts. Null and empty texts
    score like any text without discriminative terms. With no labels, all scores are near 0.

    Args:
        labels: Rows of `doc_id` and `toxic` (0 or 1). Other values are ignored. Duplicate texts
            form one example, which is toxic if any duplicate is labelled toxic.
        max_examples: Maximum number of labelled rows to train on, sampled by hash.
        max_postings: Maximum total number of terms across the examples. This further limits the
            sample and therefore the size of the broadcast index.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    sample = _sample_examples(texts, labels, max_examples)
    vocabulary = select_discriminative_terms(
        texts.join(broadcast(sample), "doc_id"), 8 * max_postings
    )

    vector = term_counts(spark, vocabulary).alias("vector")
    vectors = materialize(texts.select("doc_id", text_digest().alias("digest"), vector))
    examples = _deduplicate_examples(vectors, sample, max_postings)
    weights = _term_weights(vectors, len(vocabulary))
    scorer = WorkerSingleton(spark, _KnnScorer, examples.toArrow(), weights, k)

    knn_vote = _ballot(scorer, lit(None).cast("boolean"))
    intercept, slope = _calibrate(examples, scorer)
    score = 1 / (1 + exp(-intercept - slope * col("ballot.vote")))
    votes = vectors.withColumn("ballot", knn_vote)
    return votes.select("doc_id", "digest", score.alias("score"), "ballot.evidence")


def drop_toxic(
    documents: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below the threshold, with all columns unchanged."""
    toxic = score_toxicity(documents, labels).filter(col("score") >= threshold)
    return exclude_by_digest(documents, materialize(toxic.select("digest").distinct()))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` distinct texts, returning `digest`, `doc_id` and `marked`."""
    valid = labels.filter(col("toxic").cast("int").isin(0, 1))
    doc_labels = valid.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("marked")
    )
    matched = doc_labels.join(texts, "doc_id", "left_semi")
    # Downsample first so that tasks do not each send `max_examples` rows to the final merge.
    downsampled = matched.filter(draw("doc_id") * matched.count() < 2 * max_examples)
    sample = downsampled.orderBy(draw("doc_id"), "doc_id").limit(max_examples)
    by_doc = texts.join(broadcast(sample), "doc_id").groupBy("doc_id", "marked")
    by_digest = by_doc.agg(F.min(text_digest()).alias("digest")).groupBy("digest")
    min_doc_id = F.min("doc_id").alias("doc_id")
    is_toxic = F.max("marked").alias("marked")
    return materialize(by_digest.agg(min_doc_id, is_toxic))


def _deduplicate_examples(
    vectors: DataFrame, sample: DataFrame, max_postings: int
) -> DataFrame:
    """Deduplicate the sample by `vector`, keeping a `doc_id` and `toxic` and `clean` counts."""
    labelled = vectors.join(broadcast(sample), ["doc_id", "digest"]).distinct()
    examples = labelled.groupBy("vector").agg(
        F.min("doc_id").cast("long").alias("doc_id"),
        count_if("marked").alias("toxic"),
        count_if(~col("marked")).alias("clean"),
    )
    frequency_window = Window.orderBy(
        -(col("toxic") + col("clean")), xxhash64("doc_id")
    )
    running_total = F.sum(size("vector.terms")).over(frequency_window)
    capped = examples.withColumn("so_far", running_total).filter(
        col("so_far") <= max_postings
    )
    return materialize(capped.drop("so_far"))


def _term_weights(vectors: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over all documents."""
    frequencies = np.zeros(vocabulary_size + 2)
    doc_counts = (
        vectors.select(explode("vector.terms")).groupBy("col").count().toArrow()
    )
    frequencies[doc_counts[0].to_numpy()] = doc_counts[1].to_numpy()
    weights = 1 + np.log((1 + frequencies.max()) / (1 + frequencies))
    weights[vocabulary_size] *= _ANY_TERM_BOOST
    return weights


def _ballot(scorer: WorkerSingleton, held_out_label: Column) -> Column:
    def vote(vectors: pa.Array, held_out_labels: pa.Array) -> pa.Array:
        return scorer.get().ballots(vectors, held_out_labels)

    return arrow_udf(vote, _KNN_VOTE_SCHEMA).asNondeterministic()(
        "vector", held_out_label
    )


def _calibrate(examples: DataFrame, scorer: WorkerSingleton) -> tuple[float, float]:
    """Fit the vote-to-log-odds intercept and slope from a histogram of at most 202 rows."""
    label_counts = expr("stack(2, true, toxic, false, clean) AS (marked, weight)")
    # Rows are small but expensive to score; without a repartition, Spark would use a single task.
    cores = examples.sparkSession.sparkContext.defaultParallelism
    stacked = (
        examples.repartition(cores, "doc_id")
        .select("vector", label_counts)
        .filter("weight > 0")
    )
    votes = stacked.withColumn("vote", F.round(_ballot(scorer, col("marked")).vote, 2))
    histogram = np.array(votes.groupBy("vote", "marked").sum("weight").collect(), float)
    return _fit_platt_scaling(*histogram.reshape(-1, 3).T)


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression to Platt's smoothed labels using damped Newton steps."""
    n_toxic = weights @ labels
    n_clean = weights @ (1 - labels)
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([np.ones_like(votes), votes])

    def loss(coef: np.ndarray) -> float:
        logits = design @ coef
        penalty = _PRIOR_STRENGTH / 2 * ((coef - _PRIOR) ** 2).sum()
        return weights @ (np.logaddexp(0, logits) - targets * logits) + penalty

    coef, step = _PRIOR, np.ones(2)
    while np.abs(step).max() > 1e-6:
        probs = 1 / (1 + np.exp(-design @ coef))
        gradient = design.T @ (weights * (probs - targets)) + _PRIOR_STRENGTH * (
            coef - _PRIOR
        )
        hessian = (design.T * weights * probs * (1 - probs)) @ design
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(2), gradient)
        while loss(coef - step) > loss(coef):
            step /= 2
        coef = coef - step
    return round(float(coef[0]), 4), round(float(coef[1]), 4)


def _index_sort_key(terms: list[int], counts: list[int]) -> tuple:
    """Return a sort key that clusters examples by terms and density to keep block maxima tight."""
    return terms[0], counts[-1] / sum(counts), terms, counts


class _KnnScorer:
    """A distance-weighted kNN scorer over an index of labelled examples."""

    def __init__(self, examples: pa.Table, term_weights: np.ndarray, k: int) -> None:
        self._term_weights, self._k = term_weights, k
        keys = [_index_sort_key(**vector) for vector in examples["vector"].to_pylist()]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__), int)
        examples = examples.take(order).flatten()
        self._ids, self._toxic, self._clean = (
            examples[name].to_numpy() for name in ("doc_id", "toxic", "clean")
        )
        rows = pc.list_parent_indices(examples["vector.terms"]).to_numpy()
        terms = pc.list_flatten(examples["vector.terms"]).to_numpy()
        weights = self._weigh(
            terms, pc.list_flatten(examples["vector.counts"]).to_numpy()
        )
        norms = np.sqrt(np.bincount(rows, weights**2))
        self._index = BlockMaxIndex(rows, terms, weights / norms[rows])
        self._ballot = lru_cache(_VECTOR_CACHE_SIZE)(self._vote)

    def ballots(self, vectors: pa.Array, held_out_labels: pa.Array) -> pa.Array:
        """Return each vector's kNN vote, using leave-one-out where a held-out label is given."""
        terms, counts = (map(tuple, column.to_pylist()) for column in vectors.flatten())
        fields = {
            "doc_id": "int64",
            "similarity": "double",
            "toxic": "int64",
            "clean": "int64",
        }
        schema = pa.struct(
            {"vote": pa.float64(), "evidence": pa.list_(pa.struct(fields))}
        )
        return pa.array(
            list(map(self._ballot, terms, counts, held_out_labels.to_pylist())), schema
        )

    def _weigh(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.sqrt(counts) * self._term_weights[terms]

    def _vote(
        self, terms: tuple, counts: tuple, held_out_label: bool | None
    ) -> tuple[float, list]:
        weights = self._weigh(np.array(terms), np.array(counts))
        unit_vector = weights / np.linalg.norm(weights)
        rows, similarities = self._index.search(
            np.array(terms), unit_vector, self._k + 1
        )
        toxic = self._toxic[rows]
        clean = self._clean[rows]
        if held_out_label is not None:
            same_label_counts = toxic if held_out_label else clean
            same_label_counts[np.flatnonzero(same_label_counts)[:1]] -= 1

        # Fill the k neighbor slots nearest first; examples with the same vector share their slots.
        sizes = toxic + clean
        slots = np.clip(self._k - (sizes.cumsum() - sizes), 0, sizes)
        vote_weights = slots / (1 + _MIN_DISTANCE - similarities) ** 2
        vote = (
            vote_weights @ (toxic / np.maximum(sizes, 1)) / vote_weights.sum()
            if slots.any()
            else 0.0
        )
        columns = self._ids[rows], similarities, toxic, clean
        return float(vote), list(
            zip(*(column[slots > 0].tolist() for column in columns))
        )
