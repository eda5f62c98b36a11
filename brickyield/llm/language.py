"""Compression-based language identification.

Each language is represented by a raw-content Zstandard dictionary of sampled passages. A document
is compressed with every dictionary and assigned the language with the smallest output. A small
margin over the runner-up means the text is mixed-language, too short, noise or in a language not
seen in training, so it is rejected.

Texts are normalised to lowercase letters. The full text is compressed in fixed-size windows, so
that a long text cannot act as its own dictionary and margins are comparable across text lengths.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    array_sort,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from brickyield.llm.batches import WorkerSingleton, as_list, map_texts
from brickyield.llm.selection import draw
from brickyield.operators.picks import top_per_key

UNDETERMINED = "und"

_WINDOW_BYTES = 2048
_COMPRESSION_LEVEL = 5
_MIN_MATCH = 4
_PASSAGE_PATTERN = r"\S.{0,255}"
_PREDICTION_SCHEMA = (
    "struct<lang: string, margin: double, score: double, accepted: boolean>"
)


class LanguageIdentifier:
    """Classifies texts using one dictionary per language; ties go to the first one listed.

    Args:
        min_margin: Minimum reduction in compressed size, as a fraction of the runner-up's size,
            required to accept a prediction.
    """

    def __init__(
        self,
        spark: SparkSession,
        dictionaries: dict[str, bytes],
        min_margin: float = 0.02,
    ) -> None:
        self.dictionaries = dictionaries
        self._classifier = WorkerSingleton(spark, _Classifier, dictionaries, min_margin)

    def identify(self, text: Column | str = "text") -> Column:
        """Return the prediction as a struct of `lang`, `margin`, `score` and `accepted`.

        The score increases with the margin from 0 towards 1 and is 0.5 at `min_margin`. Texts that
        are null or contain no letters get `und` with score 0, as do all texts if there are no
        dictionaries. With a single language, the runner-up is compression without a dictionary.
        """
        classifier = self._classifier
        return map_texts(
            lambda texts: classifier.get().classify(texts), _PREDICTION_SCHEMA, text
        )

    def drop_rejected(self, documents: DataFrame) -> DataFrame:
        """Keep only documents with an accepted prediction, leaving their columns unchanged."""
        return documents.filter(self.identify().accepted)


def train_dictionaries(
    documents: DataFrame,
    *,
    examples: int = 1000,
    passages: int = 1000,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a compression dictionary for each `lang`, ordered by descending document count.

    Rows with a null language or no letters are ignored, and sampled texts are deduplicated.

    Args:
        examples: Approximate number of texts to sample per language, by hash.
        passages: Maximum number of passages (up to 256 characters) to sample from those texts.
        max_languages: Maximum number of languages; exceeding it raises an error. Together with
            `passages`, it bounds the data that is collected and broadcast.
    """
    labelled = documents.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.select("lang", "text", draw("text").alias("draw"))
    rate = (examples / approx_count_distinct("draw")).alias("rate")
    rates = labelled.groupBy("lang").agg(rate, count("*").alias("count"))
    rates = rates.orderBy(desc("count"), "lang").limit(max_languages + 1).toArrow()
    if len(rates) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")

    sample = labelled.join(
        broadcast(documents.sparkSession.createDataFrame(rates)), "lang"
    )
    sample = sample.filter(col("draw") < col("rate")).dropDuplicates(["lang", "draw"])
    candidates = sample.select(
        "lang", map_texts(_normalise_texts, "string").alias("letters")
    ).select(
        "lang",
        explode(regexp_extract_all("letters", lit(_PASSAGE_PATTERN), 0)).alias(
            "passage"
        ),
    )
    selected = top_per_key(
        candidates.distinct(), ["lang"], [xxhash64("passage")], passages
    )
    sorted_passages = array_sort(collect_list(struct("rank_no", "passage"))).passage
    contents = dict(
        selected.groupBy("lang").agg(array_join(sorted_passages, " ")).collect()
    )
    return {
        lang: contents[lang].encode()
        for lang in as_list(rates["lang"])
        if lang in contents
    }


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each run of non-letter characters with a single space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )


class _Classifier:
    def __init__(self, dictionaries: dict[str, bytes], min_margin: float) -> None:
        self._min_margin = min_margin
        self._names = pa.array([*dictionaries, UNDETERMINED], pa.string())
        self._count = len(dictionaries)
        baselines = [b""] * (2 - self._count)
        self._compressors = [
            _build_compressor(content)
            for content in [*dictionaries.values(), *baselines]
        ]

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return the language prediction for each text."""
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        sizes = self._compressed_sizes(
            as_list(_normalise_texts(texts).cast(pa.binary()))
        )
        row_indices = np.arange(len(texts))
        best_indices = sizes[:, : max(self._count, 1)].argmin(axis=1)
        best_sizes = sizes[row_indices, best_indices]
        sizes[row_indices, best_indices] = np.inf
        margins = np.maximum(1 - best_sizes / sizes.min(axis=1), 0) * has_letters
        scores = margins / np.maximum(margins + self._min_margin, np.finfo(float).tiny)
        languages = self._names.take(np.where(has_letters, best_indices, self._count))
        accepted = has_letters & (margins >= self._min_margin) & (self._count > 0)
        return pa.StructArray.from_arrays(
            [languages, margins, scores, accepted],
            ["lang", "margin", "score", "accepted"],
        )

    def _compressed_sizes(self, texts: list[bytes]) -> np.ndarray:
        """Return a (text, dictionary) matrix of sizes, computed one dictionary at a time."""
        windows, window_offsets = [], []
        for text in texts:
            window_offsets.append(len(windows))
            padded = b" %b " % text.strip()
            starts = range(0, len(padded), _WINDOW_BYTES)
            windows += (padded[start : start + _WINDOW_BYTES] for start in starts)
        sizes = [
            list(map(len, map(compressor.compress, windows)))
            for compressor in self._compressors
        ]
        return np.add.reduceat(np.array(sizes, float).T, window_offsets)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    content = b" %b " % content
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_WINDOW_BYTES,
        dict_size=len(content),
        min_match=_MIN_MATCH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
