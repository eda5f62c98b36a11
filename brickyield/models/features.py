"""Shared model helpers: the time-based train/holdout split and bag-of-tokens features."""

from datetime import date

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    log2,
    pmod,
    transform,
    xxhash64,
)

from brickyield.functions.listing import description_words
from brickyield.functions.numbers import clamp
from brickyield.functions.times import timestamp_literal

HOLDOUT_START = date(2025, 3, 24)

# Feature hashing bounds the model size without dropping any words.
_WORD_HASH_BUCKETS = 1 << 20
_MIN_WORD_LENGTH = 3
_MAX_ROOMS = 8
_SIZE_BANDS_PER_DOUBLING = 2


def is_collected_before(cutoff_date: date) -> Column:
    """Return whether a listing's `run_ts` is before `cutoff_date`."""
    return col("run_ts") < timestamp_literal(cutoff_date)


def attribute_tokens(**attributes: Column) -> Column:
    """Encode attributes as tokens such as 'rooms=3'. A null value gets its own token."""
    string_values = {name: value.cast("string") for name, value in attributes.items()}
    return array(
        *(concat_ws("", lit(f"{name}="), text) for name, text in string_values.items())
    )


def listing_tokens(**attributes: Column) -> Column:
    """Build tokens from hashed description words, size band, room count and extra attributes.

    Attributes are not hashed, so they cannot collide with word features.
    """
    words = description_words(_MIN_WORD_LENGTH)
    return concat(
        transform(
            words, lambda word: pmod(xxhash64(word), _WORD_HASH_BUCKETS).cast("string")
        ),
        attribute_tokens(
            size=floor(log2("surface") * _SIZE_BANDS_PER_DOUBLING),
            rooms=clamp(col("nb_pieces"), 0, _MAX_ROOMS),
            **attributes,
        ),
    )


def token_vectorizer() -> CountVectorizer:
    """Build a vectorizer mapping `tokens` to binary `features`, one per token seen in training."""
    max_vocab_size = 2**31 - 1
    return CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=max_vocab_size, binary=True
    )
