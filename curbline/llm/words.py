"""Dictionary-encode the words in texts so that expensive work runs once per distinct word."""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbline.llm.batches import (
    Batches,
    sizes_to_offsets,
    from_bytes,
    map_batches,
    segment_sums,
    text_or_empty,
    split_text_batches,
    to_bytes,
)

_MEMO_BYTES = 48 * 1024 * 1024


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


# Split on ASCII whitespace.
BETWEEN_SPACES = _build_translation_table(string.whitespace)
# Split on every non-letter ASCII character.
LETTERS_ONLY = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalpha())
)


class Words(NamedTuple):
    """Dictionary-encoded words, where text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode the flattened words of all texts."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Given one value per distinct word, sum the values over the words of each text."""
        return segment_sums(values.take(self.codes), self.bounds)


def split_words(texts: pa.Array, translation_table: bytes = BETWEEN_SPACES) -> Words:
    """Split non-null texts into words, lowercasing ASCII letters."""
    data, offsets = to_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    parts = pc.ascii_split_whitespace(from_bytes(normalized, offsets).view(pa.string()))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return Words.of(
        parts.values.filter(is_word),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def count_words(
    texts: DataFrame, split: Callable[[pa.Array], Words] = split_words
) -> DataFrame:
    """Count the words in ``text``, returning a ``count`` per integer ``label`` and ``word``."""

    def count_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            for label in batch["label"].unique():
                words = split(batch["text"].filter(pc.equal(batch["label"], label)))
                columns = [pa.repeat(label, len(words.distinct)), words.distinct]
                yield pa.record_batch(
                    [*columns, np.bincount(words.codes)], ["label", "word", "n"]
                )

    labelled = texts.select(col("label").cast("int"), text_or_empty("text"))
    partial_counts = map_batches(
        labelled, count_batches, "label int, word string, n long"
    )
    return partial_counts.groupBy("label", "word").agg(F.sum("n").alias("count"))


class WordCache:
    """A per-word cache of ``compute`` results that is cleared when it exceeds its size limit."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._forget()

    def __call__(self, distinct: pa.Array) -> pa.Array:
        """Return the value for each distinct word, computing only the cache misses."""
        if self._words.nbytes + self._values.nbytes > _MEMO_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        return self._values.take(cache_indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._values = self._compute(self._words)
