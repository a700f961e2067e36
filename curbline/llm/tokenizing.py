"""Encode text as token ids using a public tokenizer file."""

import hashlib
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from curbline.llm.batches import (
    slice_by_size,
    sizes_to_offsets,
    from_bytes,
    to_bytes,
    to_list,
)
from curbline.llm.words import WordCache, Words

Encoder = Callable[[pa.Array], pa.LargeListArray]
Normalizer = Callable[[pa.Array], pa.Array]

# Limit the batch size: the library uses on the order of 100 bytes of memory per input byte.
_BYTES_PER_CALL = 64 * 1024
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 and up.
_IS_REMAPPED_BYTE = np.array(
    [byte == 32 or not chr(byte).isprintable() for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_REMAPPED_BYTE, 255 + np.cumsum(_IS_REMAPPED_BYTE), np.arange(256)
).astype("<u2")
# A plain word is a sequence of these letters, which a byte-level pre-tokenizer does not split.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_PLAIN_WORD = f"^ ?[{_LATIN_LETTERS}]+$"
_PROBE_TEXT = "It's one of the  2,048\n\n Été's \t(words)\nin a text, e.g. this. \n"


def tokenizer_file(name: str) -> Path:
    """Return the path of a file under the ``TOKENIZER_DIR`` environment variable's directory."""
    return Path(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokenizer:
    """A ``tokenizers`` wrapper that is serialized with each task, so executors need no file.

    Special tokens are never added, and any that appear in the input are encoded as ordinary text.
    """

    version: str
    definition: str = field(repr=False)
    by_word: bool

    @classmethod
    def load(cls, path: str | Path, by_word: bool = True) -> "Tokenizer":
        """Load a tokenizer from a JSON file, versioned by file name and content hash.

        With ``by_word``, a task encodes each distinct word once, which is many times faster. This
        is only correct if no token spans a word and the following space, comma or period, as in
        byte-level BPE. Raises ``ValueError`` if a probe text shows that this does not hold.
        """
        content = Path(path).read_bytes()
        version = f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:8]}"
        tokenizer = cls(version, content.decode(), by_word)
        probe = pa.array([_PROBE_TEXT])
        if tokenizer.encoder()(probe) != _encode(tokenizer._open(), probe):
            raise ValueError(
                f"{version} looks across words; load it with by_word=False."
            )
        return tokenizer

    def encoder(self) -> Encoder:
        """Return a task-local function that encodes non-null texts as lists of token ids."""
        backend = self._open()
        encode = partial(_encode, backend)
        if not self.by_word:
            return encode
        for normalize in (_identity, _lowercase_and_ltrim):
            if _matches_model_input(backend, normalize):
                encode = partial(_encode_byte_level, backend, normalize)
        return partial(_encode_by_word, WordCache(encode))

    def _open(self) -> tokenizers.Tokenizer:
        # A Spark task gets one core, but by default the library starts a thread per host core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        backend = tokenizers.Tokenizer.from_str(self.definition)
        backend.encode_special_tokens = True
        backend.no_truncation()
        backend.no_padding()
        return backend


def _identity(words: pa.Array) -> pa.Array:
    return words


def _lowercase_and_ltrim(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_ltrim(words, " "))


def _matches_model_input(backend: tokenizers.Tokenizer, normalize: Normalizer) -> bool:
    """Check whether ``normalize`` plus byte-level mapping gives the model input for plain words."""
    added_tokens = backend.get_added_tokens_decoder().values()
    if backend.pre_tokenizer is None or not all(
        token.special for token in added_tokens
    ):
        return False
    for word in (_LATIN_LETTERS, f" {_LATIN_LETTERS}"):
        normalized = (
            word
            if backend.normalizer is None
            else backend.normalizer.normalize_str(word)
        )
        parts = [part for part, _ in backend.pre_tokenizer.pre_tokenize_str(normalized)]
        if parts != _to_byte_level_strings(normalize(pa.array([word]))):
            return False
    return True


def _to_byte_level_strings(words: pa.Array) -> list[str]:
    data, offsets = to_bytes(words)
    mapped = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
    return [mapped[start:stop] for start, stop in pairwise(offsets.tolist())]


def _encode_by_word(encode_words: Encoder, texts: pa.Array) -> pa.LargeListArray:
    words = _pretokenize(texts)
    ids = encode_words(words.distinct).take(words.codes)
    return pa.LargeListArray.from_arrays(ids.offsets.take(words.bounds), ids.values)


def _pretokenize(texts: pa.Array) -> Words:
    """Split where a whitespace run unambiguously starts, and between a-z and a comma or period."""
    data, offsets = to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    tail = data[2:]
    spaces = np.flatnonzero((tail == ord(" ")) | (tail == ord("\n"))) + 2
    prev_bytes = data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1]
    is_boundary[spaces] = (data[spaces - 1] > ord(" ")) & ~np.isin(
        prev_bytes, _MULTIBYTE_SPACE_SUFFIXES
    )
    punct = np.flatnonzero((tail == ord(",")) | (tail == ord("."))) + 2
    is_boundary[punct] = (data[punct - 1] >= ord("a")) & (data[punct - 1] <= ord("z"))
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    return Words.of(
        from_bytes(data, splits).view(pa.string()), np.searchsorted(splits, offsets)
    )


def _encode(backend: tokenizers.Tokenizer, texts: pa.Array) -> pa.LargeListArray:
    def encode(batch: pa.Array) -> pa.LargeListArray:
        encodings = backend.encode_batch_fast(to_list(batch), add_special_tokens=False)
        return _build_id_lists(
            map(len, encodings), (id_ for enc in encodings for id_ in enc.ids)
        )

    return _encode_in_batches(encode, texts)


def _encode_byte_level(
    backend: tokenizers.Tokenizer, normalize: Normalizer, words: pa.Array
) -> pa.LargeListArray:
    """Encode like ``_encode``, passing plain words directly to the model at a third of the cost."""
    tokenize = backend.model.tokenize

    def encode_plain(batch: pa.Array) -> pa.LargeListArray:
        sizes, ids = [], []
        for tokens in map(tokenize, _to_byte_level_strings(normalize(batch))):
            sizes.append(len(tokens))
            ids += [token.id for token in tokens]
        return _build_id_lists(sizes, ids)

    is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )
    plain_ids = _encode_in_batches(encode_plain, words.filter(is_plain))
    other_ids = _encode(backend, words.filter(~is_plain))
    indices = (
        np.where(is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain))
        - 1
    )
    return pa.concat_arrays([plain_ids, other_ids]).take(indices)


def _encode_in_batches(encode: Encoder, texts: pa.Array) -> pa.LargeListArray:
    slices = slice_by_size(pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL)
    return pa.concat_arrays(
        [_build_id_lists([], []), *(encode(texts[rows]) for rows in slices)]
    )


def _build_id_lists(sizes: Iterable[int], ids: Iterable[int]) -> pa.LargeListArray:
    offsets = sizes_to_offsets(np.fromiter(sizes, np.int64))
    return pa.LargeListArray.from_arrays(offsets, np.fromiter(ids, np.int32))
