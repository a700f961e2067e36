import json
import re
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import words
from curbline.llm.tokenizing import Tokenizer, tokenizer_file

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.,'!s1aBéÀ×日🙂́",
    "'re",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=4,
)


@cache
def encoders(name):
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_file(name)))
    reference_tokenizer.encode_special_tokens = True
    return Tokenizer.load(tokenizer_file(name)).encoder(), reference_tokenizer


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(texts=TEXTS)
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encode, reference_tokenizer = encoders(name)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_reference_for_latin1_character_pairs(name):
    encode, reference_tokenizer = encoders(name)
    characters = [chr(code) for code in range(33, 256)]
    texts = [" ".join(first + second for second in characters) for first in characters]
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode(pa.array(texts)).to_pylist() == expected


def test_context_dependent_tokenizer_requires_by_word_disabled(tmp_path):
    definition = json.loads(tokenizer_file("byte_bpe_50k.json").read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="looks across words"):
        Tokenizer.load(path)
    expected = tokenizers.Tokenizer.from_file(str(path)).encode("one, two").ids
    encode = Tokenizer.load(path, by_word=False).encoder()
    assert encode(pa.array(["one, two"])).to_pylist() == [expected]


@given(texts=TEXTS)
@settings(deadline=None, database=None, derandomize=True)
def test_words_are_split_on_ascii_whitespace(texts):
    result = words.split_words(pa.array(texts))
    word_lists = pa.LargeListArray.from_arrays(
        result.bounds, result.distinct.take(result.codes)
    )
    lowercased = [text.encode().lower().decode() for text in texts]
    assert word_lists.to_pylist() == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in lowercased
    ]


def test_word_cache_computes_each_word_once_until_full(monkeypatch):
    cache_misses = []
    word_cache = words.WordCache(
        lambda batch: cache_misses.extend(batch.to_pylist()) or pc.utf8_length(batch)
    )
    assert word_cache(pa.array(["a", "bb"])).to_pylist() == [1, 2]
    assert word_cache(pa.array(["ccc", "a"])).to_pylist() == [3, 1]
    monkeypatch.setattr(words, "_MEMO_BYTES", 0)
    assert word_cache(pa.array(["bb"])).to_pylist() == [2]
    assert cache_misses == ["a", "bb", "ccc", "bb"]
