import random

import pytest
from tokenizers import Tokenizer

from procurelens.llm.bpe import LEAF_CHARS, Encoder, decode, encode, word_tokenizer

PARTS = ["a", "aa", "the", "ing", "'", "'re", "'s", "é", "é", "<|endoftext|>", "<|start", "oftext|>", "!!", " ", "\n", " ", "9", "Σ", "한", "🙂", "\x1c"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(word_tokenizer())


@pytest.mark.parametrize("letters", [PARTS, list("abcde"), list("aaab"), list("the quick brown fox")])
def test_joined_leaves_equal_the_uncut_text(tokenizer, letters):
    rng, encoder = random.Random(8), Encoder(tokenizer)
    for _ in range(150):
        text = "".join(rng.choices(letters, k=rng.randrange(1, 900)))
        size = rng.choice([40, 100, 250])
        leaves = [(text[i : i + size], encoder.encode(text[i : i + size])) for i in range(0, len(text), size)]
        assert encoder.join_all(leaves)[1].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_whole_texts(documents, tokenizer):
    rng = random.Random(9)
    long = "".join(rng.choices(PARTS, k=3 * LEAF_CHARS))
    table = documents([(1, "Hello, World! It's"), (2, long), (2, long), (3, "x" * (2 * LEAF_CHARS + 5)), (4, "a" * LEAF_CHARS)])
    want = []
    for row in table.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        want.append((str(row.doc_id), ids, tokenizer.decode(ids, skip_special_tokens=False)))
    found = decode(encode(table, word_tokenizer()), word_tokenizer()).collect()
    assert sorted((str(r.doc_id), r.ids, r.text) for r in found) == sorted(want)


def test_empty_table(none):
    assert decode(encode(none, word_tokenizer()), word_tokenizer()).collect() == []
