"""Every way to encode a single word gives what the tokenizers library gives."""

import random

import pytest
from tokenizers import Tokenizer

from procurelens.llm.bpe import LETTERS, Encoder, word_tokenizer


@pytest.mark.parametrize("file", [word_tokenizer(), word_tokenizer().replace("word_bpe_49k", "byte_bpe_50k")])
def test_words_equal_the_library(file):
    tokenizer, chance = Tokenizer.from_file(file), random.Random(2)
    encoder = Encoder(tokenizer)
    assert bool(encoder.letters) == ("word" in file)
    words = ["".join(chance.choices(LETTERS + "aeinrst" * 12, k=chance.randrange(1, 14))) + chance.choice(["", ".", "!!", ",.;", "'s", "9", "́", "\xa0x"])
             for _ in range(4000)]
    for word in words:
        ids = tokenizer.encode(word, add_special_tokens=False).ids
        found = encoder.encode(word)
        assert found.tolist() == ids, word
        assert encoder.decode(found) == tokenizer.decode(ids, skip_special_tokens=False)
