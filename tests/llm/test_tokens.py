"""The table of distinct words against the tokenizer itself, on made-up texts of all kinds of characters."""

import gc
import random
import sys
import weakref

import pyarrow as pa
import pytest

from tallystream.llm import tokens, toxicity

ODD = ["<|endoftext|>", "<|startoftext|>", "'s", "'LL", "İ", "ΣΑΣ", "é", "é", "ﬁ", " ", "\t", "\x85", "\x1c", "\x00", "你", "🎉", "१", "_", "--", "7", "Ǆ", "‍", "ß", "\r", " ", "\xa0"]


@pytest.mark.parametrize("remembered", [400_000, 50])
def test_ids_equal_the_tokenizers(monkeypatch, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", remembered)
    table, r = tokens.WordTable(tokens.default_tokenizer()), random.Random(5)
    letters = [*"abcdeABC .,!?\n  ", *ODD]
    for _ in range(6):
        texts = ["".join(r.choice(letters) for _ in range(r.randrange(60))) for _ in range(300)] + [None, ""]
        for text, ids in zip(texts, table.encode(pa.array(texts, pa.string())), strict=True):
            assert ids.tolist() == table.encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_other_tokenizers_encode_whole_words():
    encoder = tokens.WordEncoder(tokens.default_tokenizer())
    words = ["", "It's", "déjà-vu", "x<|endoftext|>"]
    found = encoder(words)
    encoder.pattern = None
    assert encoder(words) == found


def test_remembered_pieces_take_little_memory():
    encoder = tokens.WordEncoder(tokens.default_tokenizer())
    letters = random.Random(3)
    encoder(["".join(letters.choices("aeioulmnrst", k=7)) for _ in range(2000)])
    assert sum(sys.getsizeof(ids) for ids in encoder.pieces.values()) < 60 * len(encoder.pieces)


def test_a_worker_keeps_one_table_for_its_tasks():
    file = tokens.default_tokenizer()
    table = weakref.ref(tokens.word_table(file))
    assert tokens.word_table(file) is table()
    tokens.kept_by_worker(toxicity.Terms)
    gc.collect()
    assert table() is None
