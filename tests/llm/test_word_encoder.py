import os
import random

from tokenizers import Tokenizer

from stockyard.llm import packing
from stockyard.llm.packing import WordEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_those_of_the_tokenizer():
    # Made-up texts with the characters on which normalisation and special tokens depend.
    texts = ["", "The cat, the CAT.", "A\0b \0", "<|EndOfText|> x", "<|endoftext|> Y’s", "İSTANBUL ΣΑΣ",
             "ÀÉ Ö\u0085x", "Straße'S", "\t\r\nDon'T  ﬁ", "\x1cA\x1fB", "é É"]
    tokenizer, encoder = Tokenizer.from_file(PATH), WordEncoder(PATH)
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected  # from the table


def test_plain_words_with_marks():
    rng = random.Random(2)
    letters = "abcdeghilnorstuvwxyz" * 3 + "\xe9\xe0\xfc\xdf\xf1'.,-A\xc93"
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(1, 9))) + rng.choice(["", "", ".", ",", "..", "!"])
                      for _ in range(300)) for _ in range(20)]
    tokenizer, encoder = Tokenizer.from_file(PATH), WordEncoder(PATH)
    assert encoder.direct
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_ids_with_a_full_table_and_without_the_short_way(monkeypatch):
    # Made-up texts; some words come with and without a mark, in either order.
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["sun", "caf\xe9", "Moon", "x9", "tide" + "aeiou"[i % 5]]) + rng.choice(["", ".", ","]) for _ in range(9)) + " . ,\n"
             for i in range(30)]
    tokenizer = Tokenizer.from_file(PATH)
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    monkeypatch.setattr(packing, "_CACHED_WORDS", 12)
    for direct in (True, False):
        encoder = WordEncoder(PATH)
        encoder.direct = direct
        encoder._reset()
        assert [ids.tolist() for begin in range(0, 30, 5) for ids in encoder.encode(texts[begin:begin + 5])] == expected
