"""Encoders of words: the same ids as the tokenizers library, in bounded memory."""

import random
import tracemalloc

import numpy as np

from reelrank.llm import token_file
from reelrank.llm.words import WordEncoder
from tests.llm.test_operators import vocabulary

# Made up for the test: letters of several alphabets, marks that combine, digits, symbols and white space.
SIGNS = "abcxyzABZ'ßéÉèçÇñÿ×÷µªĀžſİıŁΑΣςσжЖіé̸́ªº²½٣中ー한🙂<|>.,;:!?-_=()#$%&*+/@[]^`{}~\"\\ \t\n\x0b\r\x1c\x85\xa0 "
WORDS = ["Straße.", "MENTÉ,", "élan=", "ΟΔΟΣ", "l'été", "don't", "x.y", "É́.", "<|endoftext|>", "naïve", "<|startoftext|", "a×.b", "ß's", "İstanbul"]


def test_encoder_equals_the_library(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_file, "KNOWN_WORDS", 50)  # so that words are forgotten and met again
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    encode = token_file._encoder.__wrapped__(tokenizer.to_str())
    rng = random.Random(5)
    pick = lambda: rng.choice(WORDS) if rng.random() < 0.2 else "".join(rng.choices(SIGNS, k=rng.randint(1, 6)))
    for _ in range(4000):
        text = rng.choice([" ", "", "\n"]).join(pick() for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_words_of_accented_letters_need_no_splitting():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    ids = token_file.WordIds(tokenizer)
    ids.encode = None  # only the model is asked
    for word in ("straße", "Élan", "жизнь", "plain"):
        assert np.frombuffer(ids[word.encode()], "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids


def test_encoder_forgets_old_words():
    encoder = WordEncoder(lambda words: [[len(w)] for w in words])
    tracemalloc.start()
    for start in range(0, 300_000, 10_000):
        encoder([b"word%d" % i for i in range(start, start + 10_000)])
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 25_000_000, held
