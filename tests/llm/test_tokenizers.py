import random

import numpy as np

from tally.llm import bpe_codec, token_counts
from tally.llm.bpe import WordBpe

TEXTS = ["", "a", "  ", "don't we'll they've 's 're''s", "ΑΣ İstanbul ß", "<|endoftext|> hi <|startoftext|>x", "a\x1cb \x85 　x", "a" * 60, "#" * 999 + "=" * 501,
         "日本語 한국어 العربية", "x  \n y \n\n z\t w  ", " " * 100 + "a", "é é ½ ²"]


def _random_texts() -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choices(letters, k=draw.randint(1, 50))) for letters in ("ae", " \n'strevlmdx1!", "etaoinshrdlu", "!-=.#*") for _ in range(800)]


def test_words_encode_and_decode_as_the_library_does(word_vocabulary, library):
    codec, expected = WordBpe(word_vocabulary), library("word_bpe_49k.json")
    texts = TEXTS + _random_texts()
    for text, ids, reference in zip(texts, codec.encode(texts), expected.encode_batch(texts, add_special_tokens=False)):
        ids = np.frombuffer(ids, "<u4").tolist()
        assert ids == reference.ids, text
        assert codec.decode(ids).decode() == expected.decode(ids, skip_special_tokens=False)


def test_a_full_memory_changes_nothing(word_vocabulary):
    codec, texts = WordBpe(word_vocabulary), _random_texts()
    expected = codec.encode(texts)
    codec.remembered, codec.lasting, codec.piece = 5000, 10, 100
    assert codec.encode(texts) == expected


def test_every_character_encodes_as_the_library_does(word_vocabulary, library):
    texts = [f"{chr(i)}a1{chr(i)}" for i in range(1, 0x110000) if not 0xD800 <= i < 0xE000]
    expected = library("word_bpe_49k.json").encode_batch(texts, add_special_tokens=False)
    wrong = [text for text, ids, reference in zip(texts, WordBpe(word_vocabulary).encode(texts), expected) if np.frombuffer(ids, "<u4").tolist() != reference.ids]
    assert not wrong


def test_transducers_count_as_the_library_does(byte_vocabulary, library):
    texts = TEXTS + _random_texts()
    expected = [len(x.ids) for x in library("byte_bpe_50k.json").encode_batch(texts, add_special_tokens=False)]
    transducer = token_counts.CountingTransducer(byte_vocabulary)
    assert token_counts.count_texts(texts, transducer).tolist() == expected
    assert token_counts.count_texts(texts, transducer, piece=10).tolist() == expected


def test_odd_documents(odd_docs, no_docs, word_vocabulary, byte_vocabulary):
    digests = bpe_codec.round_trip_digests(odd_docs, word_vocabulary)
    assert digests.count() == odd_docs.count()
    assert digests.where("text is null").first()["n_tokens"] == 0
    assert token_counts.count_tokens(odd_docs, byte_vocabulary).where("doc_id = 2").first()["n_tokens"] == 0
    assert bpe_codec.encode_documents(no_docs, word_vocabulary).count() == token_counts.count_tokens(no_docs, byte_vocabulary).count() == 0
