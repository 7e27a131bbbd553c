import os
from collections import Counter

import numpy as np
import sentencepiece

from tally.llm import alignment, jobs
from tally.llm.bpe import byte_symbols


def expected(texts, library):
    """Each text's numbers and groups, by looking at all pairs of tokens of whole texts."""
    a = library(jobs.BYTE_VOCABULARY)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL))
    byte = {symbol: i for i, symbol in enumerate(byte_symbols())}
    rows, counts = [], Counter()
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        spans = []
        for side, spell in zip(ids, (lambda i: bytes(byte[c] for c in a.id_to_token(i)),
                                     lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())):
            at, found, spelled = 0, [], b""
            for i in side:
                found.append((at, at + len(spell(i)), i))
                spelled += spell(i)
                at = len(spelled)
            spans.append(found if text and spelled == (" " + text).encode() else None)
        if None in spans:
            rows.append(None)
            continue
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        ends = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups = [[",".join(str(x[2]) for x in side if begin < x[1] <= end) for side in spans] for begin, end in zip([0, *ends], ends)]
        rows.append((len(spans[0]), len(spans[1]), len(groups), links, ";".join("|".join(x) for x in groups)))
        counts.update(set(links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(0, 0, 0, 0, 0, 0, "") if row is None else
            (*row[:3], len(row[3]), sum(counts[x] == best[x[0]] for x in row[3]), sum(counts[x] for x in row[3]), row[4]) for row in rows]


# Made up for the test: blanks of all kinds, marks that one side can't spell, and letters that take several tokens.
ODD = [None, "", " ", "  two  blanks \n and\tmore ", "<|endoftext|> and <s> stay text", "a▁b c", "naïve café, Åse's ﬁne 漢字かな交じり文 text", "x y   z\x1c w\x00v",
       "don't it'll we've 12345 67 !!! ???", "é ä 🙂🙃 👩‍👩‍👧", " ﻿mark", "tail \n", "the cat sat on the mat " * 50]


def test_numbers_equal_those_of_all_pairs(spark, sf0001, library):
    texts = ODD + [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect() if r["text"] and len(r["text"]) < 2000]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id long, text string")
    vocabularies = jobs.vocabulary(jobs.BYTE_VOCABULARY), jobs.vocabulary(jobs.PIECE_MODEL)
    wanted = {i: row for i, row in enumerate(expected(texts, library))}
    for limit in (10**6, 100):  # all weights at once, or most of them joined
        found = {r["doc_id"]: tuple(r)[1:] for r in alignment.align(docs, *vocabularies, broadcast_pairs=limit).collect()}
        assert found == wanted


def test_no_documents(no_docs):
    assert alignment.align(no_docs, jobs.vocabulary(jobs.BYTE_VOCABULARY), jobs.vocabulary(jobs.PIECE_MODEL)).count() == 0


def test_a_full_memory_changes_nothing(monkeypatch):
    coder = alignment.load(jobs.vocabulary(jobs.BYTE_VOCABULARY), jobs.vocabulary(jobs.PIECE_MODEL))
    texts = [None, "one two  three four " * 20, "", "a▁b and more", "four three", ""]
    weights = alignment._Weights(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(60_000, np.int64))
    read = lambda: [*alignment._weigh_texts(len(texts), alignment._encode(texts, coder)[0], weights)]
    whole = read()
    monkeypatch.setattr(alignment, "_PIECE", 30)
    monkeypatch.setattr(coder, "remembered", 5)
    assert read() == whole and whole[1][0][0] > 80 and whole[3][1] == ""
