"""Byte-pair encoding by speculation: guess each word's tokens, then verify the guess.

Greedy longest matching proposes the tokens of every new word. A token sequence is the
true encoding exactly when each adjacent pair of tokens is stable, that is, when no
merge across the border of the two would have come first. One vectorised check tests
all adjacent pairs of a batch; only words with an unstable pair are merged step by step.

The vocabulary is a ``tokenizers`` JSON file of a BPE model with an end-of-word suffix,
NFC and lower-case normalization, a split pattern that never matches white space, and
byte-level symbols. Tokens of such a vocabulary decode to their strings joined by a space.
"""

from __future__ import annotations

import gc
import itertools
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
import tokenizers

_NEVER = np.iinfo(np.int64).max
_END = " "  # marks a word's end inside symbol strings; byte-level symbols have no space
_ENTRY = 200  # bytes of a remembered string without its characters, about
_NOT_BREAKS = "\x1c\x1d\x1e\x1f"  # str.split() takes these for white space, Unicode doesn't
_WHITE = re.compile("[\t-\r \x85\xa0  -     　]+")

_SPACE = re.compile("[ \n]")
_BEYOND_LATIN = re.compile("[^\x00-\u024f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    moved = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    #: Bytes for the tokens of white-space-free strings met before, about, and how many strings outlast a full memory.
    remembered, lasting = 100_000_000, 100_000
    #: Characters that are encoded together.
    piece = 2_000_000

    def __init__(self, spec: bytes) -> None:
        text = spec.decode()
        spec = json.loads(text)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        if model["type"] != "BPE" or not suffix:
            raise ValueError("the vocabulary must be a BPE model with an end-of-word suffix")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._pattern = regex.compile(pattern)
        # Which newer letters exist depends on the Unicode version, so the library reads rare ones itself.
        library = tokenizers.Tokenizer.from_str(text)
        self._normalizer, self._model = library.normalizer, library.model
        self._splitter = tokenizers.pre_tokenizers.Split(tokenizers.Regex(pattern), "removed", invert=True)
        self._symbols = byte_symbols()
        vocab = model["vocab"]
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        self.strings = [b""] * self.size
        for text, i in (vocab | self.special).items():
            self.strings[i] = text.encode()
        self.digits = [str(i).encode() for i in range(self.size)]

        pairs = []
        self._born = np.full(self.size, -1, np.int64)
        self._left = np.arange(self.size)
        self._right = np.arange(self.size)
        for rank, (a, b) in enumerate(model["merges"]):
            left, right, made = vocab[a], vocab[b], vocab[a + b]
            pairs.append(left * self.size + right)
            self._born[made], self._left[made], self._right[made] = rank, left, right
        keys = np.array(pairs, np.int64)
        self._pair_order = np.argsort(keys)
        self._pair_keys = keys[self._pair_order]

        mark = lambda text: text[:-len(suffix)] + _END if text.endswith(suffix) and text != suffix else text
        usable = self._reachable()
        self._ids = {mark(text): i for text, i in vocab.items() if usable[i]}
        self._grow_trie()
        self._known: dict[str, bytes] = {}
        self._held = 0

    def _reachable(self) -> np.ndarray:
        """Tokens that the encoder gives for their own string."""
        made = np.flatnonzero(self._born >= 0)
        usable = np.ones(self.size, bool)
        usable[made] = self._stable(self._left[made], self._right[made], self._born[made])
        for token in made[np.argsort(self._born[made])]:
            usable[token] &= usable[self._left[token]] and usable[self._right[token]]
        return usable

    def _stable(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge across the border of each pair comes before those inside its tokens.

        ``joined`` is the rank at which the two tokens themselves merge, if they do.
        """
        stable = np.ones(len(left), bool)
        rows = np.arange(len(left))
        left_until = np.full(len(left), _NEVER) if joined is None else joined.copy()
        right_until = left_until.copy()
        first = joined is not None
        while len(rows):
            if not first:
                rank = self._ranks(left, right)
                clash = (rank < left_until) & (rank <= right_until) & (rank < _NEVER)
                stable[rows[clash]] = False
            else:
                clash, first = np.zeros(len(rows), bool), False
            going = ~clash & ((self._born[left] >= 0) | (self._born[right] >= 0))
            rows, left, right, left_until, right_until = (x[going] for x in (rows, left, right, left_until, right_until))
            undo = self._born[left] > self._born[right]  # the later merge is undone first
            left_until = np.where(undo, self._born[left], left_until)
            right_until = np.where(undo, right_until, self._born[right])
            left, right = np.where(undo, self._right[left], left), np.where(undo, right, self._left[right])
        return stable

    def _grow_trie(self) -> None:
        """Nodes for all beginnings of tokens; a step is found by its node and symbol."""
        nodes, steps = {"": 0}, []
        for text in self._ids:
            for end in range(1, len(text) + 1):
                if text[:end] not in nodes:
                    nodes[text[:end]] = len(nodes)
                    steps.append((nodes[text[:end - 1]] << 10) + ord(text[end - 1]))
        keys = np.array(steps, np.int64)
        order = np.argsort(keys)
        self._steps, self._reached = keys[order], order + 1
        self._token_at = np.fromiter((self._ids.get(text, -1) for text in nodes), np.int64, len(nodes))

    def _guess(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words by greedy longest matching, in order, and the number for each word."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        ends = word_ends
        begin = at = np.concatenate([[0], ends[:-1]])
        node, best, token = np.zeros_like(at), at, at
        places, tokens = [], []
        while len(at):
            keys = (node << 10) + codes[np.minimum(at, ends - 1)]
            found = np.minimum(np.searchsorted(self._steps, keys), len(self._steps) - 1)
            goes = (self._steps[found] == keys) & (at < ends)
            node, at = np.where(goes, self._reached[found], 0), at + 1
            # the end mark never stands alone
            whole = goes & (self._token_at[node] >= 0) & (at != ends - 1)
            best, token = np.where(whole, at, best), np.where(whole, self._token_at[node], token)
            stuck = ~goes
            places.append(begin[stuck])
            tokens.append(token[stuck])
            begin, at = np.where(stuck, best, begin), np.where(stuck, best, at)
            left = begin < ends
            begin, at, ends, node, best, token = (x[left] for x in (begin, at, ends, node, best, token))
        places = np.concatenate(places)
        order = np.argsort(places)
        return np.concatenate(tokens)[order], np.diff(np.searchsorted(places[order], word_ends), prepend=0)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair of tokens merges, or a huge number."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == keys, self._pair_order[at], _NEVER)

    def _merge(self, words: list[str]) -> list[bytes]:
        """Tokens of words by applying merges in order of rank, leftmost first."""
        merged = self._model.tokenize
        return [array("I", [token.id for token in merged(word[:-1])]).tobytes() for word in words]

    def _marked(self, word: str) -> str:
        """A pre-token in byte-level symbols, with the mark of its end."""
        if word.isascii() and word.isprintable():
            return word + _END
        return "".join([self._symbols[b] for b in word.encode()]) + _END

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Token ids of distinct pre-tokens, as little-endian unsigned 32-bit integers."""
        if not words:
            return {}
        marked = [*map(self._marked, words)]
        tokens, sizes = self._guess(marked)
        ends = np.cumsum(sizes)
        inner = np.ones(len(tokens), bool)
        inner[ends - 1] = False  # a word's last token has no right neighbour
        at = np.flatnonzero(inner)
        pairs, which = np.unique(tokens[at] * self.size + tokens[at + 1], return_inverse=True)
        unstable = at[~self._stable(pairs // self.size, pairs % self.size)[which]]
        flat, cuts = tokens.astype("<u4").tobytes(), [0, *(4 * ends).tolist()]
        ids = {word: flat[begin:end] for word, begin, end in zip(words, cuts, cuts[1:])}
        again = np.unique(np.searchsorted(ends, unstable, side="right")).tolist()
        for i, merged in zip(again, self._merge([marked[i] for i in again])):
            ids[words[i]] = merged
        return ids

    def _pretokens(self, text: str) -> list[str]:
        """The pre-tokens of a string without white space."""
        if _BEYOND_LATIN.search(text):
            return [part for part, _ in self._splitter.pre_tokenize_str(text)]
        if text[:-1].isalpha() and text[-1] in ".,!?;:|":
            return [text[:-1], text[-1]]
        return self._pattern.findall(text)

    def _strings(self, text: str) -> list[str]:
        """The normalized text, cut at white space."""
        if _BEYOND_LATIN.search(text):
            text = self._normalizer.normalize_str(text)
        else:
            text = unicodedata.normalize("NFC", text).lower()
        if any(c in text for c in _NOT_BREAKS):
            return [x for x in _WHITE.split(text) if x]
        return text.split()

    def _learn(self, strings: set[str]) -> None:
        known = self._known
        new = strings.difference(known)
        if self._held > self.remembered:  # those met first are the most frequent ones
            known = self._known = dict(itertools.islice(known.items(), self.lasting))
            self._held = _ENTRY * len(known)
            new = strings.difference(known)
        before = len(known)
        whole = {x for x in new if x.isalpha() and not _BEYOND_LATIN.search(x)}  # letters alone are one pre-token
        mixed = list(new - whole)
        words = [*map(self._pretokens, mixed)]
        # A pre-token is also a string of its own, so its tokens may be known from other strings.
        known.update(self.encode_words(list(whole.union(itertools.chain.from_iterable(words)).difference(known))))
        for x, parts in zip(mixed, words):
            if len(parts) != 1 or parts[0] != x:
                known[x] = b"".join([known[w] for w in parts])
        self._held += _ENTRY * (len(known) - before) + 8 * sum(map(len, new))

    def _parts(self, text: str) -> Iterator[str | int]:
        """The text cut into pieces of bounded length, none of which splits a word, and special ids."""
        for part in self._specials.split(text) if self._specials else [text]:
            if part in self.special:
                yield self.special[part]
                continue
            begin = 0
            while len(part) - begin > self.piece:
                space = _SPACE.search(part, begin + self.piece)
                if space is None:
                    break
                yield part[begin:space.start()]
                begin = space.start()
            yield part[begin:]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        out: list[list[bytes]] = []
        waiting: list[tuple[int, list[str]]] = []
        held = 0

        def flush() -> None:
            self._learn(set().union(*[strings for _, strings in waiting]))
            for row, strings in waiting:
                out[row].append(b"".join(map(self._known.__getitem__, strings)))
            waiting.clear()

        for row, text in enumerate(texts):
            out.append([])
            for part in self._parts(text) if text else ():
                if isinstance(part, int):
                    flush()
                    out[row].append(np.array([part], "<u4").tobytes())
                    continue
                waiting.append((row, self._strings(part)))
                held += len(part)
                if held > self.piece:
                    flush()
                    held = 0
        flush()
        return [b"".join(x) for x in out]

    def decode(self, ids: list[int]) -> bytes:
        """The text of token ids, special tokens included, in UTF-8."""
        return b" ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=2)
def load(spec: bytes) -> WordBpe:
    """The encoder for a vocabulary file's contents; one per Python worker.

    Its tables last as long as the worker, so the garbage collector needn't visit them.
    Encoding makes many short lists but no cycles, so the collector may also run less often.
    """
    codec = WordBpe(spec)
    gc.freeze()
    gc.set_threshold(100_000, 20, 20)
    return codec
