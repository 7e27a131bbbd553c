"""Count the tokens of a byte-level BPE vocabulary with finite-state transducers.

Two deterministic transducers do the work. The first splits text into pre-tokens: it has a
dozen states over classes of characters, and its transitions say where a pre-token
begins. A text is cut into short chunks; each chunk becomes a map from every state to the
state after it, and a parallel prefix scan composes these maps, which gives every chunk's
true first state. The second reads the bytes of a pre-token; each transition is
annotated with the change in the number of tokens, so a pre-token's count is the sum along
its path. Its states are compiled when a text first reaches them.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from tally.llm.bpe import byte_symbols
from tally.llm.textbatch import append_columns

# Classes of characters: letters that occur in contractions have their own.
SPACE, WHITE, APOSTROPHE, NUMBER, OTHER, LETTER, SHORT, R, V, L, E, END = range(12)
# States: what the last characters were. A contraction begins with an apostrophe that begins a pre-token.
(START, WORD, DIGITS, SIGNS, ONE_SPACE, ONE_WHITE, SPACES_SPACE, SPACES_WHITE,
 QUOTE, QUOTE_R, QUOTE_V, QUOTE_L, CONTRACTED) = range(13)
HERE, BEFORE = 1, 2
"""What a transition says: a pre-token begins at this character, or at the one before it."""
CHUNK = 64


def _transition(state: int, seen: int) -> tuple[int, int]:
    """Next state and message for reading a character of class ``seen``.

    White space before a word belongs to the white space, but for its last character: that
    one joins the word if it is a space, and stands alone otherwise.
    """
    letter = seen in (LETTER, SHORT, R, V, L, E)
    if seen == END:
        return START, 0
    if state == QUOTE and seen in (SHORT, R, V, L):
        return {SHORT: CONTRACTED, R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}[seen], 0
    if (state, seen) in ((QUOTE_R, E), (QUOTE_V, E), (QUOTE_L, L)):
        return CONTRACTED, 0
    if state in (QUOTE_R, QUOTE_V, QUOTE_L):  # no contraction: the letter began a word
        after, message = _transition(WORD, seen)
        return after, message | BEFORE
    if seen in (SPACE, WHITE):
        if state in (ONE_SPACE, ONE_WHITE, SPACES_SPACE, SPACES_WHITE):
            return (SPACES_SPACE if seen == SPACE else SPACES_WHITE), 0
        return (ONE_SPACE if seen == SPACE else ONE_WHITE), HERE
    kind = WORD if letter else DIGITS if seen == NUMBER else SIGNS
    if state in (ONE_SPACE, SPACES_SPACE):
        return kind, BEFORE if state == SPACES_SPACE else 0
    if state == kind or state == QUOTE and kind == SIGNS:
        return SIGNS if kind == SIGNS else kind, 0
    after = QUOTE if seen == APOSTROPHE else kind
    return after, HERE | (BEFORE if state == SPACES_WHITE else 0)


@lru_cache(maxsize=1)
def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next states and messages by (class, state)."""
    table = np.array([[_transition(state, seen) for state in range(13)] for seen in range(12)], np.uint8)
    return np.ascontiguousarray(table[..., 0]), np.ascontiguousarray(table[..., 1])


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "!" for c in range(0x110000))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"[\t-\r\x20\x85\xA0  -     　]+", WHITE)):
        for match in regex.finditer(pattern, every):
            table[match.start():match.end()] = kind
    for chars, kind in ((" ", SPACE), ("'", APOSTROPHE), ("stmd", SHORT), ("r", R), ("v", V), ("l", L), ("e", E)):
        table[[ord(c) for c in chars]] = kind
    return table


def pretoken_starts(classes: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in a string of character classes that ends with ``END``."""
    after, message = _splitter()
    rows = -(-len(classes) // CHUNK)
    grid = np.full((rows, CHUNK), END, np.uint8)
    grid.ravel()[:len(classes)] = classes
    grid = np.ascontiguousarray(grid.T)
    flat, width = after.ravel(), np.uint16(after.shape[1])
    base = grid.astype(np.uint16) * width

    maps = np.broadcast_to(np.arange(width, dtype=np.uint8)[:, None], (width, rows))
    for step in base:
        maps = flat[step + maps]
    # Prefix scan: afterwards column i leads from the first state of the text to the one after chunk i.
    maps, every, reach = np.ascontiguousarray(maps), np.arange(rows), 1
    while reach < rows:
        maps[:, reach:] = maps[maps[:, :-reach], every[reach:]]
        reach *= 2
    state = np.concatenate([[START], maps[START, :-1]]).astype(np.uint8)
    said = np.empty_like(grid)
    for i, step in enumerate(base):
        place = step + state
        said[i], state = message.ravel()[place], flat[place]
    said = np.ascontiguousarray(said.T).ravel()[:len(classes)]
    starts = said & HERE > 0
    starts[:-1] |= said[1:] & BEFORE > 0
    return starts


class CountingTransducer:
    """Token counts of pre-tokens, a byte at a time.

    A state stands for what the rest of a pre-token can depend on: for every earlier place
    from which a token may still reach past the current one, the node of that unfinished
    token, the last token before that place, and how many tokens there were by then,
    relative to the current number.
    """

    #: States that are kept; with more, compilation begins anew.
    most = 100_000

    def __init__(self, spec: bytes) -> None:
        spec = json.loads(spec)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        byte = {c: b for b, c in enumerate(byte_symbols())}
        self._merges = {(vocab[a], vocab[b]): i for i, (a, b) in enumerate(merges)}
        self._parts = {vocab[a + b]: (i, vocab[a], vocab[b]) for i, (a, b) in enumerate(merges)}
        self._nodes: list[dict[int, int]] = [{}]
        self._token: list[int] = [-1]
        for text, token in vocab.items():
            if text in self.special:
                continue
            node = 0
            for c in text:
                after = self._nodes[node].get(byte[c])
                if after is None:
                    after = self._nodes[node][byte[c]] = len(self._nodes)
                    self._nodes.append({})
                    self._token.append(-1)
                node = after
            self._token[node] = token
        self._pairs: dict[tuple[int, int], bool] = {}
        self._clear()

    def _clear(self) -> None:
        self._names = {((0, -1, 0),): 0}
        self._states = [((0, -1, 0),)]
        self._after = np.full((1024, 256), -1, np.int32)
        self._change = np.zeros((1024, 256), np.int8)

    def _follows(self, left: int, right: int) -> bool:
        """Whether BPE can put ``right`` after ``left``: no merge across the border comes first."""
        known = self._pairs.get((left, right))
        if known is None:
            known = self._pairs[left, right] = self._check(left, right)
        return known

    def _check(self, left: int, right: int) -> bool:
        never = len(self._merges)
        left_until = right_until = never
        while True:
            rank = self._merges.get((left, right), never)
            if rank < left_until and rank <= right_until and rank < never:
                return False
            a, b = self._parts.get(left), self._parts.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[0] > b[0]:
                left_until, _, left = a
            else:
                right_until, right, _ = b

    def _compile(self, state: int, byte: int) -> None:
        """Fill in one transition."""
        alive, last = [], None
        for node, before, count in self._states[state]:
            node = self._nodes[node].get(byte)
            if node is None:
                continue
            token = self._token[node]
            if token >= 0 and last is None and (before < 0 or self._follows(before, token)):
                last = token, count + 1
            if self._nodes[node]:
                alive.append((node, before, count))
        token, change = last
        name = tuple((node, before, count - change) for node, before, count in alive) + ((0, token, 0),)
        number = self._names.get(name)
        if number is None:
            number = self._names[name] = len(self._states)
            self._states.append(name)
            if number >= len(self._after):
                self._after = np.concatenate([self._after, np.full_like(self._after, -1)])
                self._change = np.concatenate([self._change, np.zeros_like(self._change)])
        self._after[state, byte], self._change[state, byte] = number, change

    def count(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each pre-token ``data[begin:end]``; all of them are read in step."""
        if len(self._states) > self.most:
            self._clear()
        sizes = ends - begins
        order = np.argsort(-sizes, kind="stable")
        at, longest = begins[order], int(sizes.max(initial=0))
        going = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(longest), side="right")
        state, total = np.zeros(len(at), np.int32), np.zeros(len(at), np.int64)
        for step, n in enumerate(going.tolist()):
            place = (state[:n].astype(np.int64) << 8) + data[at[:n] + step]
            after = self._after.ravel()[place]
            missing = np.flatnonzero(after < 0)
            if len(missing):
                for new in np.unique(place[missing]).tolist():
                    self._compile(new >> 8, new & 255)
                after = self._after.ravel()[place]
            state[:n] = after
            total[:n] += self._change.ravel()[place]
        out = np.empty_like(total)
        out[order] = total
        return out


@lru_cache(maxsize=1)
def load(spec: bytes) -> CountingTransducer:
    """The transducer for a vocabulary file's contents; one per Python worker."""
    return CountingTransducer(spec)


def count_texts(texts: list[str | None], transducer: CountingTransducer, piece: int = 1_000_000) -> np.ndarray:
    """Tokens of each whole text, null texts as empty; special strings are one token each."""
    totals = np.zeros(len(texts), np.int64)
    rows, parts, held = [], [], 0

    def flush() -> None:
        text = "".join([part + "\0" for part in parts])
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        lasts = np.cumsum([len(part) + 1 for part in parts]) - 1
        classes = _classes()[codes]
        classes[lasts] = END
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        starts = pretoken_starts(classes)
        starts[lasts] = True
        chars = np.flatnonzero(starts)
        bytes_at = chars if len(data) == len(codes) else np.flatnonzero(data & 0xC0 != 0x80)[chars]
        real = ~np.isin(chars, lasts, assume_unique=True)
        counts = np.zeros(len(chars), np.int64)
        counts[real] = transducer.count(data, bytes_at[real], np.append(bytes_at[1:], len(data))[real])
        sums = np.concatenate([[0], np.cumsum(counts)])
        np.add.at(totals, rows, np.diff(sums[np.searchsorted(chars, lasts)], prepend=0))

    for row, text in enumerate(texts):
        pieces = [text or ""]
        for special in transducer.special:
            if special in (text or ""):
                pieces = [x for part in pieces for x in part.split(special)]
                totals[row] += text.count(special)
        for part in pieces:
            rows.append(row)
            parts.append(part)
            held += len(part)
            if held > piece:
                flush()
                rows, parts, held = [], [], 0
    if parts:
        flush()
    return totals


def count_tokens(docs: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` of each whole text; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(batch: pa.RecordBatch) -> list:
        column = batch.column(text)
        return [pa.array(np.concatenate([np.zeros(0, np.int64)] + [count_texts(column.slice(i, 1000).to_pylist(), load(shared.value)) for i in range(0, len(column), 1000)]))]

    return append_columns(docs, [StructField("n_tokens", LongType())], compute)
