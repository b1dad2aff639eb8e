"""Byte-pair encoding and decoding with word ends, by a rank array for each word.

For a word the encoder holds its parts and, between them, the ranks of the
merges across each boundary. It looks for the smallest rank, deletes that
boundary, refreshes the two ranks next to it, and repeats until no merge is
left. Words with equally many parts lie in one table, so each step serves all of
them at once. Unbroken runs of over ``LONG`` bytes use a queue, with the same
result.

Texts are split at white space, and each distinct word is encoded once as long
as its Python worker remembers it.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: White space of the tokenizer: the characters with the Unicode property White_Space.
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: What str.split() takes for white space besides.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Bytes of a word beyond which merges are kept in a queue.
LONG = 100
#: Words that a worker remembers, and their characters; text without spaces makes long words.
KNOWN_WORDS, KNOWN_LETTERS = 300_000, 8_000_000
_NONE = np.int32(2**31 - 1)


def split_words(text: str) -> list[str]:
    """The runs of characters between white space."""
    if _SEPARATORS.search(text):
        return [w for w in SPACE.split(text) if w]
    return text.split()


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 for itself, the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Encoder:
    """A tokenizer file with a BPE model, word ends and lower-casing (``word_bpe_49k.json``)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self.inner, self.last = (np.array([ids[c + end] for c in byte_characters()], np.int64) for end in ("", suffix))
        self.merged = np.array([ids[a + b] for a, b in model["merges"]], np.int64)
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in model["merges"]], np.int64)
        self.order = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.order]
        # ranks of two bytes, the second inside a word or at its end
        self.inner_ranks, self.last_ranks = (self._ranks(self.inner[:, None], right) for right in (self.inner, self.last))
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern + "|\n")
        self.path, self.library = path, None

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        words = split_words(text)
        known, ids, bounds = self.encode_words(list(set(words)))
        place = {word: k for k, word in enumerate(known)}
        return [i for word in words for i in ids[bounds[place[word]] : bounds[place[word] + 1]].tolist()]

    def encode_words(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Encode distinct runs of characters without white space.

        Returns them in an order of its own, their ids one after the other, and
        where the ids of each begin, with the end of all at last.
        """
        text = "\n".join(words)
        # characters younger than Python's tables: the library says what they are
        young = [c for c in set(text) if c >= "\u0500" and unicodedata.category(c) == "Cn"]
        rare = re.compile("|".join(map(re.escape, [*self.special, *young])))
        apart = [w for w in words if rare.search(w)] if (self.special or young) and rare.search(text) else []
        if apart:
            words = list(set(words).difference(apart))
            text = "\n".join(words)
        # a sigma has one lower case here, wherever it stands
        plain = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        ids, bounds = self._encode_pieces(self.pieces.findall(plain), len(words))
        for word in apart:
            own = self._encode_apart(word)
            ids, bounds = np.append(ids, own), np.append(bounds, bounds[-1] + len(own))
        return words + apart, ids, bounds

    def _encode_apart(self, word: str) -> list[int]:
        """The ids of a word with special tokens or with characters that only the library knows."""
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_file(self.path)
        ids: list[int] = []
        for part in re.split("(" + "|".join(map(re.escape, self.special)) + ")", word) if self.special else [word]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                byte = {c: b for b, c in enumerate(byte_characters())}
                found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                ids += self._encode_pieces([bytes(byte[c] for c in p).decode() for p, _ in found], 1)[0].tolist()
        return ids

    def _encode_pieces(self, pieces: list[str], n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces of n_words words, between which stands a line feed, and the bounds of the words."""
        data = np.frombuffer(" ".join([*pieces, ""]).encode(), np.uint8)
        end = np.flatnonzero(data == 32)
        start = np.append(0, end[:-1] + 1)[: len(end)]
        feed = data[start] == 10
        word, start, end = np.cumsum(feed)[~feed], start[~feed], end[~feed]
        counts = np.zeros(len(start), np.int64)
        done = self._merge(data, start, end - start)
        for which, parts in done:
            counts[which] = parts.shape[1]
        first = np.cumsum(counts) - counts
        ids = np.empty(counts.sum(), np.int64)
        for which, parts in done:
            ids[first[which][:, None] + np.arange(parts.shape[1])] = parts
        return ids, np.append(0, np.cumsum(np.bincount(word, counts, n_words).astype(np.int64)))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merge of two parts, or ``_NONE``."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.order[at], _NONE)

    def _merge(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge the bytes of each piece. Returns groups with equally many parts: the pieces' indexes and their ids."""
        done = []
        for k in np.flatnonzero(length > LONG):
            own = data[start[k] : start[k] + length[k]]
            done.append((np.array([k]), self._merge_long([*self.inner[own[:-1]].tolist(), int(self.last[own[-1]])])))
        by_length = np.argsort(length, kind="stable")
        limits = np.searchsorted(length[by_length], np.arange(LONG + 2))
        # from the longest to the shortest: what a merge shortens joins the pieces of its new length
        which, parts, ranks = np.empty(0, np.int64), np.empty((0, LONG), np.int64), np.empty((0, LONG - 1), np.int32)
        for n in range(LONG, 0, -1):
            new = by_length[limits[n] : limits[n + 1]]
            if len(new):
                own = data[start[new][:, None] + np.arange(n)]
                fresh = self.inner[own]
                fresh[:, -1] = self.last[own[:, -1]]
                which, parts = np.concatenate((which, new)), np.concatenate((parts, fresh))
                across = self.inner_ranks[own[:, :-1], own[:, 1:]]
                if n > 1:
                    across[:, -1] = self.last_ranks[own[:, -2], own[:, -1]]
                ranks = np.concatenate((ranks, across))
            if n == 1:
                done.append((which, parts))
                break
            at = ranks.argmin(1)
            least = ranks[np.arange(len(at)), at]
            more = least != _NONE
            if not more.all():
                done.append((which[~more], parts[~more]))
                which, parts, ranks, at, least = which[more], parts[more], ranks[more], at[more], least[more]
            row = np.arange(len(at))
            parts[row, at] = self.merged[least]
            parts = parts[np.arange(n) != at[:, None] + 1].reshape(len(at), n - 1)
            ranks = ranks[np.arange(n - 1) != at[:, None]].reshape(len(at), n - 2)
            for left in (at - 1, at):
                near = np.flatnonzero((left >= 0) & (left < n - 2))
                k = left[near]
                ranks[near, k] = self._ranks(parts[near, k], parts[near, k + 1])
        return done

    def _merge_long(self, symbols: list[int]) -> np.ndarray:
        parts: list[int | None] = list(symbols)
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        ranks = self._ranks(np.array(symbols[:-1]), np.array(symbols[1:])).tolist()
        queue = [(r, k, a, b) for k, (r, a, b) in enumerate(zip(ranks, symbols, symbols[1:])) if r != _NONE]
        heapq.heapify(queue)
        while queue:
            rank, k, left, right = heapq.heappop(queue)
            j = after[k]
            if j < 0 or parts[k] != left or parts[j] != right:
                continue  # one of the two has been merged meanwhile
            parts[k], parts[j] = int(self.merged[rank]), None
            after[k] = after[j]
            if after[j] >= 0:
                before[after[j]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b >= 0 and (r := int(self._ranks(np.int64(parts[a]), np.int64(parts[b])))) != _NONE:
                    heapq.heappush(queue, (r, a, parts[a], parts[b]))
        return np.array([[p for p in parts if p is not None]])

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, joined by spaces; a word's last token ends in the suffix."""
        return " ".join([self.tokens[i] for i in ids])


_LOADED: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a file, loaded once in each Python process."""
    if path not in _LOADED:
        _LOADED[path] = Encoder(path)
    return _LOADED[path]


class KnownWords(dict):
    """What ``values(encoder, ids, bounds)`` makes of each word's ids; forgets all words once they are too many."""

    def __init__(self, path: str, values: Callable[[Encoder, np.ndarray, np.ndarray], list]):
        super().__init__()
        self.encoder, self.values_of, self.letters = encoder(path), values, 0

    def split(self, texts: list[str | None]) -> list[list[str]]:
        """The words of each text, all of which are known then; null counts as empty."""
        split = [split_words(text) if text else [] for text in texts]
        if len(self) > KNOWN_WORDS or self.letters > KNOWN_LETTERS:
            self.clear()
            self.letters = 0
        missing = list(set(filterfalse(self.__contains__, chain.from_iterable(split))))
        if missing:
            self.letters += sum(map(len, missing))
            words, ids, bounds = self.encoder.encode_words(missing)
            self.update(zip(words, self.values_of(self.encoder, ids, bounds)))
        return split


def _as_texts(own: Encoder, ids: np.ndarray, bounds: np.ndarray) -> list[tuple[int, str, str]]:
    """Of each word the number of ids, the decimal ids and the decoded text."""
    listed, ends = ids.tolist(), bounds.tolist()
    numbers, tokens = list(map(str, listed)), [own.tokens[i] for i in listed]
    return [(b - a, " ".join(numbers[a:b]), " ".join(tokens[a:b])) for a, b in zip(ends, ends[1:])]


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns a row for each input row: the id column, ``n_tokens``, ``ids`` (the
    decimal ids, joined by one space) and ``decoded``. Null counts as the empty
    text, which has no tokens. ``tokenizer`` is the path of the tokenizer file
    on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords(tokenizer, _as_texts)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                counts, ids, decoded = [], [], []
                for words in known.split(part.column(1).to_pylist()):
                    n, numbers, tokens = zip(*map(known.__getitem__, words)) if words else ((), (), ())
                    counts.append(sum(n))
                    ids.append(" ".join(numbers))
                    decoded.append(" ".join(tokens))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                    names=[id_col, "n_tokens", "ids", "decoded"],
                )

    rows = docs.select(id_col, text_col)
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, ids string, decoded string")


def decode_documents(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Turn texts of decimal ids, as ``encode_documents`` makes them, into ``decoded`` texts; null gives the empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            decoded = [own.decode(list(map(int, (ids or "").split()))) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(decoded, pa.string())], names=[id_col, "decoded"])

    rows = encoded.select(id_col, ids_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, decoded string")
