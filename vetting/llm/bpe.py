"""Byte-pair encoding of whole columns of text with the vocabulary of an existing tokenizer.

Encoding speculates and verifies.  Each new word is cut greedily into the
longest vocabulary strings.  A cut is the true encoding exactly when every two
neighbouring tokens would also stay apart on their own, which is tested for all
pairs at once with NumPy.  Only the words that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.llm.tables import id_number, id_text

#: Words remembered by one task process; beyond this the memory starts afresh.
REMEMBERED = 400_000

#: Words of more letters are merged with a heap.
LONG_WORD = 300

#: Words of at most so many bytes are counted side by side, so many words at a time.
SHORT_WORD, SIDE_BY_SIDE = 40, 1024


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


LETTERS = dict(enumerate(byte_letters()))


def spelled(text: str) -> str:
    """A text as byte letters."""
    return text.encode("utf-8", "replace").decode("latin-1").translate(LETTERS)


class Vocabulary:
    """The vocabulary, merge ranks and added tokens of a ``tokenizer.json`` file's BPE model."""

    def __init__(self, definition: str):
        self.definition = definition
        parsed = json.loads(definition)
        model = parsed["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in reversed(list(enumerate(merges)))}
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.longest = max(map(len, self.ids))

    def __reduce__(self):
        return Vocabulary, (self.definition,)

    @cached_property
    def names(self) -> dict[int, str]:
        return {i: s for s, i in self.ids.items()} | {i: s for s, i in self.added.items()}

    @cached_property
    def added_pattern(self):
        longest_first = sorted(self.added, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None

    def parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """The text cut at added tokens: (part, whether it is one)."""
        if self.added_pattern is None or not any(name in text for name in self.added):
            yield text, False
            return
        for i, part in enumerate(self.added_pattern.split(text)):
            if part:
                yield part, i % 2 == 1

    def symbols(self, word: str) -> list[str]:
        """The smallest tokens of a word given in byte letters; the last one carries the end-of-word suffix."""
        return [*word[:-1], word[-1] + self.suffix]

    def merged(self, word: str) -> list[str]:
        """The exact encoding of a word given in byte letters: lowest rank first, leftmost among equals."""
        pieces, never = self.symbols(word), len(self.ranks)
        if len(pieces) > LONG_WORD:
            return self._merged_long(pieces)
        rank = self.ranks.get
        ranked = [rank(pair, never) for pair in zip(pieces, pieces[1:])]
        while ranked and (lowest := min(ranked)) < never:
            i = ranked.index(lowest)
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
            del ranked[i]
            if i:
                ranked[i - 1] = rank((pieces[i - 1], pieces[i]), never)
            if i < len(ranked):
                ranked[i] = rank((pieces[i], pieces[i + 1]), never)
        return pieces

    def _merged_long(self, pieces: list[str | None]) -> list[str]:
        """The same merges taken from a heap, for words of any length."""
        n, ranks = len(pieces), self.ranks
        before, after = [*range(-1, n - 1)], [*range(1, n + 1)]
        heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(pieces, pieces[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if pieces[i] != left or j >= n or pieces[j] != right:
                continue  # one side has been merged since
            pieces[i], pieces[j] = left + right, None
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (pair := (pieces[k], pieces[after[k]])) in ranks:
                    heapq.heappush(heap, (ranks[pair], k, *pair))
        return [p for p in pieces if p is not None]

    def longest_match(self, word: str) -> list[int] | None:
        """Greedy proposal for a word given in byte letters, or None where some letter has no token."""
        out, at, end = [], 0, len(word)
        ids, suffix = self.ids, self.suffix
        while at < end:
            stop = min(end, at + self.longest)
            while stop > at:
                piece = word[at:stop] + suffix if stop == end else word[at:stop]
                if piece in ids:
                    out.append(ids[piece])
                    break
                stop -= 1
            else:
                return None
            at = stop
        return out

    @cached_property
    def _merge_tables(self):
        """By token id: rank of the merge that makes it and its left and right part; and all merges in order of their pair.

        The last id below ``size`` belongs to no token.
        """
        size = max(self.ids.values()) + 2
        rank, left, right = np.full(size, -1, np.int64), np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        pairs = np.empty(len(self.ranks), np.int64)
        places = np.empty(len(self.ranks), np.int64)
        for k, ((a, b), place) in enumerate(self.ranks.items()):
            a, b, whole = self.ids[a], self.ids[b], self.ids[a + b]
            pairs[k], places[k] = a * size + b, place
            if rank[whole] < 0 or place < rank[whole]:
                rank[whole], left[whole], right[whole] = place, a, b
        order = np.argsort(pairs)
        return size, rank, left, right, pairs[order], places[order]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens ``a[i]`` and ``b[i]``, side by side, are the encoding of their joined string.

        While ``a`` is built, its right edge is a chain of ever larger tokens,
        each in place until the merge that absorbs it; likewise the left edge
        of ``b``.  The pair comes apart if some merge across the boundary comes
        before both of its sides are absorbed (the left one goes first if ranks tie).
        """
        size, rank, left, right, pairs, places = self._merge_tables
        never = np.iinfo(np.int64).max
        good = np.ones(len(a), bool)
        x, x_until = a.copy(), np.full(len(a), never)
        while (x >= 0).any():
            y, y_until = b.copy(), np.full(len(a), never)
            while (live := (x >= 0) & (y >= 0) & good).any():
                wanted = x * size + y
                at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
                across = live & (pairs[at] == wanted)
                good &= ~(across & (places[at] < x_until) & (places[at] <= y_until))
                y_until, y = np.where(y >= 0, rank[y], never), np.where(y >= 0, left[y], -1)
            x_until, x = np.where(x >= 0, rank[x], never), np.where(x >= 0, right[x], -1)
        return good

    @cached_property
    def _starting_ids(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids by byte, for all but a word's last byte and for the last one; and by merge rank the token it makes."""
        none = self._merge_tables[0] - 1
        inner, last = (np.array([self.ids.get(LETTERS[b] + end, none) for b in range(256)]) for end in ("", self.suffix))
        made = np.full(max(self.ranks.values(), default=0) + 1, none)
        for (a, b), place in self.ranks.items():
            made[place] = self.ids[a + b]
        return inner, last, made

    def _pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of tokens ``a[i]`` and ``b[i]``, or the largest number where there is none."""
        size, *_, pairs, places = self._merge_tables
        never = np.iinfo(np.int64).max
        if not len(pairs):
            return np.full(a.shape, never)
        wanted = a * size + b
        at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        return np.where(pairs[at] == wanted, places[at], never)

    def count_merged(self, words: list[str]) -> list[int]:
        """The number of tokens of each word, given as plain text that is not empty: the length of what ``merged`` returns."""
        data = [w.encode("utf-8", "replace") for w in words]
        out = np.array([len(d) for d in data], np.int64)
        short = np.flatnonzero(out <= SHORT_WORD)
        short = short[np.argsort(out[short], kind="stable")]
        for i in np.flatnonzero(out > SHORT_WORD).tolist():
            out[i] = len(self.merged(spelled(words[i])))
        for at in range(0, len(short), SIDE_BY_SIDE):
            rows = short[at : at + SIDE_BY_SIDE]
            out[rows] -= self._merges([data[i] for i in rows.tolist()], out[rows])
        return out.tolist()

    def _merges(self, data: list[bytes], lengths: np.ndarray) -> np.ndarray:
        """How many merges each word goes through; every round makes the next merge of all words that have one."""
        inner, last, made = self._starting_ids
        # One word per row, with at least one place without a token on each side.
        place = np.arange(lengths.max() + 2)
        ids = np.full((len(data), len(place)), self._merge_tables[0] - 1)
        ids[(place > 0) & (place <= lengths[:, None])] = inner[np.frombuffer(b"".join(data), np.uint8)]
        ids[np.arange(len(data)), lengths] = last[[d[-1] for d in data]]
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        merges, rows = np.zeros(len(data), np.int64), np.arange(len(data))
        while True:
            going = ranks.min(axis=1, initial=np.iinfo(np.int64).max) < np.iinfo(np.int64).max
            rows, ids, ranks = rows[going], ids[going], ranks[going]
            if not len(rows):
                return merges
            merges[rows] += 1
            each, i = np.arange(len(rows)), ranks.argmin(axis=1)
            ids[each, i] = made[ranks[each, i]]
            # The right part of the merge leaves its row, so all rows become shorter by one place.
            stays = np.ones(ids.shape, bool)
            stays[each, i + 1] = False
            ids = ids[stays].reshape(len(rows), -1)
            stays = np.ones(ranks.shape, bool)
            stays[each, i] = False
            ranks = ranks[stays].reshape(len(rows), -1)
            ranks[each, i - 1] = self._pair_ranks(ids[each, i - 1], ids[each, i])
            ranks[each, i] = self._pair_ranks(ids[each, i], ids[each, i + 1])

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word, given as plain text without white space rules or normalisation."""
        letters = [spelled(w) for w in words]
        proposals = [self.longest_match(w) for w in letters]
        lengths = np.array([len(p) if p else 0 for p in proposals], np.int64)
        flat = np.array([i for p in proposals for i in p or ()], np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        size = self._merge_tables[0]
        pairs, back = np.unique(flat[inner] * size + flat[inner + 1], return_inverse=True)
        failed = set(owner[inner[~self.compatible(pairs // size, pairs % size)[back]]].tolist())
        for i, word in enumerate(letters):
            if i in failed or proposals[i] is None:
                proposals[i] = [self.ids[s] for s in self.merged(word) if s in self.ids]
        return proposals


WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def normalised(text: str) -> str:
    """Composed (NFC) and lower case, letter by letter: a sigma is the same at the end of a word."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordEncoder:
    """Encoder for vocabularies over lower-case words with an end-of-word suffix."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text, without added start or end tokens."""
        v = self.vocabulary
        cut = [[part if added else WORD.findall(normalised(part)) for part, added in v.parts(text)] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list({w for parts in cut for part in parts if not isinstance(part, str) for w in part} - self.known.keys())
        for word, ids in zip(new, v.encode_words(new)):
            self.known[word] = np.array(ids, "<u4").tobytes()
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(
            np.array([v.added[part]], "<u4").tobytes() if isinstance(part, str) else b"".join(map(known, part))
            for part in parts), "<u4") for parts in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' names joined by blanks, as the vocabulary has no decoder of its own."""
        return " ".join(map(self.vocabulary.names.__getitem__, ids.tolist()))


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str, texts_per_step: int = 200) -> DataFrame:
    """Encode and decode each ``text`` of ``docs`` with the word-level BPE of the ``tokenizer`` file.

    Returns ``doc_id``, ``ids`` and ``decoded`` for every row; ``ids`` holds the
    token ids as little-endian unsigned 32-bit integers.  A NULL
    text counts as empty and has no ids.  Special tokens named inside a text
    become their ids; none are added.  The file is read once, by the caller's
    process, and sent to the tasks.  Extra columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(Vocabulary(definition.value))
        for batch in batches:
            for at in range(0, len(batch), texts_per_step):
                part = batch.iloc[at : at + texts_per_step]
                ids = encoder.encode([t or "" for t in part["text"]])
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [i.tobytes() for i in ids],
                                    "decoded": [encoder.decode(i) for i in ids]})

    encoded = docs.select(id_text("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(encode, "doc_id string, ids binary, decoded string")
    return encoded.select(id_number("doc_id"), "ids", "decoded")
