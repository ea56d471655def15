"""Token counts of documents under a byte-level BPE vocabulary, without encoding most words.

Most words of a text are vocabulary strings that encode to themselves.  Which
strings do is worked out once, before the job starts, by encoding the whole
vocabulary; tasks then count such words by looking them up and merge only the
rest, those of many documents side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.llm.bpe import LETTERS, Vocabulary, read_definition
from vetting.llm.tables import id_number, id_text

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def whole_tokens(vocabulary: Vocabulary) -> list[str]:
    """The vocabulary strings, as plain text, that encode alone as one token."""
    letters = {letter: byte for byte, letter in LETTERS.items()}
    out = []
    for name in vocabulary.ids:
        if vocabulary.merged(name) == [name]:
            try:
                out.append(bytes(letters[c] for c in name).decode("utf-8"))
            except UnicodeDecodeError:
                pass  # a part of a character is never a word
    return out


#: Documents are counted together until they have so many letters, which bounds the words held at once.
LETTERS_PER_STEP = 200_000

#: Words remembered by one task process; beyond this the memory starts afresh.
REMEMBERED = 300_000


def _steps(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in order, in lists that end once they hold LETTERS_PER_STEP."""
    step, letters = [], 0
    for text in texts:
        step.append(text)
        letters += len(text)
        if letters >= LETTERS_PER_STEP:
            yield step
            step, letters = [], 0
    if step:
        yield step


class _Counter:
    """Counts tokens of texts and remembers the number of tokens of each word."""

    def __init__(self, vocabulary: Vocabulary, singles: list[str]):
        self.vocabulary, self.singles = vocabulary, singles
        self.known = dict.fromkeys(singles, 1)

    def count(self, texts: list[str]) -> list[int]:
        parts = [list(self.vocabulary.parts(text)) for text in texts]
        words = [list(chain.from_iterable(WORD.findall(part) for part, added in cut if not added)) for cut in parts]
        if len(self.known) > REMEMBERED:
            self.known = dict.fromkeys(self.singles, 1)
        new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, self.vocabulary.count_merged(new)))
        return [sum(map(self.known.__getitem__, own)) + sum(added for _, added in cut) for own, cut in zip(words, parts)]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for every row.

    Counts are those of the ``tokenizer`` file's own library without added start
    or end tokens; a special token named inside a text counts as one.  A NULL
    text counts as empty.  Extra columns are ignored.
    """
    definition = read_definition(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(Vocabulary(definition))))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text, singles = shared.value
        counter = _Counter(Vocabulary(text), singles)
        for batch in batches:
            tokens = np.array([n for step in _steps(batch["text"]) for n in counter.count(step)], np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": tokens})

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = docs.select(id_text("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInPandas(
        count, "doc_id string, n_bytes long, n_tokens long")
    return counted.select(id_number("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
