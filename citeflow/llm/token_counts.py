"""Counting tokens without encoding: most pre-split words are one token as a whole.

A byte-level vocabulary splits a text into words before it merges anything, and
a word's tokens don't depend on its surroundings. So it is proven once, on the
driver, which strings of the vocabulary encode alone as a single token: not all
do, as merges may take another way. A word among these counts as one token
without being merged. Only the others go to the tokenizer, and their counts are
remembered.
"""

from __future__ import annotations

import json

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citeflow.llm.bpe import SPLIT

#: Merged words that a Python process remembers, and the longest of them in characters.
REMEMBERED, REMEMBERED_CHARS = 200_000, 64
#: Characters that are split at a time.
STRETCH = 1 << 20


def _tokenizer(spec: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(spec: str) -> list[str]:
    """The strings of a vocabulary that encode alone as one token."""
    parts = json.loads(spec)
    if (parts["pre_tokenizer"] or {}).get("type") != "ByteLevel" or parts["pre_tokenizer"]["add_prefix_space"] or parts["normalizer"]:
        raise ValueError("only byte-level vocabularies that take texts as they are can be counted")
    tokenizer = _tokenizer(spec)
    ids = range(tokenizer.get_vocab_size())
    strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    found = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for i, s, e in zip(ids, strings, found, strict=True) if e.ids == [i]]


class TokenCounter(dict):
    """The number of tokens of every pre-split word: whole tokens from the start, others once they are met."""

    def __init__(self, spec: str, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self._whole = len(self)
        self._tokenizer = _tokenizer(spec)
        self._split = regex.compile(SPLIT)
        added = [t["content"] for t in json.loads(spec)["added_tokens"]]
        self._added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None

    def __missing__(self, word: str) -> int:
        n = len(self._tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= REMEMBERED_CHARS:
            while len(self) >= self._whole + REMEMBERED:
                self.popitem()
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        """The tokens of a whole text, an added token's string being one; 0 for a null text."""
        if not text:
            return 0
        if self._added is None or not self._added.search(text):
            return self._count(text)
        parts = self._added.split(text)
        return len(parts) - 1 + sum(map(self._count, parts))

    def _count(self, text: str) -> int:
        if len(text) <= STRETCH:
            return sum(map(self.__getitem__, self._split.findall(text)))
        return sum(self[found.group()] for found in self._split.finditer(text))  # no list of all words of a very long text


_COUNTERS: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, spec: str, limit: int = 512, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, n_tokens, over_limit``: the size of every text in bytes and tokens, and whether it has over ``limit`` tokens.

    ``spec`` is the text of a vocabulary file. A null text counts as empty.
    Repeated rows are each counted; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast((spec, whole_tokens(spec)))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        spec, whole = shared.value
        if spec not in _COUNTERS:
            _COUNTERS[spec] = TokenCounter(spec, whole)
        return pa.array([_COUNTERS[spec].count(t.as_py()) for t in texts], pa.int64())

    counted = docs.select(F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"), count(F.col(text)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
