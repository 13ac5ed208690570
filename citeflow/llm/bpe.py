"""Byte-level BPE as an automaton over tokens.

The automaton reads tokens, and a token sequence is the correct encoding of
its text exactly if it has a path. It starts as one state that every byte
leads back to. Each merge ``(a, b)``, in order, adds one gadget: ``a`` now
leads to a copy of its state in which ``b`` is blocked, and the new token
``ab`` takes over where ``a`` could be read, leading to where ``b`` led.

A state thus differs from an earlier one by a single blocked token, so the
automaton is stored as its gadgets: ``merge[(a, b)]`` is the time at which
``b`` was blocked behind ``a``, and ``born[t]`` the time at which token ``t``
and its arcs appeared. The state behind a token consists of the gadgets of the
token itself, then those of its right part up to the token's birth, and so on;
an arc for a token exists if its left part's arc did when it was born.

Encoding walks over a pre-split word: every prefix has exactly one correct
last token, the one with an arc from the state that the text before it ends
in. Decoding emits the bytes that label the arcs.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from citeflow.llm.common import small_batches

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 40
#: Encodings that a Python process remembers of each kind, and the longest of their texts in characters.
REMEMBERED, REMEMBERED_CHARS = 150_000, 64


def _bytes_of_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenAutomaton:
    """Encodes and decodes with the vocabulary, merges and added tokens of a byte-level BPE file."""

    def __init__(self, spec: dict):
        model, symbol = spec["model"], _bytes_of_symbols()
        ids = model["vocab"]
        self.labels = {i: bytes(symbol[c] for c in t) for t, i in ids.items() if all(c in symbol for c in t)}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.labels |= {i: t.encode() for t, i in self.added.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        self.merge: dict[tuple[int, int], int] = {}
        for time, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            token = ids[left + right]
            if token in self.parts:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.merge[ids[left], ids[right]] = time
            self.parts[token], self.born[token] = (ids[left], ids[right]), time
        single = {i for i, label in self.labels.items() if len(label) == 1 and i not in self.parts}
        self.tokens = {self.labels[i]: i for i in [*single, *self.parts]}
        self.longest = max(map(len, self.tokens))
        self.split = regex.compile(SPLIT)
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self._left = {t: self._spine(t, 0) for t in self.tokens.values()}
        self._right = {t: self._spine(t, 1) for t in self.tokens.values()}
        self._words: dict[str, bytes] = {}
        self._stretches: dict[str, bytes] = {}
        self._arcs: dict[tuple[int, int], bool] = {}
        self._labels = [self.labels.get(i, b"") for i in range(max(self.labels) + 1)]

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """The token and its outer parts on one side, each with the birth of the part around it."""
        spine, until = [(token, NEVER)], NEVER
        while token in self.parts:
            until, token = self.born[token], self.parts[token][side]
            spine.append((token, until))
        return spine

    def has_arc(self, before: int, token: int) -> bool:
        """Whether ``token`` can be read in the state behind the token ``before``."""
        for u, closed in self._right[before]:
            for v, taken in self._left[token]:
                time = self.merge.get((u, v), NEVER)
                if time < closed and time <= taken and time != NEVER:
                    return False
        return True

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of one pre-split word.

        Takes the longest token with an arc from the current state, and steps
        back from positions that no path leads on from.
        """
        tokens, longest, arcs, n = self.tokens, self.longest, self._arcs, len(word)
        path, starts, dead = [-1], [], set()
        start, end = 0, min(n, longest)
        while start < n:
            before = path[-1]
            while end > start:
                token = tokens.get(word[start:end])
                if token is not None and end not in dead:
                    fits = arcs.get((before, token))
                    if fits is None:
                        fits = self._remember_arc(before, token)
                    if fits:
                        break
                end -= 1
            if end > start:
                path.append(token)
                starts.append(start)
                start, end = end, min(n, end + longest)
            elif starts:
                dead.add(start)
                path.pop()
                start, end = starts.pop(), start - 1
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
        return path[1:]

    def _remember_arc(self, before: int, token: int) -> bool:
        if len(self._arcs) >= REMEMBERED:
            self._arcs.clear()
        fits = self._arcs[before, token] = before < 0 or self.has_arc(before, token)
        return fits

    def _remember(self, known: dict[str, bytes], text: str, packed: bytes) -> bytes:
        if len(text) <= REMEMBERED_CHARS:
            if len(known) >= REMEMBERED:
                known.clear()
            known[text] = packed
        return packed

    def _pack(self, text: str) -> bytes:
        """The token IDs of a text without added tokens, split by the pattern."""
        known = self._words
        return b"".join([
            known.get(w) or self._remember(known, w, array("I", self.encode_word(w.encode())).tobytes())
            for w in self.split.findall(text)
        ])

    def _pack_spaced(self, text: str) -> bytes:
        """The same, remembering what stands between two spaces.

        The pattern always cuts before a space between two characters that
        are no white space, so such stretches can be encoded one by one.
        """
        first, *rest = text.split(" ")
        if rest and (not first or first[-1].isspace()):
            return self._pack(text)
        known, out = self._stretches, [self._pack(first)]
        for stretch in rest:
            packed = known.get(stretch)
            if packed is None:
                if not stretch or stretch[0].isspace() or stretch[-1].isspace():
                    return self._pack(text)
                packed = self._remember(known, stretch, self._pack(" " + stretch))
            out.append(packed)
        return b"".join(out)

    def encode(self, text: str | None) -> bytes:
        """The token IDs of a text as 32-bit integers; none for a null text."""
        if not text:
            return b""
        if not self.split_added:
            return self._pack_spaced(text)
        first, *rest = self.split_added.split(text)
        out = [self._pack_spaced(first)]
        for added, part in zip(rest[::2], rest[1::2], strict=True):
            out += [array("I", [self.added[added]]).tobytes(), self._pack_spaced(part)]
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 bytes of the text that token IDs stand for; bytes that are no UTF-8 become U+FFFD."""
        joined = b"".join(map(self._labels.__getitem__, memoryview(ids).cast("I")))
        return joined.decode("utf-8", "replace").encode()


_LOADED: dict[str, TokenAutomaton] = {}


def automaton(spec: str) -> TokenAutomaton:
    """The automaton of a vocabulary file's text, built once in each Python process."""
    key = sha256(spec.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = TokenAutomaton(json.loads(spec))
    return _LOADED[key]


def vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, key: list[str], spec: str, text: str = "text") -> DataFrame:
    """The columns ``key`` and ``ids``, the token IDs of each text (array of int). A null text has no IDs.

    Few texts at a time pass through a Python process, so its memory doesn't
    depend on how many rows a task has.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = automaton(shared.value)
        for batch in small_batches(batches, 128):
            packed = [tokens.encode(t.as_py()) for t in batch.column(len(key))]
            ends = list(accumulate((len(ids) // 4 for ids in packed), initial=0))
            flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(packed))])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(key)], ids], names=[*key, "ids"])

    rows = docs.select(*key, text)
    return rows.mapInArrow(encode, StructType([*rows.schema.fields[:len(key)], StructField("ids", ArrayType(IntegerType()))]))


def token_digests(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, ids_sha256, decoded_sha256``: checksums that show whether two encodings agree.

    The IDs are hashed as little-endian unsigned 32-bit integers, the decoded
    text as UTF-8. A null text counts as empty. Repeated rows are each encoded.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digest(texts: pa.Array) -> pa.Array:
        tokens = automaton(shared.value)
        rows = []
        for t in texts:
            ids = tokens.encode(t.as_py())
            rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(tokens.decode(ids)).hexdigest()))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        kinds = (pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(key), digest(F.col(text)).alias("encoding")).select(key, "encoding.*")
