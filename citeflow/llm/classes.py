"""A class-based bigram language model with classes found by exchange clustering.

Every word belongs to one class. A text's probability is the product, over its
words and one end mark, of the chance that the word's class follows the class
before it and the chance that the class emits the word.

Every training word gets its class from its neighbours. The most frequent words
exchange classes in rounds; meanwhile, all others stand in groups by their last
letters. Then each other word moves to the class that fits its own neighbours
best, however rare it is: its neighbours are counted, and its class is kept, in
Spark tables. Only words never seen in training get a class by their ending.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citeflow.llm.common import folded_words, small_batches, written

ENDINGS = 256
END = b""  # the end mark; no word is empty


def word_counts(texts: DataFrame, of: Callable[[str | None], list[bytes]], held: int = 400_000) -> DataFrame:
    """How often each word occurs in the one column of ``texts``: ``word, n``. ``of`` lists the words of a text.

    Each task adds up its own texts, passing on its counts whenever it holds
    ``held`` words, so that the shuffle carries far fewer rows than words.
    """
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in small_batches(batches):
            for text in batch.column(0):
                counts.update(of(text.as_py()))
            if len(counts) >= held:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def tokens_of(text: str | None) -> list[bytes]:
    return [*folded_words(text), END]


@dataclass
class ClassModel:
    """Word and class counts. A unit is what is clustered: a frequent word, or the ending that rarer words share."""

    listed: dict[bytes, int]   # position of each listed word
    counts: np.ndarray         # its count
    units: np.ndarray          # its unit
    n_units: int
    n_classes: int
    total: int                 # tokens in training, end marks included
    distinct: int
    classes: np.ndarray        # class of each unit; the end mark has class 0 to itself
    word_classes: np.ndarray   # class of each listed word
    class_tokens: np.ndarray   # training tokens of each class
    class_words: np.ndarray    # distinct words of each class
    follows: np.ndarray        # how often a class follows another

    def ending(self, word: bytes) -> int:
        return self.n_units - ENDINGS + zlib.crc32(word[-3:]) % ENDINGS

    def locate(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Position in the list (-1: not listed) and unit of every token."""
        at = np.fromiter((self.listed.get(t, -1) for t in tokens), np.int64, len(tokens))
        units = self.units[at]
        for k in np.flatnonzero(at < 0):
            units[k] = self.ending(tokens[k])
        return at, units


def _exchange(model: ClassModel, before: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """Move units to the class that explains their neighbours best.

    ``before[u, c]`` and ``behind[u, c]`` count the tokens of class c next to
    unit u. Units move in small groups, the most frequent first, and the class
    counts follow each move.
    """
    classes, n = model.classes.copy(), model.n_classes
    own = before.sum(axis=1)
    for start in range(1, model.n_units, 64):
        member = np.zeros((n, model.n_units))
        member[classes, np.arange(model.n_units)] = 1
        into, out, size = np.log(member @ before + 0.5), np.log(member @ behind + 0.5), np.log(member @ own + 1)
        some = slice(start, start + 64)
        fit = before[some] @ into.T + behind[some] @ out.T - 2 * own[some, None] * size
        fit[:, 0] = -np.inf
        moved = fit.argmax(axis=1)
        classes[some] = np.where(own[some] > 0, moved, classes[some])
    return classes


def fit_classes(texts: DataFrame, listed: int = 200_000, clustered: int = 4096, n_classes: int = 64, rounds: int = 3) -> tuple[ClassModel, DataFrame]:
    """Learn from the one column of ``texts``; returns the model and the table of all words but the ``clustered`` (``hash, n, class``).

    Every word counts and has a class of its own choice. ``listed`` and
    ``clustered`` only say how many frequent words the model carries, and how
    many exchange classes in rounds. There are at most 256 classes.
    """
    spark = texts.sparkSession
    counts = written(word_counts(texts, tokens_of), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    is_end = F.col("word") == F.lit(b"")
    # Taken as Arrow, the most frequent words are picked by a task. ``collect`` would merge the picks of all tasks in the driver.
    top = counts.filter(~is_end).orderBy(F.desc("n"), "word").limit(listed).toArrow()
    top_words = [END, *top["word"].to_pylist()]
    top_counts = np.concatenate([[counts.filter(is_end).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]], top["n"].to_numpy()]).astype(np.int64)
    n_own = min(clustered + 1, len(top_words))
    n_units = n_own + ENDINGS
    model = ClassModel(
        {w: k for k, w in enumerate(top_words)}, top_counts, np.arange(len(top_words)), n_units, n_classes, total, distinct,
        np.zeros(n_units, np.int64), np.zeros(len(top_words), np.int64), np.zeros(n_classes), np.zeros(n_classes), np.zeros((n_classes, n_classes)),
    )
    model.units[n_own:] = [model.ending(w) for w in top_words[n_own:]]
    model.classes[1:] = 1 + np.arange(n_units - 1) % (n_classes - 1)
    words = spark.sparkContext.broadcast(model)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            units = [words.value.locate(tokens_of(t.as_py()))[1].astype(np.uint16) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([[0], *units]).astype(np.uint16).tobytes()], pa.binary())], names=["units"])

    # The end mark (unit 0) in front of the first text and behind every text separates texts.
    rows = written(texts.mapInArrow(sequences, "units binary"), "unit-sequences")
    for _ in range(rounds):
        before, behind = _neighbours(rows, model)
        model.classes = _exchange(model, before, behind)
    before, behind = _neighbours(rows, model)

    own = written(_own_classes(texts, model, n_own, before, behind), "own-classes")
    table = written(counts.select(F.xxhash64("word").alias("hash"), "n").join(own, "hash"), "word-classes")
    model.word_classes[:n_own] = model.classes[:n_own]
    hashes = _hashes(top_words[n_own:])
    if len(hashes):
        chosen = table.join(spark.createDataFrame(pa.table({"hash": hashes})), "hash").select("hash", "class").toArrow().sort_by("hash")
        model.word_classes[n_own:] = chosen["class"].to_numpy()[np.searchsorted(chosen["hash"].to_numpy(), hashes)]
    np.add.at(model.class_tokens, model.classes[:n_own], model.counts[:n_own])
    np.add.at(model.class_words, model.classes[:n_own], model.counts[:n_own] > 0)
    for chosen_class, tokens, n in table.groupBy("class").agg(F.sum("n"), F.count("n")).collect():
        model.class_tokens[chosen_class] += tokens
        model.class_words[chosen_class] += n
    model.follows = _follows(_class_sequences(texts, texts.columns[0], [], model, table), n_classes)
    return model, table


def _hashes(words: list[bytes]) -> np.ndarray:
    """The same 64-bit hashes that ``xxhash64`` gives in Spark."""
    return np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words)).astype(np.int64)


def _own_classes(texts: DataFrame, model: ClassModel, n_own: int, before: np.ndarray, behind: np.ndarray) -> DataFrame:
    """``hash, class`` of every word that was not clustered, from the classes around all its occurrences.

    None of these words is among the most frequent, so none has more than a
    small share of the rows, and a word has at most one row for each pair of classes.
    """
    n = model.n_classes
    member = np.zeros((n, model.n_units))
    member[model.classes, np.arange(model.n_units)] = 1
    into, out, size = np.log(member @ before + 0.5), np.log(member @ behind + 0.5), np.log(member @ before.sum(axis=1) + 1)
    fit = (into.T[:, None, :] + out.T[None, :, :] - 2 * size).reshape(n * n, n)  # how well each class fits between two others
    fit[:, 0] = -np.inf
    shared = texts.sparkSession.sparkContext.broadcast((model, fit.astype(np.float32)))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value[0]
        for batch in small_batches(batches, 4096):
            words, pairs = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
            for text in batch.column(0):
                tokens = tokens_of(text.as_py())
                units = own.locate(tokens)[1]
                classes = np.concatenate([[0], own.classes[units], [0]])
                at = np.flatnonzero(units >= n_own)
                words.append(_hashes([tokens[k] for k in at]))
                pairs.append((classes[at] * n + classes[at + 2]).astype(np.int32))
            found = pa.table({"hash": np.concatenate(words), "pair": np.concatenate(pairs)}).group_by(["hash", "pair"]).aggregate([([], "count_all")])
            yield from found.rename_columns(["hash", "pair", "n"]).combine_chunks().to_batches()

    @F.arrow_udf("int")
    def best(pairs: pa.Array, counts: pa.Array) -> pa.Array:
        chosen, offsets, start = [], pairs.offsets.to_numpy(), 0
        which, times = pairs.values.to_numpy(), counts.values.to_numpy().astype(np.float32)
        while start < len(pairs):  # few words at a time: each pair takes a row of ``fit``
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + (1 << 16), "right")) - 1)
            some = slice(offsets[start], offsets[end])
            weights = shared.value[1][which[some]] * times[some, None]
            chosen.append(np.add.reduceat(weights, offsets[start:end] - offsets[start]).argmax(axis=1))
            start = end
        return pa.array(np.concatenate(chosen) if chosen else [], pa.int32())

    around = texts.mapInArrow(occurrences, "hash bigint, pair int, n bigint").repartition("hash").groupBy("hash", "pair").agg(F.sum("n").alias("n"))
    listed = around.groupBy("hash").agg(F.collect_list(F.struct("pair", "n")).alias("around"))
    return listed.select("hash", best(F.col("around.pair"), F.col("around.n")).alias("class"))


def _class_sequences(docs: DataFrame, text: str, kept: list[str], model: ClassModel, words: DataFrame) -> DataFrame:
    """``doc`` (the ``kept`` columns), ``n_tokens, known, logs, classes, found``, a row for each text.

    ``logs`` adds up log10(count + 1) over the tokens and ``classes`` holds a byte
    for each. Words that the model doesn't carry are looked up in ``words``;
    ``found`` lists their places and classes.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, np.log10(model.counts + 1)))

    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, logs = shared.value
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()))
        for batch in small_batches(batches):
            rows = []
            for t in batch.column(1):
                tokens = tokens_of(t.as_py())
                at, units = own.locate(tokens)
                seen, rare = at[at >= 0], np.flatnonzero(at < 0)
                classes = np.where(at >= 0, own.word_classes[at], own.classes[units]).astype(np.uint8)
                rows.append((len(tokens), int((own.counts[seen] > 0).sum()), float(logs[seen].sum()), classes.tobytes(), rare, _hashes([tokens[k] for k in rare])))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["doc", "n_tokens", "known", "logs", "classes", "places", "rare"])

    doc = F.struct(*[F.col(f"`{c}`") for c in kept]) if kept else F.lit(None).cast("int")
    whole = docs.select(doc.alias("doc"), F.col(f"`{text}`").alias("text"))
    parts = StructType.fromDDL("n_tokens bigint, known bigint, logs double, classes binary, places array<int>, rare array<bigint>")
    schema = StructType([whole.schema["doc"], *parts.fields])
    rows = written(whole.mapInArrow(partly, schema).withColumn("row", F.monotonically_increasing_id()), "class-sequences")
    rare = rows.select("row", F.explode(F.arrays_zip("places", "rare")).alias("r")).select("row", F.col("r.places").alias("place"), F.col("r.rare").alias("hash"))
    found = rare.join(words, "hash").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("n").alias("n_found"), F.collect_list(F.col("place").cast("bigint") * 256 + F.col("class")).alias("found"))
    return rows.join(found, "row", "left").select(
        "doc", "n_tokens", (F.col("known") + F.coalesce("n_found", F.lit(0))).alias("known"),
        (F.col("logs") + F.coalesce("more", F.lit(0.0))).alias("logs"), "classes", F.coalesce("found", F.array().cast("array<bigint>")).alias("found"))


def _filled(classes: bytes, found: np.ndarray) -> np.ndarray:
    """The class of every token, after the end mark of the text before."""
    filled = np.frombuffer(b"\0" + classes, np.uint8).astype(np.int64)
    filled[found // 256 + 1] = found % 256
    return filled


def _follows(sequences: DataFrame, n: int) -> np.ndarray:
    """How often each class follows each other."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(n * n, np.int64)
        for batch in batches:
            for classes, found in zip(batch.column(0), batch.column(1), strict=True):
                filled = _filled(classes.as_py(), found.values.to_numpy())
                cells += np.bincount(filled[:-1] * n + filled[1:], minlength=n * n)
        at = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(cells[at])], names=["cell", "n"])

    table = sequences.select("classes", "found").mapInArrow(pairs, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    follows = np.zeros(n * n)
    follows[table["cell"].to_numpy()] = table["n"].to_numpy()
    return follows.reshape(n, n)


def _neighbours(rows: DataFrame, model: ClassModel) -> tuple[np.ndarray, np.ndarray]:
    """For each unit, how often each class stands before and behind it."""
    classes, n_units, n = model.classes, model.n_units, model.n_classes

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(2 * n_units * n, np.int64)
        for batch in batches:
            for row in batch.column(0):
                units = np.frombuffer(row.as_py(), np.uint16).astype(np.int64)
                found += np.bincount(np.concatenate([units[1:] * n + classes[units[:-1]], (n_units + units[:-1]) * n + classes[units[1:]]]), minlength=len(found))
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["cell", "n"])

    flat = np.zeros(2 * n_units * n)
    table = rows.mapInArrow(cells, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    flat[table["cell"].to_numpy()] = table["n"].to_numpy()
    before, behind = flat.reshape(2, n_units, n)
    return before, behind


def score_texts(docs: DataFrame, model: ClassModel, words: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``n_tokens, n_known, train_tokens, base_score, score`` (they replace equally named columns).

    ``n_known`` counts the tokens seen in training. ``base_score`` is the
    log10 probability of the text by single words with add-one smoothing,
    ``score`` that by classes. A null or empty text is its end mark alone.
    Repeated rows are each scored.
    """
    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    # A class emits its own words or, once, any word never seen.
    moves = np.log10((model.follows + 1) / (model.follows.sum(axis=1, keepdims=True) + model.n_classes)) - np.log10(model.class_tokens + model.class_words + 1)[None, :]

    @F.arrow_udf("double")
    def moved(classes: pa.Array, found: pa.Array) -> pa.Array:
        filled = (_filled(c.as_py(), f.values.to_numpy()) for c, f in zip(classes, found, strict=True))
        return pa.array([float(moves[f[:-1], f[1:]].sum()) for f in filled], pa.float64())

    kept = [c for c in docs.columns if c.lower() not in (text.lower(), *new)]
    rows = _class_sequences(docs, text, kept, model, words)
    return rows.select(
        *[F.col("doc")[c].alias(c) for c in kept], "n_tokens", F.col("known").alias("n_known"), F.lit(model.total).cast("bigint").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
        (F.col("logs") + moved("classes", "found")).alias("score"),
    )
