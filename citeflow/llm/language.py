"""Language identification in two steps: the language family first, then one-versus-one classifiers within it.

Texts are described by the frequencies of their letter groups (one to three
characters, hashed). A linear support vector machine per family tells
families apart. Languages of one family, which share many of these groups,
are told apart by one machine for each pair of them, so that each weighs only
what differs between two close relatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Families of common languages by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk bs",
    "indo-aryan": "hi ur bn mr ne gu pa",
    "turkic": "tr az kk uz ky tk",
    "uralic": "fi et hu",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
FEATURES = 1 << 13
UNKNOWN = "und"


def group_counts(text: str, piece: int = 1 << 18) -> np.ndarray:
    """Counts of the hashed groups of one to three characters in the lower-cased text; anything but letters counts as one mark.

    A text is counted piece by piece, so memory doesn't grow with its length.
    """
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(text), piece):  # two characters of overlap keep the groups that span a cut
        chars = np.frombuffer(text[max(0, start - 2):start + piece].lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
        chars = np.where((chars < 65) | ((chars > 90) & (chars < 97)) | ((chars > 122) & (chars < 170)), np.uint64(32), chars)
        mixed = chars * np.uint64(0x9E3779B97F4A7C15)
        two = (mixed[:-1] << np.uint64(7)) ^ (mixed[:-1] >> np.uint64(9)) ^ mixed[1:]
        three = (two[:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ mixed[2:]
        for groups, skip in ((mixed, min(start, 2)), (two, min(start, 1)), (three, 0)):
            hashed = groups[skip:] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - 13)
            counts += np.bincount(hashed.astype(np.int64), minlength=FEATURES)
    return counts


def frequencies(text: str) -> np.ndarray:
    counts = group_counts(text)
    return (counts / max(1, counts.sum())).astype(np.float32)


def linear_svm(x: np.ndarray, y: np.ndarray, cost: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of an L2-regularised linear SVM with squared hinge loss for labels of -1 and 1, by dual coordinate ascent."""
    w, alpha, order = np.zeros(x.shape[1]), np.zeros(len(x)), np.random.default_rng(0)
    norms = (x * x).sum(axis=1) + 1 / (2 * cost)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            new = max(0.0, alpha[i] - (y[i] * (x[i] @ w) - 1 + alpha[i] / (2 * cost)) / norms[i])
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return w


@dataclass
class LanguageModel:
    """Family and pair machines; row k of ``weights`` holds machine k, with its constant in ``offsets``."""

    languages: list[str]
    families: list[str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is (0 to 1); ``und`` and 0 without a letter or a learned language."""
        if not self.languages or not text or not (text.isalpha() or any(map(str.isalpha, text))):
            return UNKNOWN, 0.0
        margins = dict(zip([*self.families, *self.pairs], frequencies(text) @ self.weights + self.offsets, strict=True)) if len(self.offsets) else {}
        sure = lambda margin: 1 / (1 + np.exp(-np.clip(3 * margin, -50, 50)))
        family = max(self.families, key=lambda f: margins[f]) if self.families else FAMILY_OF.get(self.languages[0], self.languages[0])
        score = sure(margins[family]) if self.families else 1.0
        close = [k for k in self.languages if FAMILY_OF.get(k, k) == family]
        votes = {k: 0.0 for k in close}
        for one, other in self.pairs:
            if one in votes and other in votes:
                votes[one] += sure(margins[one, other])
                votes[other] += sure(-margins[one, other])
        best = max(close, key=lambda k: votes[k])
        return best, float(score * (votes[best] / (len(close) - 1) if len(close) > 1 else 1))


def fit(languages: list[str], x: np.ndarray) -> LanguageModel:
    """Fit the machines to rows of frequencies and their languages."""
    known = sorted(set(languages))
    if not known:
        return LanguageModel([], [], [], np.zeros((FEATURES, 0)), np.zeros(0))
    scale = 1 / (np.sqrt((x.astype(np.float64) ** 2).mean(axis=0)) + 1e-4)  # rare groups would otherwise hardly count
    scaled = np.hstack([x * scale / np.sqrt(FEATURES) * 4, np.ones((len(x), 1))])
    lang = np.array(languages)
    family = np.array([FAMILY_OF.get(k, k) for k in languages])
    families = sorted(set(family)) if len(set(family)) > 1 else []
    pairs = [p for p in combinations(known, 2) if FAMILY_OF.get(p[0], p[0]) == FAMILY_OF.get(p[1], p[1])]
    machines = [linear_svm(scaled, np.where(family == f, 1.0, -1.0)) for f in families]
    for one, other in pairs:
        rows = (lang == one) | (lang == other)
        machines.append(linear_svm(scaled[rows], np.where(lang[rows] == one, 1.0, -1.0)))
    stacked = np.array(machines).reshape(-1, FEATURES + 1).T
    weights = stacked[:-1] * (scale / np.sqrt(FEATURES) * 4)[:, None]
    return LanguageModel(known, families, pairs, np.ascontiguousarray(weights, dtype=np.float32), stacked[-1])


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", most: int = 1200) -> LanguageModel:
    """Learn from about ``most`` different labelled texts, the same number of each language where there are enough.

    That bound is for the classifier alone: it is fitted on the driver. Texts
    are chosen by their hash, so reruns agree, and copies count once. Rows
    without text or language are passed over.
    """
    labelled = docs.filter(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    counts = dict(labelled.groupBy("lang").agg(F.count_distinct("hash")).collect())
    share = {k: most / len(counts) / n for k, n in counts.items()}
    if not share:
        return fit([], np.zeros((0, FEATURES)))
    part = F.element_at(F.create_map(*[F.lit(v) for pair in share.items() for v in pair]), F.col("lang"))
    chosen = labelled.filter(F.pmod("hash", F.lit(1 << 30)) < part * (1 << 30))

    @F.arrow_udf("binary")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array([frequencies(t.as_py()).tobytes() for t in texts], pa.binary())

    # Copies are merged by their hash and description; whole texts aren't shuffled.
    described_once = chosen.select("lang", "hash", described("text").alias("x")).groupBy("lang", "hash").agg(F.min("x").alias("x"))
    rows = sorted((r["lang"], bytes(r["x"])) for r in described_once.collect())
    return fit([k for k, _ in rows], np.array([np.frombuffer(v, np.float32) for _, v in rows]).reshape(-1, FEATURES))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` without its text, plus a struct column ``name`` of ``lang_pred`` and ``score``; an equally named column is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([k for k, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], names=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), name.lower())]
    return docs.select(*kept, predict(F.col(text)).alias(name))
