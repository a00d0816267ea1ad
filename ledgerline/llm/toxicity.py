"""Score toxicity with a string-kernel support vector machine.

The kernel compares two words by the runs of four letters that they share in
order, with a gap allowed and gaps lowering the weight, so ``idiot``,
``id-iot`` and ``idxiot`` stay close. The start of a word counts as a letter. Nyström landmarks turn the kernel into
a bounded set of features. Labels are given per text, not per word, so the
machine starts from the words that toxic texts hold more often than chance
explains, against the words of clean texts. In every round it adds the worst
word of each toxic text, if that word looks toxic to it by then.

With the landmarks fixed, a word's decision value is a sum of one weight per
run of letters. Whole texts are scored by looking these weights up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import first_by_hash, stored, wrapped

#: Labelled texts of each class to learn from, the first by a hash of their id.
TEXTS_PER_CLASS = 4000
#: Most candidate words from toxic texts, and most words from clean texts.
TOXIC_WORDS, CLEAN_WORDS = 6000, 30_000
LANDMARKS = 300
#: Weight of a letter that is skipped inside a run.
GAP = 0.6
#: Distances of a run's later letters from its first.
STEPS = ((1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4))
SPACE, START = 1, 2  # codes of white space, and of the sign before each word; letters are their code points
RUN_BITS = 20  # runs are numbered by a hash of so many bits
ROUNDS = 4
#: Standard errors by which a word's share of toxic texts must exceed its share of clean ones to be sure.
SURE = 6.0
#: Decision value from which a toxic text's worst word joins the sure ones in training; those reach about 1.
ALIKE = 0.5
FOLDS = 3  # parts of the labelled texts that are left out in turn
WORST = 3  # words that decide on a text
CHUNK = 400_000  # characters scored at once


def _size_norm(lengths: np.ndarray) -> np.ndarray:
    """The kernel's norm of a word whose runs all differ; at least 1."""
    total = sum(GAP ** (2 * (far - 3)) * np.maximum(lengths - far, 0) for *_, far in STEPS)
    return np.sqrt(np.maximum(total, 1.0))


@cache
def _codes() -> np.ndarray:
    """A code for each code point: itself for letters, ``SPACE`` for white space, 0 for the rest."""
    signs = [chr(point) for point in range(0x110000)]
    return np.array([point if c.isalpha() else SPACE if c.isspace() else 0 for point, c in enumerate(signs)], "uint32")


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes, each letter's word, and each word's text.

    Signs inside a word are skipped, and single letters in a row make up
    one word, so spelling an insult apart does not hide it.
    """
    lowered = [t.lower() for t in texts]
    codes = _codes()[np.frombuffer("\n".join(lowered).encode("utf-32-le", "replace"), "<u4")]
    ends = np.cumsum([len(t) + 1 for t in lowered])
    kept = np.flatnonzero(codes > SPACE)
    if not len(kept):
        return codes[:0], kept, kept
    token = np.cumsum(codes == SPACE)[kept]
    starts = np.flatnonzero(np.diff(token, prepend=-1))
    single = np.diff(starts, append=len(kept)) == 1
    text = np.searchsorted(ends, kept[starts], side="right")
    joined = np.zeros(len(starts), bool)
    joined[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    word = np.cumsum(~joined) - 1
    word = np.repeat(word, np.diff(starts, append=len(kept)))
    heads = starts[~joined]
    return np.insert(codes[kept], heads, START), np.insert(word, heads, np.arange(len(heads))), text[~joined]


def _runs(codes: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Per entry of ``STEPS``: where runs start, their numbers, and their weight."""
    mix = np.uint32(0x01000193)
    for a, b, c in STEPS:
        if len(codes) > c:
            number = ((codes[:-c] * mix + codes[a : len(codes) - c + a]) * mix + codes[b : len(codes) - c + b]) * mix + codes[c:]
            at = np.flatnonzero(word[:-c] == word[c:])
            yield at, ((number * np.uint32(0x9E3779B1)) >> np.uint32(32 - RUN_BITS))[at], GAP ** (c - 3)


@dataclass
class ToxicityModel:
    """Run weights, and the logistic curve from a text's worst words to its score."""

    weights: np.ndarray
    slopes: np.ndarray
    shift: float = 0.0

    def word_values(self, codes: np.ndarray, word: np.ndarray, n_words: int) -> np.ndarray:
        """The machine's decision value of each word, without its bias."""
        value = np.zeros(n_words)
        for at, run, weight in _runs(codes, word):
            value += np.bincount(word[at], self.weights[run] * weight, n_words)
        return value / _size_norm(np.bincount(word, minlength=n_words))

    def worst(self, texts: list[str]) -> np.ndarray:
        """Per text: its ``WORST`` highest word values, 0 where it has fewer words, and the log of its words."""
        out = np.zeros((len(texts), WORST + 1))
        sizes, first = np.cumsum([len(t) for t in texts]), 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + CHUNK)))
            codes, word, text = _words(texts[first:last])
            if len(text):
                value = self.word_values(codes, word, len(text))
                order = np.lexsort((-value, text))
                starts = np.flatnonzero(np.diff(text, prepend=-1))
                place = np.arange(len(text)) - np.repeat(starts, np.diff(starts, append=len(text)))
                top = place < WORST
                out[first + text[top], place[top]] = value[order][top]
            out[first:last, WORST] = np.log1p(np.bincount(text, minlength=last - first))
            first = last
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        """Toxicity of whole texts, 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.worst(texts) @ self.slopes + self.shift, -50, 50)))


def _newton(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; ``y`` is 1 or -1."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        active = y * (x @ w) < 1
        held, weight = x[active], cost[active, None]
        new = np.linalg.solve(np.eye(len(w)) + held.T @ (held * weight), held.T @ (y[active] * cost[active]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _fit_words(words: list[str], clean: np.ndarray, bags: list[np.ndarray], sure: np.ndarray, landmarks: list[int]) -> np.ndarray:
    """Run weights that set the sure words of the bags, and what looks like them, apart from the clean words.

    ``sure`` tells for each word in a bag whether it is one. Without any, each
    bag's first word takes their place.
    """
    codes, word, text = _words(words)
    first = np.searchsorted(text, np.arange(len(words)))  # one entry is one word here
    norm = _size_norm(np.bincount(word, minlength=len(text)))
    rows = [(word[at], run, np.full(len(at), weight)) for at, run, weight in _runs(codes, word)]
    entry, run, weight = (np.concatenate(x) for x in zip(*rows))
    weight = weight / norm[entry]
    kinds, run = np.unique(run, return_inverse=True)
    similar = np.zeros((len(text), len(landmarks)))
    marks = np.zeros((len(landmarks), len(kinds)), "float32")
    for j, mark in enumerate(landmarks):
        own = entry == first[mark]
        np.add.at(marks[j], run[own], weight[own])
        similar[:, j] = np.bincount(entry, marks[j][run] * weight, len(text))
    similar = similar[np.minimum(first, len(text) - 1)]
    value, vector = np.linalg.eigh(similar[landmarks])
    keep = value > 1e-6 * value.max()
    root = vector[:, keep] / np.sqrt(value[keep])
    features = np.column_stack([similar @ root, np.ones(len(words))])
    certain = np.concatenate([bag[sure[bag]] for bag in bags])
    chosen = certain if len(certain) else np.array([bag[0] for bag in bags])
    for _ in range(ROUNDS):
        positive, times = np.unique(chosen, return_counts=True)
        x = np.concatenate([features[positive], features[clean]])
        y = np.concatenate([np.ones(len(positive)), -np.ones(len(clean))])
        cost = np.concatenate([times * 200.0 / len(chosen), np.full(len(clean), 200.0 / len(clean))]) * 10
        w = _newton(x, y, cost)
        value = features @ w
        worst = np.array([bag[np.argmax(value[bag])] for bag in bags])
        chosen = np.concatenate([certain, worst[value[worst] > ALIKE] if len(certain) else worst])
    weights = np.zeros(1 << RUN_BITS, "float32")
    weights[kinds] = (root @ w[:-1]) @ marks
    return weights


def _curve(worst: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic curve over the worst words of labelled texts, held back so that it stays finite."""
    mean, scale = worst.mean(axis=0), np.maximum(worst.std(axis=0), 1e-9)
    x = np.column_stack([(worst - mean) / scale, np.ones(len(worst))])
    hold = np.diag([*[1.0] * worst.shape[1], 1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + hold, x.T @ (toxic - p) - hold @ w)
        w += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    slopes = w[:-1] / scale
    return slopes, float(w[-1] - slopes @ mean)


def _weights(words: DataFrame, n_toxic: int, n_clean: int) -> np.ndarray:
    """Run weights learned from the words of labelled texts: ``doc_id``, ``toxic`` and ``word``."""
    model = ToxicityModel(np.zeros(1 << RUN_BITS, "float32"), np.zeros(WORST + 1))
    by_word = stored(words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    # Words ordered by how much more often toxic texts have them; the list is cut to a fixed length.
    lead = F.col("toxic") / n_toxic - F.col("clean") * 3 / n_clean
    share = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    error = F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    sure = F.col("toxic") / n_toxic - F.col("clean") / n_clean > SURE * error
    suspects = by_word.select("word", lead.alias("lead"), sure.alias("sure")).filter("lead > 0").orderBy(F.desc("lead"), "word").limit(TOXIC_WORDS)
    suspects = stored(suspects)
    bags = words.filter("toxic = 1").join(suspects, "word").groupBy("doc_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("lead", "word", "sure")), False), 1, 30).alias("words"))
    bags = [r["words"] for r in bags.orderBy("doc_id").select("words").collect()]  # a row of 30 words for each sampled text
    common = by_word.filter("clean > 0").orderBy(F.desc("clean"), "word").limit(CLEAN_WORDS // 2)
    others = by_word.filter("clean > 0").orderBy(F.xxhash64("word"), "word").limit(CLEAN_WORDS // 2)
    clean = sorted({r["word"] for r in common.union(others).select("word").collect()})
    evidence = {w["word"]: w["sure"] for bag in bags for w in bag}
    known = sorted(evidence)
    if not known or not clean:
        return model.weights
    number = {w: i for i, w in enumerate(known)}
    indexed = [np.array([number[w["word"]] for w in bag]) for bag in bags]
    certain = np.array([evidence[w] for w in known])
    leaders = np.bincount([bag[0] for bag in indexed], minlength=len(known)) + len(indexed) * certain
    marks = [known[i] for i in np.argsort(-leaders, kind="stable")[: LANDMARKS * 2 // 3]]
    rng = np.random.default_rng(5)
    # The first machine meets a part of the clean words; the next one those that looked worst to it.
    part = [clean[i] for i in rng.permutation(len(clean))[:4000]]
    for _ in range(3):
        pool = known + [w for w in part if w not in number]
        place = {w: i for i, w in enumerate(pool)}
        landmarks = [place[w] for w in marks] + list(range(len(known), len(pool)))[: LANDMARKS // 3]
        model.weights = _fit_words(pool, np.array([place[w] for w in part]), indexed, certain, landmarks)
        worst = np.argsort(-model.worst(clean)[:, 0], kind="stable")[:2000]
        part = sorted({clean[i] for i in worst} | set(part[:4000]))
    return model.weights


def _worst_words(texts: DataFrame, weights: np.ndarray) -> pd.DataFrame:
    """The values of each text's worst words, with its label: a few numbers for each sampled text."""
    model = ToxicityModel(weights, np.zeros(WORST + 1))

    @F.pandas_udf("array<double>")
    def highest(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.worst(texts.tolist())))

    return texts.select(highest("text").alias("worst"), "toxic").toPandas()


def train(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) that ``labels`` calls ``toxic`` (1) or not (0).

    At most ``texts_per_class`` whole texts of each class are used. They are
    chosen by their labels alone, so no other text is moved. Null texts and
    labels are left out. If a class is missing, every text gets the same
    score, on the side of the class that is there.

    Words that a machine was trained on look cleaner or worse to it than new
    ones do. The curve from word values to scores is therefore fitted on texts
    that took no part: each third is valued by a machine trained on the others.
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = stored(first_by_hash(known, "toxic", texts_per_class).distinct())
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text IS NOT NULL")  # 2 * texts_per_class ids
    sample = stored(sample.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS))))
    words = sample.select("doc_id", "toxic", "fold", F.explode_outer(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    words = stored(words.filter(F.length("word").between(3, 40)))
    sizes = {(r["fold"], r["toxic"]): r["count"] for r in sample.groupBy("fold", "toxic").count().collect()}
    count = lambda toxic, without=None: sum(n for (fold, t), n in sizes.items() if t == toxic and fold != without)
    model = ToxicityModel(np.zeros(1 << RUN_BITS, "float32"), np.zeros(WORST + 1))
    if not count(1) or not count(0):
        model.shift = 5.0 if count(1) else -5.0
        return model
    model.weights = _weights(words, count(1), count(0))
    folds = [n for n in range(FOLDS) if count(1, n) and count(0, n)]
    seen = [_worst_words(sample.filter(F.col("fold") == n), _weights(words.filter(F.col("fold") != n), count(1, n), count(0, n))) for n in folds]
    seen = pd.concat(seen) if len(folds) == FOLDS else _worst_words(sample, model.weights)
    model.slopes, model.shift = _curve(np.stack(seen["worst"].to_numpy()), seen["toxic"].to_numpy() == 1)
    return model


def score(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add each whole text's ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Only the text is read; a null or empty text scores as one without
    insults. Input columns, or those in ``keep``, come back as the struct ``row``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number for each run of letters

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores([t or "" for t in texts]), dtype="float64")

    scored = wrapped(docs, keep, score=scores("text"))
    return scored.select("row", "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).cast("int").alias("predicted"))
