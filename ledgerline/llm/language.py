"""Identify languages by ranks of frequent letter groups.

A language's profile is its most frequent groups of one to three letters, in
order. A text gets the language whose profile its own ranks fit best: the
distance sums how far each group is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import first_by_hash, wrapped

#: Groups in a profile, and ranked groups of a text.
PROFILE_SIZE = 300
#: Texts of each language that profiles are learned from, the first by a hash of their id.
TEXTS_PER_LANGUAGE = 1500
UNKNOWN = "und"


def _letter_table() -> np.ndarray:
    """Whether each code point below 0x30000 is a letter; rarer planes count as none."""
    return np.array([chr(c).isalpha() for c in range(0x30000)])


_LETTERS: list[np.ndarray] = []


def letter_groups(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Groups of one to three letters within words, a word's edges included, with counts.

    A group is coded as up to three code points of 20 bits.
    """
    if not _LETTERS:
        _LETTERS.append(_letter_table())
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    letter = _LETTERS[0][np.minimum(points, 0x2FFFF)]
    points = np.concatenate([[0], np.where(letter, points, 0), [0]]).astype("int64")
    points = points[(points > 0) | np.concatenate([[True], points[:-1] > 0])]  # one gap between words
    if len(points) < 3:
        return np.empty(0, "int64"), np.empty(0, "int64")
    one, two = points[points > 0], points[:-1] << 20 | points[1:]
    three = two[:-1] << 20 | points[2:]
    two, three = two[two > 0xFFFFF], three[(points[1:-1] > 0)]
    return np.unique(np.concatenate([one, two, three]), return_counts=True)


def ranked(groups: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent groups, ties to the smaller code."""
    if len(groups) > 4 * size:  # cut before the sort, with all ties of the last place
        keep = counts >= np.partition(counts, -size)[-size]
        groups, counts = groups[keep], counts[keep]
    return groups[np.lexsort((groups, -counts))[:size]]


@dataclass
class LanguageProfiles:
    """Ranked letter groups per language."""

    profiles: dict[str, np.ndarray]

    def __post_init__(self):
        self.names = sorted(self.profiles)
        self.groups = np.unique(np.concatenate([*self.profiles.values(), np.empty(0, "int64")])).astype("int64")
        self.ranks = np.full((len(self.names), len(self.groups) + 1), -1, "int64")
        for row, name in enumerate(self.names):
            own = self.profiles[name]
            self.ranks[row, np.searchsorted(self.groups, own)] = np.arange(len(own))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The best fitting language, and how clearly it beats the next (0.5 to 1)."""
        own = ranked(*letter_groups(text)) if text else ()
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.groups, own)
        at[(at == len(self.groups)) | (self.groups[np.minimum(at, len(self.groups) - 1)] != own)] = len(self.groups)
        found = self.ranks[:, at]
        distance = np.where(found < 0, PROFILE_SIZE, np.abs(found - np.arange(len(own)))).sum(axis=1)
        order = np.lexsort((np.arange(len(distance)), distance))
        best, runner_up = distance[order[0]], distance[order[min(1, len(order) - 1)]]
        score = 1.0 if len(order) == 1 else 0.5 if not best + runner_up else runner_up / (best + runner_up)
        return self.names[order[0]], float(score)


def learn_profiles(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageProfiles:
    """Profiles from rows with ``doc_id``, ``text`` and ``lang``; null languages and texts are left out.

    At most ``texts_per_language`` whole texts of each language are used.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = first_by_hash(rows.select("doc_id", "lang"), "lang", texts_per_language)
    texts = rows.select("doc_id", "text").join(chosen, "doc_id").select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                groups, counts = letter_groups("\n".join(texts))
                yield pd.DataFrame({"lang": lang, "letters": groups, "n": counts})

    counts = texts.mapInPandas(count, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "letters")
    top = counts.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= PROFILE_SIZE)
    found = top.select("lang", "letters", "rank").orderBy("lang", "rank").toPandas()  # PROFILE_SIZE rows a language
    return LanguageProfiles({lang: own["letters"].to_numpy("int64") for lang, own in found.groupby("lang")})


def identify(docs: DataFrame, profiles: LanguageProfiles, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, from its whole text.

    Only the text is read. A text that is null or holds no letter is
    ``und`` with score 0. Input columns, or those in ``keep``, come back as
    the struct ``row``, whatever their names.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang_pred", "score"])

    return wrapped(docs, keep, found=predict("text")).select("row", "found.*")
