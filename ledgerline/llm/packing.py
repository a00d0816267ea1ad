"""Pack tokenised documents into training sequences of one fixed length.

All documents are laid end to end and the stream is cut every
``sequence_length`` tokens, so only the very last sequence is not full. A
first pass tokenises and totals each partition; running sums of those totals
give every document its place in the stream; a second pass cuts.
"""

from __future__ import annotations

import os
import struct
from collections import ChainMap
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import stored

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2
#: Words, and their written forms, whose ids a worker remembers; what is beyond is worked out again in each batch.
REMEMBERED_WORDS, REMEMBERED_FORMS = 1_000_000, 800_000


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: The first character after the Latin letters that have a code of their own.
_BEYOND_LATIN = 0x250
#: Characters of text that are encoded at a time.
CHUNK = 12_000_000
#: Lower-cases A-Z and turns line ends and tabs into spaces.
_SPACED = bytes.maketrans(b"\n\t\r" + ascii_uppercase.encode(), b"   " + ascii_lowercase.encode())


def _packed(ids: list[int]) -> bytes:
    """Token ids as little-endian 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _plain(form: str) -> tuple[str, str]:
    """A written form as the lower-case word and the sign after it, which are encoded apart.

    Other forms, and those with a letter whose lower case depends on its
    place, stay as they are.
    """
    word, sign = (form[:-1], form[-1]) if form[-1] in ".," else (form, "")
    low = word.lower()
    return (low, sign) if low.isalpha() and "Σ" not in word else (form, "")


class WordEncoder:
    """Token ids of texts, for lower-casing vocabularies that never join across white space.

    A text's ids are then the ids of its words in turn, so each word is
    encoded once and looked up afterwards. Ids are little-endian 32-bit.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = self._letters()
        self.words: dict[str, bytes] = {"": b""}
        self.forms: dict[str, bytes] = {"": b""}

    def _letters(self) -> dict[int, str]:
        """How the model is given Latin letters; none if it is given a word otherwise than letter by letter."""
        latin = [c for c in map(chr, range(_BEYOND_LATIN)) if c.isalpha() and c == c.lower()]
        splitter = self.tokenizer.pre_tokenizer
        given = ["".join(x for x, _ in splitter.pre_tokenize_str(c)) for c in latin] if splitter else []
        one_piece = splitter and [x for x, _ in splitter.pre_tokenize_str("".join(latin))] == ["".join(given)]
        return dict(zip(map(ord, latin), given)) if one_piece else {}

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of plain words, encoded as one text and cut where a word ends."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        of_word = np.array(found.word_ids)
        starts = np.flatnonzero(np.diff(of_word, prepend=-1)) * 4
        if len(starts) != len(words):  # letters that the vocabulary's pattern does not take for letters
            return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ids, cuts = np.array(found.ids, "<u4").tobytes(), [*starts.tolist(), 4 * len(of_word)]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, forms: list[str]) -> list[bytes]:
        """Ids of written forms that are not remembered."""
        parts = [_plain(form) for form in forms]
        new = {part for pair in parts for part in pair} - self.words.keys()
        words = self.words if len(self.words) + len(new) <= REMEMBERED_WORDS else {}
        letters, others = [], []
        for word in new:
            if not word.isalpha():
                others.append(word)
            elif self.letters and word.islower() and ord(max(word)) < _BEYOND_LATIN:
                given = word if word.isascii() else word.translate(self.letters)
                words[word] = _packed([token.id for token in self.model.tokenize(given)])
            else:
                letters.append(word)
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            words[word] = _packed(found.ids)
        for at in range(0, len(letters), 5000):
            words.update(zip(letters[at : at + 5000], self._ids(letters[at : at + 5000])))
        known = self.words if words is self.words else ChainMap(words, self.words)
        return [known[word] + known[sign] if sign else known[word] for word, sign in parts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, joined to bytes."""
        split = pc.split_pattern(pa.array([t.encode().translate(_SPACED) for t in texts], pa.large_binary()).cast(pa.large_string()), " ")
        written = split.flatten().dictionary_encode()
        forms = written.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [form for form in forms if form not in self.forms]
        self.forms.update(zip(new, self._learn(new)))
        ids = pa.array([self.forms[form] for form in forms], pa.large_binary())
        if len(self.forms) > REMEMBERED_FORMS:
            for form in new:
                del self.forms[form]
        joined = ids.take(written.indices)  # laid end to end in one buffer
        _, ends, data = joined.buffers()
        if not len(joined):
            return []
        cuts = np.frombuffer(ends, "int64")[split.offsets.to_numpy()].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:])]


_ENCODERS: dict[str, WordEncoder] = {}


def tokenized(docs: DataFrame, tokenizer: str, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Each document's ids with its place in its partition, as a stored table.

    Columns: ``doc_id``, ``ids`` (binary), ``n_tokens``, ``part`` and
    ``before`` (tokens of the partition before this document).
    """
    tail = np.array([end], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer not in _ENCODERS:
            _ENCODERS[tokenizer] = WordEncoder(tokenizer)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for _, rows in batch.groupby(batch["text"].str.len().cumsum() // CHUNK, sort=False):
                ids = [x + tail for x in _ENCODERS[tokenizer].encode(rows["text"].tolist())]
                sizes = np.array([len(x) // 4 for x in ids], "int64")
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "ids": ids, "n_tokens": sizes, "part": part, "before": before + sizes.cumsum() - sizes})
                before += int(sizes.sum())

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.mapInPandas(encode, f"doc_id {kind}, ids binary, n_tokens long, part int, before long"))


def pack(docs: DataFrame, tokenizer: str | None = None, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Cut the stream of all documents into sequences of ``sequence_length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per piece of a document: ``doc_id``, ``start`` (tokens of the
    document before the piece), ``length``, ``ids`` (binary, little-endian
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    A null or empty text is a document of just the end token; repeated rows
    are packed each time; an empty table gives no rows.
    """
    tokens = tokenized(docs, tokenizer or default_tokenizer())
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # One row per partition of the input, so this side stays small at any size.
    placed = tokens.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("before"))
    first, last = F.expr(f"at div {sequence_length}"), F.expr(f"(at + n_tokens - 1) div {sequence_length}")
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    begin = F.col("sequence_id") * sequence_length
    pieces = pieces.withColumn("start", F.greatest(begin - F.col("at"), F.lit(0).cast("long")))
    pieces = pieces.withColumn("length", F.least(begin + sequence_length - F.col("at"), F.col("n_tokens")) - F.col("start"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("ids"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (F.col("at") + F.col("start") - begin).alias("offset"),
    )
