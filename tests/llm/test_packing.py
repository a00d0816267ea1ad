"""The packing encoder gives the tokenizer's own ids and remembers each word once."""

import numpy as np

from ledgerline.llm.packing import WordEncoder, default_tokenizer

# Made-up texts with forms that are easy to cut or lower-case wrongly.
TEXTS = ["", " ", "The the THE\tthe\n", "ÀB ΣΑΣ Straße, x.", "İI é ½ ٣ ª º", "don't I'll 've's", "Ends.. here., (so).", "a\x00b Å K", "x" * 9000]


def test_ids_are_those_of_the_tokenizer():
    encoder = WordEncoder(default_tokenizer())
    for _ in range(2):  # the second time from memory
        found = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(TEXTS)]
        assert found == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in TEXTS]
    assert encoder.encode([]) == []


def test_spellings_in_capitals_are_remembered_once():
    encoder = WordEncoder(default_tokenizer())
    encoder.encode(["Sequence sequence SEQUENCE", "seQuence"])
    assert set(encoder.forms) == {"", "sequence"}
