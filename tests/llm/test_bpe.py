import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeshore.llm import bpe

from .corpus import by_id, documents, folder, stored_texts

ODD_TEXTS = [
    None,
    "",
    " \t\n  ",
    "It's we'LL they'd I'm 's't",
    "ΣΑΣ ΌΣΟΣ İstanbul ǅ ẞ ŉ",
    "é ñ 가 ﬁ Å",
    "👩‍👩‍👧 🇩🇪 ✂️ ﻿​",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>",
    "x" * 50_000 + "y",
    "漢字かな交じり文 " * 2_000,
    "1234567 ٣٤ ½ ²",
    "\x00\x01\x1f\x85  end",
    "!!!???---___" * 3_000,
    "word " * 400_000,
]


def expected(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    out = {}
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        digests = (hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), decoded.encode()))
        out[doc_id] = len(ids), *digests
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_equals_the_tokenizers_library(spark, name):
    got = by_id(bpe.encode_and_decode(spark, f"{os.environ['TEST_DATA_DIR']}/{name}"), "n_tokens", "ids_sha256", "decoded_sha256")
    assert got == expected(stored_texts(name))


def test_odd_texts(spark, tmp_path):
    rows = list(enumerate(ODD_TEXTS))
    got = by_id(bpe.encode_and_decode(spark, folder(tmp_path, documents=documents(spark, rows))), "n_tokens", "ids_sha256", "decoded_sha256")
    want = expected(rows)
    assert {i: got[i] == want[i] for i in want} == dict.fromkeys(want, True)


def test_ids_spell_the_text(spark):
    docs = documents(spark, [(1, "Hello,  wörld!"), (2, None)])
    found = bpe.with_token_ids(spark, docs, "")
    assert [c for c in docs.columns if c not in ("ids", "decoded")] + ["ids", "decoded"] == found.columns
    assert by_id(found, "decoded") == {1: ("hello , wörld ! ",), 2: ("",)}


def test_tokens_are_final_before_the_word_ends():
    vocabulary = bpe.read_vocabulary()
    tokens = vocabulary.word_tokens("abcdefgh" * 100_000)
    assert [next(tokens) for _ in range(3)]
    assert vocabulary.lookahead < 1000
