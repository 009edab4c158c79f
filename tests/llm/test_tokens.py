"""Token encoders against the libraries they must agree with."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerflow.llm import byte_pairs, token_files

ODD = ["", None, " ", "  two  spaces\n\n end ", "it's we'll I'D", "日本語のテキスト", "x" * 3000,
       "e\u0301 \u00e9 \u2003 <|endoftext|>", "tab\tnul\0 😀😀", "same", "same", "9" * 50]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"],
                                              "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


@pytest.fixture(scope="module")
def encoder(ranks):
    return byte_pairs.BytePairEncoder(ranks)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=5))
def test_encoding_equals_the_library(encoder, library, texts):
    found = encoder.encode(texts)
    assert [ids.tolist() for ids in found] == [library.encode_ordinary(t) for t in texts]
    assert [encoder.decode(ids) for ids in found] == [t.encode() for t in texts]


def test_documents_round_trip(documents, ranks, library):
    docs = documents(ODD).withColumnRenamed("lang", "token_ids")
    encoded = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, ranks), ranks)
    rows = {r["doc_id"]: r for r in encoded.collect()}
    for i, text in enumerate(ODD):
        assert rows[i]["token_ids"] == library.encode_ordinary(text or "")
        assert bytes(rows[i]["decoded"]) == (text or "").encode()


def test_digests(documents, ranks, library):
    rows = {r["doc_id"]: r for r in byte_pairs.round_trip_digests(documents(ODD), ranks).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode_ordinary(text or "")
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_pairs.round_trip_digests(documents([]), ranks).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 10**7), min_size=1, max_size=700))
def test_boundaries(values):
    values = np.sort(values)
    held = token_files.EliasFano.of(values)
    assert held.values().tolist() == values.tolist()
    assert [held.select(i) for i in range(len(values))] == values.tolist()


def test_token_files(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = [5, 3, 8, None, 1, 9, 7, 2, 4, 4, 6, 0]
    rows = token_files.token_round_trip(documents(ODD, ids), path).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    whole = {}
    for doc_id, text in zip(ids, ODD, strict=True):
        encoded = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        whole.setdefault(doc_id, set()).add((len(encoded),
                                             zlib.crc32(np.array(encoded, "<u4").tobytes())))
    start = 0
    for row in rows:
        assert (row["n_tokens"], row["ids_crc32"]) in whole[row["doc_id"]]
        assert row["start"] == start
        start += row["n_tokens"]
    assert token_files.token_round_trip(documents([]), path).count() == 0


def test_words_give_the_ids_that_the_library_gives_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        rules = f.read()
    tokenizer = Tokenizer.from_str(rules)
    tokenizer.encode_special_tokens = True
    words, draw = token_files.WordCache(token_files.word_rules(rules), 2), random.Random(1)
    # Capitals, accents that follow their letter, and unusual white space.
    letters = ("abTHJWYtzéßIİıſĶΣς日̈̊́ \n\t\r  '.-|~^`019!\U0001f600")
    for _ in range(5_000):
        text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 14)))
        found = np.frombuffer(words.encode([text])[0], "<u2").tolist()
        assert found == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_word_is_encoded_once_for_all_capitals_and_signs_behind_it():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        rules = f.read()
    words = token_files.WordCache(token_files.word_rules(rules), 2)
    names, signs = ["amber", "birch", "cedar", "don", "elms"], ["", ",", ".", "'", "...", "?!", "_|"]
    text = " ".join(form + sign for name in names for form in (name, name.title(), name.upper())
                    for sign in signs)
    found = np.frombuffer(words.encode([text])[0], "<u2").tolist()
    assert found == Tokenizer.from_str(rules).encode(text, add_special_tokens=False).ids
    assert len(words.known) == len(names) + len(signs)
