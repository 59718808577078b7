"""Token ids and decoded texts equal those of the tokenizer library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from watchkit.llm import bpe
from watchkit.llm.tokens import packed, tokenizer_definition

#: Letters with and without case or accents to compose, rare separators, and strings that look like special tokens.
PIECES = [*"aaabbcethinABÀéßİΣσςĀ \n\t\x1c\x85'123²½.,!<>|/w=", "̀", "́", "the", "ing", "'s", "'ll", "中文", "😀", "<|endoftext|>", "</w>", "　", "한국"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_random_texts_encode_like_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    coder, library = bpe.TextCoder(tokenizer_definition(path)), Tokenizer.from_file(path)
    draw = random.Random(1)
    for _ in range(5000):
        text = "".join(draw.choices(PIECES, k=draw.randint(0, 25)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text) == packed(ids), repr(text)
        assert coder.decode(packed(ids)) == library.decode(ids, skip_special_tokens=False), repr(text)


def test_long_words_are_cut_as_merging_cuts_them():
    coder = bpe.TextCoder(tokenizer_definition(bpe.word_tokenizer()))
    library = Tokenizer.from_file(bpe.word_tokenizer())
    draw = random.Random(2)
    for alphabet in ("a", "ab", "aeinst", "=-", "é"):
        word = "".join(draw.choices(alphabet, k=3000))
        assert coder.encode(word) == packed(library.encode(word, add_special_tokens=False).ids)


def test_odd_documents(odd_docs, no_docs):
    library = Tokenizer.from_file(bpe.word_tokenizer())
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    found = bpe.encode_and_decode(odd_docs, bpe.word_tokenizer()).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert bytes(r.token_ids) == packed(ids) and r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(no_docs, bpe.word_tokenizer()).count() == 0


def test_digests(spark, sf0001):
    library = Tokenizer.from_file(bpe.word_tokenizer())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = bpe.document_codes(spark, sf0001).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x).hexdigest() for x in (packed(ids), decoded.encode())]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]
