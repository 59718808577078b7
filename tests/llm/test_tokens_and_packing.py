from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from watchkit.llm.packing import pack_documents, plan_sequences
from watchkit.llm.tokens import WordEncoder, count_tokens, default_tokenizer, packed, tokenizer_definition


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(odd_docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in count_tokens(odd_docs, path, limit=50).collect():
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len(texts[r.doc_id].encode()), n > 50)


def test_mixed_white_space_encodes_like_the_library():
    encoder, library = WordEncoder(tokenizer_definition(default_tokenizer())), Tokenizer.from_file(default_tokenizer())
    draw = random.Random(3)
    pieces = ["x", "word", "é", "中", " ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u3000", "\u2028", "\x1c", "\x85"]
    texts = ["x\ty ", "a  b\tc", "x y\u2003", "", " ", *("".join(draw.choices(pieces, k=draw.randint(1, 9))) for _ in range(3000))]
    for text in texts:
        assert encoder.ids(text) == packed(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_every_token_is_packed_once(odd_docs):
    library = Tokenizer.from_file(default_tokenizer())
    pieces = pack_documents(odd_docs, default_tokenizer(), capacity=64).toPandas()
    for doc in odd_docs.collect():
        ids = np.array(library.encode(doc.text or "", add_special_tokens=False).ids + [2], "<u4")
        mine = pieces[pieces.doc_id == doc.doc_id].sort_values("piece")
        assert mine["length"].sum() == len(ids) and (mine["length"].iloc[1:] == 64).all()
        for p in mine.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for _, placed in pieces.sort_values("offset").groupby("sequence_id"):
        assert placed["offset"].tolist() == [0, *placed["length"].cumsum()[:-1]] and placed["length"].sum() <= 64


def test_no_documents_give_no_pieces(no_docs):
    assert pack_documents(no_docs, default_tokenizer()).count() == 0


def test_plan_fills_gaps_exactly():
    plan = plan_sequences({7: 2, 3: 2, 5: 2, 4: 1, 2: 2, 1: 2}, 10)
    assert sum(n for _, n in plan) == 4 and sum(n * len(c) for c, n in plan) == 11
