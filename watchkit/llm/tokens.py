"""Token counts and token ids by a tokenizer file, with a shortcut for whole tokens.

A byte-level tokenizer cuts a text before it merges anything, and always cuts
before a single space or line break, so words can be encoded one by one.
Vocabulary entries that are proven to encode alone as one token count as one
at once; every other word is merged, once per worker. Texts with any other
white space or with special tokens go to the tokenizer library whole.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from watchkit.llm.storage import small_parts
from watchkit.runtime import read_table

#: The cuts that a byte-level tokenizer makes before merging.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Below this character all Unicode versions agree on what is a letter.
SETTLED_CHARACTERS = "\u0530"
#: Words a worker remembers at most; the frequent ones come early.
REMEMBERED_WORDS = 100_000


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return array("I", ids).tobytes()


def byte_of_character() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def rank_merger(spec: dict) -> tiktoken.Encoding | None:
    """An encoding by token rank, if the vocabulary's ids follow the order of its merges."""
    vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
    made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    special = {t["content"] for t in spec["added_tokens"]}
    tokens = {token: i for token, i in vocab.items() if token not in special}
    if made != sorted(set(made)) or len(tokens) != len(made) + 256:
        return None
    to_byte = byte_of_character()
    ranks = {bytes(to_byte[c] for c in token): i for token, i in tokens.items()}
    return tiktoken.Encoding("ranks", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})


class WordEncoder(dict):
    """Maps a word to the packed token ids of a space and the word.

    A word that starts with a line break stands for the break and the word.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        before = spec.get("pre_tokenizer") or {}
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        byte_level = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not spec.get("normalizer")
            and spec["model"]["type"] == "BPE"
        )
        self.ranks = rank_merger(spec) if byte_level else None
        if self.ranks:
            self.update(self.whole_tokens())

    def whole_tokens(self) -> dict[str, bytes]:
        """Words that, after a space, the tokenizer encodes as exactly one token."""
        decoder = decoders.ByteLevel()
        texts = {decoder.decode([t]): i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        words = [t for t in texts if t[0] == " " and len(t.split()) == 1 and len(t.split()[0]) == len(t) - 1]
        encoded = self.tokenizer.encode_batch(words, add_special_tokens=False)
        return {t[1:]: packed(e.ids) for t, e in zip(words, encoded) if e.ids == [texts[t]]}

    def by_library(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        text = word if word[0] == "\n" else " " + word
        settled = max(word) < SETTLED_CHARACTERS
        ids = packed(self.ranks.encode_ordinary(text)) if settled else self.by_library(text)
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """All token ids of a text, exactly as the tokenizer library gives them."""
        separated_by_one = text.replace("\n", " ").split(" ") == text.split()
        if not self.ranks or not separated_by_one or any(s in text for s in self.special):
            return self.by_library(text)
        # A line break put before the text, one token, makes its first word like any other.
        words = ("\n" + text).replace("\n", " \n").split(" ")
        return b"".join(map(self.__getitem__, words[1:]))[4:]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder, kept between tasks."""
    return WordEncoder(definition)


def tokenizer_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        definition = json.load(f)
    definition["truncation"] = definition["padding"] = None
    return json.dumps(definition)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text.

    Returns ``doc_id, n_bytes, n_tokens, over_limit`` with one row per input
    row; a null text counts as empty, other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in small_parts(batches):
            texts = pc.fill_null(batch.column("text"), "")
            n_tokens = [len(encoder.ids(t.as_py())) // 4 for t in texts]
            n_bytes = pc.binary_length(texts.cast(pa.binary())).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), n_bytes, pa.array(n_tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, to size training runs and find texts over the context limit."""
    return count_tokens(read_table(spark, data_dir, "documents"), default_tokenizer())
