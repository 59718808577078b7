"""Token ids of whole texts by byte-pair merges, and texts of token ids.

Merging a word pair by pair takes time that grows with the square of its length.
Here a word is cut into the longest tokens that fit, found by an Aho-Corasick
automaton, and a token is kept only if merging would have left it and its left
neighbour apart. Where no token fits, the last one is shortened. The result is
the same as that of the merges, in time that grows with the word's length.

Decoding joins the tokens' bytes, which lie one after the other in one table.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from watchkit.llm.storage import small_parts
from watchkit.llm.tokens import byte_of_character, packed, tokenizer_definition
from watchkit.runtime import read_table

#: Below this character, case, composition and kind are the same in all Unicode versions and libraries.
SETTLED_CHARACTERS = "\u0370"
#: Everything else, and separators that regular expressions of different libraries disagree on.
UNSETTLED = re.compile("[^\0-\x1b -\u036f]")
#: Words and token pairs a worker remembers at most.
REMEMBERED = 100_000
#: Tokens decoded at a time.
DECODED_TOGETHER = 1 << 16
NEVER = 1 << 40


def of_kind(kind: str) -> str:
    """All settled characters whose Unicode category starts with ``kind``, for a regular expression."""
    return "".join(re.escape(chr(i)) for i in range(ord(SETTLED_CHARACTERS)) if unicodedata.category(chr(i))[0] == kind)


class Merges:
    """The merges of a vocabulary, with tokens spelled as one character per byte.

    The last byte of a word is a character of its own kind if the vocabulary
    marks word ends.
    """

    def __init__(self, model: dict):
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = [vocab[a + b] for a, b in pairs]
        if made != sorted(set(made)):
            raise ValueError("tokens must be numbered in the order of their merges")
        self.last = 256 if end else 0
        self.spelled = {}
        for character, byte in byte_of_character().items():
            self.spelled[vocab[character]] = chr(byte)
            if end:
                self.spelled[vocab[character + end]] = chr(byte + self.last)
        #: Merge number of each token, -1 for single bytes, and the two parts of each merged token.
        self.rank, self.parts, self.joined = dict.fromkeys(self.spelled, -1), {}, {}
        for rank, (token, (a, b)) in enumerate(zip(made, pairs)):
            left, right = vocab[a], vocab[b]
            self.rank[token], self.parts[token], self.joined[left, right] = rank, (left, right), rank
            self.spelled[token] = self.spelled[left] + self.spelled[right]
        ids = {text: token for token, text in self.spelled.items()}
        #: The longest other token that each token starts with.
        self.shorter = {
            token: next((ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in ids), None) for text, token in ids.items()
        }
        self.size = {token: len(text) for token, text in self.spelled.items()}
        self.finder = ahocorasick.Automaton()
        for text, token in ids.items():
            self.finder.add_word(text, token)
        self.finder.make_automaton()
        self.known_pairs: dict[int, bool] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two neighbours gives these two tokens again.

        Their merges are undone from the last to the first. While two parts face
        each other, they must not merge before one of them becomes a longer part;
        of equal merges the left one comes first.
        """
        pair, left_until, right_until = left << 32 | right, NEVER, NEVER
        apart = True
        while True:
            merge = self.joined.get((left, right), NEVER)
            if merge < left_until and merge <= right_until and merge < NEVER:
                apart = False
                break
            if self.rank[left] > self.rank[right]:
                left_until, left = self.rank[left], self.parts[left][1]
            elif self.rank[right] >= 0:
                right_until, right = self.rank[right], self.parts[right][0]
            else:
                break
        if len(self.known_pairs) >= REMEMBERED:
            self.known_pairs.clear()
        self.known_pairs[pair] = apart
        return apart

    def encode(self, word: bytes) -> bytes:
        """Packed token ids of one word."""
        text = word.decode("latin-1")
        text = text[:-1] + chr(ord(text[-1]) + self.last)
        found, at, last, dead = [], 0, None, set()
        longest = self.finder.iter_long(text)  # the longest token at the start, the longest one after it, and so on
        while at < len(text):
            token = next(longest)[1]
            while True:
                if at + self.size[token] not in dead:
                    if last is None or (apart := self.known_pairs.get(last << 32 | token)):
                        break
                    if apart is None and self.stay_apart(last, token):
                        break
                shorter = self.shorter[token]
                if shorter is None:  # nothing can follow the last token, so no solution cuts the word here
                    dead.add(at)
                    token = found.pop()
                    at -= self.size[token]
                    last = found[-1] if found else None
                else:
                    token = shorter
                longest = None
            found.append(token)
            at, last = at + self.size[token], token
            longest = longest or self.finder.iter_long(text, at)
        return packed(found)


class TextCoder(dict):
    """Encodes texts as the tokenizer library does, and decodes ids; maps words to packed ids."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        self.merges = Merges(spec["model"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens must match texts as they are written")
        self.special = {text: packed([i]) for text, i in special.items()}
        self.cut_special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        self.bytes_of = byte_of_character()

        # Without its vocabulary, the library's tokenizer still normalizes and cuts texts.
        bare = spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []}
        self.library = Tokenizer.from_str(json.dumps(bare))
        self.words = self.word_pattern(spec)

        self.joiner = b" " if spec["decoder"] is None else b""
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {i: t for t, i in special.items()}
        if self.joiner:
            texts = [names.get(i, "").encode() + b" " for i in range(max(names) + 1)]
        elif spec["decoder"]["type"] == "ByteLevel":
            plain = {i: text.encode() for text, i in special.items()}
            texts = [plain.get(i) or bytes(self.bytes_of[c] for c in names.get(i, "")) for i in range(max(names) + 1)]
        else:
            raise ValueError("unknown kind of decoder")
        self.offsets = np.cumsum([0, *map(len, texts)])
        self.texts = np.frombuffer(b"".join(texts), np.uint8)

    def word_pattern(self, spec: dict) -> re.Pattern | None:
        """The words of settled, normalized text, if the tokenizer lower-cases it and drops what is between words."""
        steps = (spec.get("normalizer") or {}).get("normalizers", [])
        cuts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
            return None
        cut, spaces = cuts[0], steps[1]
        if (spaces["pattern"], spaces["content"]) != ({"Regex": r"\s+"}, " ") or (cut["behavior"], cut["invert"]) != ("Removed", True):
            return None
        if cuts[1]["use_regex"] or cuts[1]["add_prefix_space"]:
            return None
        return re.compile(cut["pattern"]["Regex"].replace(r"\p{L}", of_kind("L")).replace(r"\p{N}", of_kind("N")))

    def __missing__(self, word: str) -> bytes:
        ids = self.merges.encode(word.encode())
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def plain_ids(self, text: str) -> bytes:
        """Packed ids of a text without special tokens."""
        if self.words:
            composed = unicodedata.normalize("NFC", text)
            if not UNSETTLED.search(composed):
                return b"".join(map(self.__getitem__, self.words.findall(composed.lower())))
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        words = (bytes(map(self.bytes_of.__getitem__, w)) for w, _ in self.library.pre_tokenizer.pre_tokenize_str(text))
        return b"".join(self[w.decode()] if len(w) < 32 and w.isascii() else self.merges.encode(w) for w in words if w)

    def encode(self, text: str) -> bytes:
        """Packed ids of a text; special tokens written in it become their ids."""
        ids, start = [], 0
        for special in self.cut_special.finditer(text):
            ids += self.plain_ids(text[start : special.start()]), self.special[special[0]]
            start = special.end()
        return b"".join([*ids, self.plain_ids(text[start:])])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, special tokens included."""
        numbers, texts = np.frombuffer(ids, np.uint32), []
        for i in range(0, len(numbers), DECODED_TOGETHER):
            start = self.offsets[numbers[i : i + DECODED_TOGETHER]]
            size = self.offsets[numbers[i : i + DECODED_TOGETHER] + 1] - start
            before = np.cumsum(size) - size
            texts.append(self.texts[np.repeat(start - before, size) + np.arange(size.sum())].tobytes())
        text = b"".join(texts)
        return text[: len(text) - len(self.joiner)].decode(errors="replace")


@lru_cache(maxsize=1)
def text_coder(definition: str) -> TextCoder:
    """The worker's coder, kept between tasks."""
    return TextCoder(definition)


def word_tokenizer() -> str:
    """The tokenizer file with word ends in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    Returns ``doc_id, token_ids, decoded`` with one row per input row.
    ``token_ids`` holds little-endian unsigned 32-bit numbers. A null text
    counts as empty and decodes to an empty text; other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = text_coder(definition.value)
        for batch in small_parts(batches):
            ids = [coder.encode(text.as_py() or "") for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(code, f"doc_id {id_type}, token_ids binary, decoded string")


def document_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and decoded text, to compare tokenized copies of a corpus."""
    coded = encode_and_decode(read_table(spark, data_dir, "documents"), word_tokenizer())
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
