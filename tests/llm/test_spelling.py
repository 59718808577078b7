"""Near words, forms and roots equal a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

from watchkit.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_forms(texts: list[str | None]) -> dict[str, tuple]:
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    n = {w: c for w, c in Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t or "")) if len(w) >= 5).items() if c >= 3}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    found = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        found[w] = (form.get(w), root, n[w], len(near[w]), n.get(form.get(w)))
    return found


def made_up_texts() -> list[str | None]:
    draw = random.Random(8)
    words = ["".join(draw.choices("abcé", k=draw.randint(4, 9))) for _ in range(120)] + ["Straße", "ÀÉÎõü", "naïveté", "a" * 400, "a" * 399 + "b", "a" * 401]
    texts: list[str | None] = [None, "", "12 -- 34", "word"]
    for _ in range(900):
        word = words[min(int(draw.expovariate(0.05)), len(words) - 1)]
        at = draw.randrange(len(word))
        edited = draw.choice([word, word, word.upper(), word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1 :]])
        texts.append(f"{edited} {edited},{word}7{word}")
    return texts


def rows(df) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_forms_equal_brute_force(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    want = brute_forms(texts)
    assert len(want) > 100 and any(root not in (w, form) for w, (form, root, *_) in want.items())
    assert rows(spelling.spelling_forms(docs)) == want
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 3)  # groups cut into many blocks
    assert rows(spelling.spelling_forms(docs)) == want


def test_blocks_are_compared_in_parts(monkeypatch):
    monkeypatch.setattr(spelling, "CELLS", 8)
    words = [w.encode() for w in ("abcde", "abcdf", "abcxe", "abcdef", "xbcde", "abcd")]
    pairs = {(int(a), int(b)) for i, j in spelling.near_pairs(words[:5], words[:5], 5, True) for a, b in zip(i, j)}
    assert pairs == {(0, 1), (1, 0), (0, 2), (2, 0), (0, 3), (3, 0), (1, 3), (3, 1)}


def test_texts_without_words(no_docs, odd_docs):
    assert spelling.spelling_forms(no_docs).count() == 0
    assert spelling.spelling_forms(odd_docs.where("text is null")).count() == 0
