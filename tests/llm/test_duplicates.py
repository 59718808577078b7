from __future__ import annotations

import random
import re

from watchkit.llm import repeats, similarity
from watchkit.llm.repeats import cut_repeats, without_repeats
from watchkit.llm.similarity import drop_similar, similar_groups


def brute_repeats(texts: dict[int, str | None]) -> dict[int, bytes]:
    seen, kept = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(string)
        kept[i] = bytes(b for b, g in zip(data, gone) if not g)
    return kept


def test_repeats_equal_brute_force(spark, odd_docs):
    draw = random.Random(4)
    sources = ["".join(draw.choice("abcdé ") for _ in range(400)) for _ in range(4)]
    made = {r.doc_id: r.text for r in odd_docs.collect() if len(r.text or "") < 5000}
    for i in range(100, 160):
        cuts = [(draw.choice(sources), draw.randint(0, 250), draw.randint(60, 220)) for _ in range(draw.randint(0, 4))]
        made[i] = "".join(s[a : a + n] + draw.choice(["", "x", "yy "]) for s, a, n in cuts)
    docs = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    found = {r.row.doc_id: bytes(r.kept) for r in without_repeats(docs).collect()}
    assert found == brute_repeats(made)


def test_common_passages_are_not_gathered_in_one_task(spark, monkeypatch):
    draw = random.Random(5)
    letters = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    passage, most, sort = letters(120), 10, repeats.shared_strings
    made = {i: letters(90) + passage[: draw.randint(90, 120)] + letters(90) for i in range(80)}

    def watched(batches):
        held = list(batches)
        families = [f for b in held for f in b.column("family").to_pylist()]
        assert all(families.count(f) <= most for f in set(families))
        yield from sort(iter(held))

    monkeypatch.setattr(repeats, "MOST_SORTED", most, raising=False)
    monkeypatch.setattr(repeats, "shared_strings", watched)
    docs = spark.createDataFrame(list(made.items()), "doc_id long, text string").repartition(4)
    found = {r.row.doc_id: bytes(r.kept) for r in without_repeats(docs).collect()}
    assert found == brute_repeats(made)


def test_cutting_keeps_all_rows_and_columns(odd_docs, no_docs):
    kept = cut_repeats(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert cut_repeats(no_docs).count() == 0


def shingles(text: str | None) -> frozenset[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_groups_equal_brute_force(spark):
    draw = random.Random(9)
    base = [[f"w{draw.randint(0, 400)}" for _ in range(80)] for _ in range(3)]
    texts = {0: None, 1: "", 2: "a b", 3: "A  B", 4: "a b c"}
    for i in range(5, 60):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(80)] = f"new{draw.randint(0, 9)}"
        texts[i] = " ".join(words)
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in texts):
            break
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = similar_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in texts}


def test_one_of_each_group_stays(odd_docs, no_docs):
    assert sorted(r.doc_id for r in drop_similar(odd_docs).collect()) == [0, 1, 2, 3, 4, 7, 8, 9, 10]
    assert similar_groups(no_docs).count() == 0


def test_shortened_shingles_lose_no_link(spark, monkeypatch):
    draw = random.Random(8)
    words = [f"w{draw.randint(0, 10**6)}" for _ in range(400)]
    texts = [" ".join(words[i : i + 40] + ([f"end{n}"] if n else [])) for i in range(0, 400, 40) for n in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(similarity, "SHINGLE_BITS", 26)  # as few as the filter looks at
    assert {r.doc_id: r.component_id for r in similar_groups(docs).collect()} == {i: i // 3 * 3 for i in range(30)}


def test_index_entries_are_shuffled_once(spark):
    rows = [(1, 10, 5, 9, 3), (1, 11, 5, 8, 1), (1, 11, 5, 8, 1), (1, 12, 4, 7, 2), (2, 10, 5, 9, 3)]
    entries = spark.createDataFrame(rows, "shingle long, set_id long, rest long, n long, place long")
    met = similarity.met_hubs(entries)
    assert sorted(map(tuple, met.collect())) == [(1, 10, 5, 9, 11, 8, 3), (1, 12, 4, 7, 11, 8, 3)]
    assert met._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    assert met._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange") == 1
