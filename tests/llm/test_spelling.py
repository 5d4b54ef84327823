import random
import re
from collections import Counter

from reelgrid.llm.spelling import gram_dictionary, near_words, spelling_forms, spelling_variants, word_counts

from .helpers import documents, texts


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def changed(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word) + 1), rng.choice("abtioné")
    return rng.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :]])


def made_up_words(seed: int, n: int) -> list[str]:
    """Made-up words of common syllables, with changed copies of words and of changed copies."""
    rng = random.Random(seed)
    found = {"aaaaaa", "aaaaaaa", "ababab", "bababa", "abababa", "ßßßßßß"}
    while len(found) < n:
        word = "".join(rng.choice(["ti", "on", "er", "the", "an", "lo", "é", "sch", "a"]) for _ in range(rng.randrange(3, 8)))
        if rng.random() < 0.5:
            word = changed(rng, rng.choice(sorted(found)[:400]))
        if len(word) >= 6:
            found.add(word)
    return sorted(found)


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (n, form[w], form[w] and counts[form[w]], len(near[w]), root(w)) for w, n in counts.items()}


def found(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.n, r.form, r.form_n, r.n_near, r.root) for r in rows}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    counts = {w: 5 ** rng.randrange(1, 7) for w in made_up_words(1, 2500)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    assert len(gram_dictionary(words)) > 50
    want = expected(counts)
    assert sum(w[1] is not None for w in want.values()) > 200 and any(w[1] != w[4] for w in want.values() if w[1])
    assert found(spelling_variants(words)) == want


def test_words_of_whole_documents(spark):
    rows = texts() + ["Example, EXAMPLE example\tÉxample éxample-example example2example"] * 5 + ["exmple " * 7 + "short"] + ["Äpfel-Übung " * 6]
    plain = Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    counts = {w: n for w, n in plain.items() if len(w) >= 6 and n >= 5}
    assert counts["example"] == 30 and "Éxample" in counts and "éxample" in counts
    assert {r.word: r.n for r in word_counts(documents(spark, rows)).collect()} == counts
    assert found(spelling_forms(documents(spark, rows))) == expected(counts)


def test_tables_without_words(spark):
    for docs in (documents(spark).where("false"), documents(spark, [None, "", "one two"])):
        assert spelling_forms(docs).count() == 0
    assert near_words(spark.createDataFrame([("single", 5)], "word string, n long")).count() == 0


def test_words_are_compared_without_a_broadcast(spark):
    # The words take little space, but the table of their frames is many times larger.
    words = spark.createDataFrame([(w, 5) for w in made_up_words(3, 200)], "word string, n long")
    plan = near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
