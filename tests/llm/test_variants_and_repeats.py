"""Spelling variants, runs of repeated words and SimHash near copies against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import xxhash

from restock.llm import periodic_runs, simhash, spelling

WORD = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_docs(spark, texts):
    """Null and repeated ids, and extra columns whose names an operator might use itself."""
    rows = [(i if i != 3 else None, t, i, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, node long, `row` string")


# Runs of repeated words.

def slow_runs(words):
    """Every stretch that repeats with a period, smallest periods first; multiples of a period found before are left out."""
    found = []
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            size = j - i + p
            if size >= max(6, 4 * p) and not any(s <= i and i + size <= s + n and p % q == 0 for s, n, q in found):
                found.append((i, size, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_a_slow_search():
    pick = random.Random(5)
    for _ in range(1500):
        words = [pick.randrange(pick.choice([1, 2, 3, 6])) for _ in range(pick.randrange(50))]
        if len(words) > 10 and pick.random() < 0.6:
            start, period = pick.randrange(len(words)), pick.randrange(1, 9)
            words = [w if i < start else words[start + (i - start) % period] if start + (i - start) % period < len(words) else w
                     for i, w in enumerate(words)]
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == slow_runs(words)


def test_longest_extensions_equal_a_comparison_symbol_by_symbol():
    pick = np.random.default_rng(2)
    text = pick.integers(1, 3, 200)
    tree = periodic_runs.SuffixTree(text.tolist())
    a, b = pick.integers(0, 200, 500), pick.integers(0, 200, 500)
    a, b = a[a != b], b[a != b]
    slow = [next((k for k in range(200) if max(x, y) + k >= 200 or text[x + k] != text[y + k])) for x, y in zip(a, b)]
    assert tree.extension(a, b).tolist() == slow


REPEATED = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "x a b a b a b a b y", "a b a b a b a b c c c c c c",
            "go  go\ngo\tgo go go", "stop " * 5000, "Ü ü " * 4]


def test_collapsed_texts(spark):
    got = periodic_runs.collapse_runs(made_up_docs(spark, REPEATED)).toPandas()
    assert len(got) == len(REPEATED) + 1 and set(got["row"]) == {"kept"}
    for text, runs, longest, collapsed in zip(got["text"], got["runs"], got["longest_run"], got["collapsed"]):
        words = re.findall(WORD, text or "")
        want = slow_runs(words) if len(words) < 1000 else [(0, 5000, 1)]
        assert [tuple(r) for r in runs] == want
        best = max(want, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        assert best is None and longest is None or tuple(longest) == best
        dropped = {i for s, n, p in want for i in range(s + p, s + n)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.collapse_runs(made_up_docs(spark, REPEATED).limit(0)).count() == 0


# SimHash near copies.

def slow_print(text):
    words = re.findall(WORD, lower(text))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def slow_groups(prints):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def near_copies():
    pick = random.Random(3)
    base = [f"w{pick.randrange(900)}" for _ in range(400)]
    texts = [None, "", "one", "One two", "one two", "ÄB c d", "äb c d"]
    for _ in range(60):
        copy = list(base)
        for _ in range(pick.randrange(4)):
            copy[pick.randrange(400)] = "other"
        texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("group", [2048, 24])
def test_near_copies_equal_a_comparison_of_all_pairs(spark, group):
    """Also when groups are dealt out again."""
    texts = near_copies()
    got = simhash.link_near_copies(made_up_docs(spark, texts), group=group).toPandas()
    assert len(got) == len(texts) + 1 and set(got["row"]) == {"kept"}
    prints = [slow_print(t) for t in texts]
    groups = slow_groups(prints)
    assert 5 < len(set(groups)) < len(texts)
    at = got["node"].astype(int)
    assert got["fingerprint"].tolist() == [f"{prints[i]:016x}" for i in at]
    ids = {g: min(i for i, other in enumerate(groups) if other == g and i != 3) if groups.count(g) > 1 or g != 3 else None for g in set(groups)}
    for i, component in zip(at, got["component_id"]):
        assert ids[groups[i]] is None and component != component or component == ids[groups[i]]
    assert simhash.link_near_copies(made_up_docs(spark, texts).limit(0)).count() == 0


def test_index_finds_all_pairs_within_a_group():
    pick = np.random.default_rng(4)
    for size in (1, 2, 9, 70, 300):
        prints = np.unique(pick.integers(0, 4, size, np.uint64) ^ (np.uint64(1) << pick.integers(0, 64, size, np.uint64))
                           ^ (np.uint64(1) << pick.integers(0, 64, size, np.uint64)))
        prints = prints[np.argsort(simhash.gray_rank(prints))]
        a, b = simhash._linked_pairs(prints, 3)
        slow = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3, 1))
        assert sorted(zip(a, b)) == sorted(map(tuple, slow))


# Spelling variants.

def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spellings_equal_a_comparison_of_all_words(spark):
    pick = random.Random(8)
    # Words made up for the test: each next one is much more common and one letter apart, so forms lead on.
    chain = ["galerie", "gallerie", "gallerié", "galerié"]
    texts = [" ".join([w.upper() if i % 2 and w.isascii() else w] * 5 ** (i + 1)) for i, w in enumerate(chain)]
    for _ in range(300):
        word = list(pick.choice(["banana", "letters", "naïveté", "x" * 70, "mississippi"]))
        if pick.random() < 0.5:
            word[pick.randrange(len(word))] = pick.choice(["a", "", "z", "é", "÷"])
        texts.append("\n".join(["".join(word)] * pick.randrange(1, 12)) + " short, 1234567")
    texts += [None, "", "Привет привет"]
    counts = Counter(lower(w) for t in [*texts, texts[0]] for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    want, forms = set(), {}
    for word, n in counts.items():
        around = [other for other in counts if near(word, other)]
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None, len(around)
    for word, n in counts.items():
        form, around = forms[word]
        root = word
        while forms[root][0]:
            root = forms[root][0]
        want.add((word, form, root, n, around, counts.get(form)))
    got = {tuple(r) for r in spelling.group_spellings(made_up_docs(spark, texts)).collect()}
    assert got == want and any(r[1] and r[1] != r[2] for r in got)
    assert spelling.group_spellings(made_up_docs(spark, texts).limit(0)).count() == 0


def test_full_filters_only_add_work(spark, monkeypatch):
    """With filters far too small for the vocabulary, nearly every edit is looked up, with the same result."""
    docs = made_up_docs(spark, ["wordly worldly worldli wordli singel single " * 6, "worldly single " * 40])
    full = sorted(spelling.group_spellings(docs).collect())
    monkeypatch.setattr(spelling, "FILTER_BYTES", 8)
    assert sorted(spelling.group_spellings(docs).collect()) == full
