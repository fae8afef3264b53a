"""Corpus operators against brute-force versions, on rows built here and on the small documents."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from restock.llm import decontamination, exact_dedup, language_id, line_dedup, mixing, queries, sharding, url_filter

# Texts made up for the tests, odd ones included.
ODD_TEXTS = [None, "", " \n\t", "a", "A", "é É ß", "same text", "same text", "SAME text", "x" * 70, "x" * 70 + "y",
             "x" * 70, "word " * 30000, "word " * 30000, "word " * 29999 + "work ", "\u0000 zero", "🙂 emoji 🙂"]


def odd_docs(spark):
    """Null ids, repeated rows, and an extra column whose name an operator might use itself."""
    rows = [(i if i != 3 else None, t, "en" if i % 2 else None, None if i == 5 else f"s{i % 3}", i, "kept")
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[6], rows[6]], "doc_id long, text string, lang string, source string, number long, `row` string")


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "documents.parquet")).toPandas()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("rows", [1, 2, 3, 40, 257, 5000])
def test_shuffle_is_a_permutation_with_an_inverse(rows):
    places = sharding.shuffled_position(np.arange(rows), rows, seed=7)
    assert sorted(places) == list(range(rows))
    assert (sharding.original_position(places, rows, seed=7) == np.arange(rows)).all()


def test_shards_are_even_gapless_and_reproducible(spark, small_dir):
    got = queries.document_shards(spark, small_dir).toPandas()
    sizes = got.groupby("shard")["slot"].agg(["count", "min", "max"])
    assert len(sizes) == 40 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all()
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).repartition(5)
    again = sharding.shard_rows(docs, 40, [F.col("doc_id")]).toPandas().set_index("doc_id")
    assert (again.loc[got["doc_id"], "shard"].to_numpy() == got["shard"].to_numpy()).all()


def test_shards_of_odd_rows(spark):
    got = sharding.shard_rows(odd_docs(spark), 4, [F.col("doc_id")]).toPandas()
    assert len(got) == len(ODD_TEXTS) + 2 and set(got["row"]) == {"kept"}
    assert not got.duplicated(["shard", "slot"]).any()
    assert sharding.shard_rows(odd_docs(spark).limit(0), 4, [F.col("doc_id")]).count() == 0


def plain_verdict(url, rules):
    found = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(found[2]), found[3]) if found else ("", "")
    fits = []
    for rule in rules:
        name, slash, rest = rule.pattern.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + rest):
            fits.append(rule)
    best = max(fits, key=lambda r: len(r.pattern), default=None)
    return host, path, best and best.pattern, best.verdict if best else "allow"


def test_url_rules(spark, small_dir):
    urls = [None, "", "no scheme", "http://", "HTTP://Example.ORG/es/1", "http://example.org", "http://badexample.org/es/",
            "http://a.com/x.example.org/es/1", "http://org/", "x://example.org/en/12?x=/es/", "http://example.org/en/2",
            "http://a.b.com/de/" + "x" * 5000, "http://com/fr/#a", "http://é.com/de/é", "a://b://example.org/es/"]
    many = [*queries.URL_RULES, *[url_filter.UrlRule(f"host{i}.com/", "block") for i in range(60)]]
    urls += ["http://host59.com/fr/", "http://host7.com/", "http://host77.com/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for row in url_filter.filter_urls(pages, many).collect():
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == plain_verdict(urls[row["page_id"]], many), urls[row["page_id"]]
    table = {r["page_id"]: r["url"] for r in spark.read.parquet(os.path.join(small_dir, "pages.parquet")).collect()}
    got = queries.page_verdicts(spark, small_dir).collect()
    assert len(got) == len(table)
    assert all(tuple(r)[1:] == plain_verdict(table[r["page_id"]], queries.URL_RULES) for r in got)
    assert url_filter.filter_urls(pages.limit(0), []).count() == 0


def test_equal_texts(spark, small_dir, documents):
    groups = defaultdict(list)
    for doc_id, text in zip(documents["doc_id"], documents["text"]):
        groups[lower(text)].append(doc_id)
    wanted = {d: (max(g), len(g), d == max(g)) for g in groups.values() for d in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in queries.equal_documents(spark, small_dir).collect()}
    assert got == wanted


def test_equal_texts_of_odd_rows(spark):
    rows = exact_dedup.group_equal_texts(odd_docs(spark)).toPandas()
    sizes = Counter(t or "" for t in [*ODD_TEXTS, "same text", "same text"])
    assert sorted(rows["group_size"]) == sorted(n for n in sizes.values() for _ in range(n))
    assert rows["kept"].sum() == len(sizes) and set(rows["row"]) == {"kept"}
    assert exact_dedup.group_equal_texts(odd_docs(spark).limit(0)).count() == 0


def test_languages(spark, small_dir, documents):
    got = queries.document_languages(spark, os.path.join(os.path.dirname(small_dir), "sf0.01")).toPandas()
    truth = spark.read.parquet(os.path.join(os.path.dirname(small_dir), "sf0.01", "documents.parquet")).toPandas().set_index("doc_id")["lang"]
    assert (got["held_out"] == [zlib.crc32(str(d).encode()) % 5 == 0 for d in got["doc_id"]]).all()
    unseen = got[got["held_out"]]
    assert (unseen["lang_pred"].to_numpy() == truth.loc[unseen["doc_id"]].to_numpy()).mean() > 0.95
    odd = odd_docs(spark)
    judged = language_id.identify_language(odd, language_id.train(odd)).toPandas()
    letters = judged["text"].map(lambda t: any(c.isalpha() for c in t or ""))
    assert ((judged["lang_pred"] != "und") == letters).all() and judged["score"].between(0, 1).all()
    nothing = language_id.train(odd.limit(0))
    assert {r["lang_pred"] for r in language_id.identify_language(odd, nothing).collect()} == {"und"}


def plain_hits(texts, items, window=13):
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t)) for i, t in items}
    windows = defaultdict(set)
    for i, w in words.items():
        for at in range(max(1, len(w) - window + 1) if w else 0):
            windows[tuple(w[at:at + window])].add(str(i))
    sizes = {len(w) for w in windows}
    for text in texts:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        hit, found = set(), set()
        for n in sizes:
            for at in range(len(w) - n + 1):
                if names := windows.get(tuple(w[at:at + n])):
                    hit.update(range(at, at + n))
                    found |= names
        yield len(w), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 23, 2000])
def test_benchmark_hits(spark, small_dir, documents, block_bytes):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    bench = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet"))
    bench = bench.unionByName(spark.createDataFrame([(900, "Worthless, the!"), (901, None), (902, " . "), (901, "the of and")], bench.schema))
    items = [tuple(r) for r in bench.select("item_id", "text").collect()]
    items = [(i, t) for i, t in items if t is not None]
    wanted = dict(zip(documents["doc_id"], plain_hits(documents["text"], items)))
    got = decontamination.find_passages(docs, bench, block_bytes=block_bytes).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], list(r["items"])) for r in got} == wanted
    assert any(n for _, n, _ in wanted.values())


def test_cutting_benchmark_passages(spark):
    docs = odd_docs(spark)
    bench = spark.createDataFrame([(1, "Same  TEXT"), (None, "emoji")], "item_id long, text string")
    cut = decontamination.cut_passages(docs, bench).toPandas()
    assert list(cut.columns) == docs.columns and sorted(cut["text"].dropna())[:1] == [""]
    assert not cut["text"].fillna("").str.contains("same|emoji", case=False).any() and len(cut) == docs.count()
    kept = decontamination.drop_contaminated(docs, bench).toPandas()
    assert len(kept) == docs.count() - 6 and list(kept.columns) == docs.columns
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == docs.count()


def test_source_mix(spark, small_dir):
    docs = spark.read.parquet(os.path.join(os.path.dirname(small_dir), "sf0.01", "documents.parquet")).toPandas()
    got = queries.source_mix(spark, os.path.join(os.path.dirname(small_dir), "sf0.01")).toPandas().merge(docs[["doc_id", "source", "text"]], on="doc_id")
    assert len(got) == len(docs)
    assert (got["size"] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in got["text"]]).all()
    sizes = got.groupby("source", dropna=False)["size"].sum()
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes.index, key=lambda s: (s is None or s != s, s)))}
    targets, free, left = {}, dict(weight), float(sizes.sum())
    while over := [s for s in free if left * free[s] / sum(free.values()) > 3 * sizes[s]]:
        for s in over:
            targets[s] = 3.0 * sizes[s]
            del free[s]
        left = sizes.sum() - sum(targets.values())
    targets |= {s: left * w / sum(free.values()) for s, w in free.items()}
    for s, part in got.groupby("source"):
        assert part["target"].iloc[0] == pytest.approx(targets[s])
        gap = targets[s] - part["taken"].sum()
        left_out = part.loc[(part["copies"] == targets[s] // sizes[s]) & (part["size"] > 0), "size"]
        assert 0 <= gap + 1e-6 and gap <= max(1, left_out.min())  # no document that was left out would still fit
    assert (got["taken"] <= 3 * got["size"]).all()


def test_longer_documents_are_more_likely_in_the_mix(spark):
    rows = spark.range(8000).select("id", F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"),
                                    F.when(F.col("id") % 4 < 2, 10).otherwise(100).cast("long").alias("words"))
    planned = mixing.plan_copies(rows, F.col("words"), F.col("id"), weights=(1, 3)).where("source = 'a'").toPandas()
    rates = planned.groupby("words")["copies"].mean()
    # Half of the words are wanted: 0.5 + 0.25 * (size - typical size) / 100.
    assert rates[10] == pytest.approx(0.295, abs=0.05) and rates[100] == pytest.approx(0.52, abs=0.05)
    assert 0 <= planned["target"].iloc[0] - (planned["words"] * planned["copies"]).sum() < 10


def test_mix_of_odd_rows(spark):
    docs = odd_docs(spark)
    mixed = mixing.mix(docs, mixing.word_count(F.col("text")), F.xxhash64("doc_id", "text"))
    assert mixed.columns == docs.columns and set(mixed.select("row").distinct().toPandas()["row"]) <= {"kept"}
    assert mixing.mix(docs.limit(0), mixing.word_count(F.col("text")), F.col("doc_id")).count() == 0


def plain_runs(docs, least):
    """Texts without later copies of line runs; every run of every length is compared."""
    seen, out = {}, {}
    for doc_id, text in docs:
        for at, length, run in runs_of(text, least):
            seen.setdefault(run, (doc_id, at))
    for doc_id, text in docs:
        gone = set()
        lines = [i for i, x in enumerate(text.split("\n")) if x.strip()]
        for at, length, run in runs_of(text, least):
            if seen[run] != (doc_id, at):
                gone.update(range(lines[at], lines[at + length - 1] + 1))
        out[doc_id] = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
    return out


def runs_of(text, least):
    lines = [x for x in text.split("\n") if x.strip()]
    for at in range(len(lines)):
        for end in range(at + 1, min(len(lines), at + 60) + 1):
            if sum(len(x.split()) for x in lines[at:end]) >= least:
                yield at, end - at, tuple(lines[at:end])


def test_repeated_line_runs(spark):
    rng = np.random.default_rng(3)
    passages = [[" ".join(f"w{rng.integers(9)}" for _ in range(rng.integers(1, 9))) for _ in range(rng.integers(1, 12))] for _ in range(6)]
    docs = []
    for i in range(40):
        lines = []
        for _ in range(rng.integers(1, 5)):
            passage = passages[rng.integers(6)]
            lines += passage[rng.integers(len(passage)):] + [f"own {i} {rng.integers(99)}", ""][:rng.integers(3)]
        docs.append((i, "\n".join(lines)))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_runs(df, min_words=12).collect()}
    assert got == plain_runs(docs, 12)


def test_repeated_runs_of_odd_rows(spark):
    docs = odd_docs(spark)
    got = line_dedup.remove_repeated_runs(docs).toPandas()
    assert len(got) == docs.count() and got["text"].isna().sum() == 1 and (got["removed_lines"] > 0).sum() == 1
    assert line_dedup.remove_repeated_runs(docs.limit(0)).count() == 0


def plain_components(docs, words=4, percent=85):
    sets, ids = {}, {}
    for doc_id, text in docs:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", lower(text)) if x]
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
        ids[doc_id] = doc_id
    def root(x):
        while ids[x] != x:
            x = ids[x]
        return x
    postings = defaultdict(list)
    for d, s in sets.items():
        for g in s:
            postings[g].append(d)
    for a, b in {(a, b) for p in postings.values() for a in p for b in p if a < b}:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            ids[y] = x
    return {d: (len(s), root(d)) for d, s in sets.items()}


def test_similar_documents(spark, small_dir, documents):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in queries.similar_documents(spark, small_dir).collect()}
    assert got == plain_components(zip(documents["doc_id"], documents["text"]))


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_similar_texts_near_the_limit(spark, words, percent):
    rng = np.random.default_rng(5)
    base = [[f"t{rng.integers(10 ** 6)}" for _ in range(120)] for _ in range(4)]
    docs = [(100, None), (101, ""), (102, "one two"), (103, "ONE  two"), (104, "one two three"), (105, " \n")]
    for i in range(90):  # chains of edits, so that similar neighbours lead to dissimilar ends
        text = base[i % 4]
        for _ in range(rng.integers(1, 4)):
            text[rng.integers(len(text))] = f"e{rng.integers(10 ** 6)}"
        docs.append((i, " ".join(text)))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    from restock.llm import ngram_join
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.link_similar(df, words=words, percent=percent).collect()}
    assert got == plain_components(docs, words, percent)
    odd = ngram_join.link_similar(odd_docs(spark), words=words, percent=percent).toPandas()
    assert len(odd) == len(ODD_TEXTS) + 2 and set(odd["row"]) == {"kept"}
    assert ngram_join.link_similar(df.limit(0)).count() == 0


def test_sets_beside_a_crowded_hub_meet_in_blocks(spark, monkeypatch):
    from restock.llm import ngram_join

    monkeypatch.setattr(ngram_join, "BLOCK", 200)
    # Made up for the test: variants of one text, each with two other words.
    texts = {i: " ".join(f"new{i}" if k in (i % 37, (i * 7) % 41) else f"w{k}" for k in range(60)) for i in range(60)}
    grams = {i: ngram_join.shingle_hashes(t, 4) for i, t in texts.items()}
    common = {(a, b): len(np.intersect1d(grams[a], grams[b])) for a in grams for b in grams}
    sets = spark.createDataFrame([(i, bytearray(ngram_join._packed(g))) for i, g in grams.items()], "node long, grams binary")
    apart = spark.createDataFrame([(0, i, i, len(grams[i]), common[i, 0]) for i in grams if i], "hub long, node long, label long, size long, overlap long")
    got = sorted((min(r), max(r)) for r in ngram_join._links_beside_hubs(apart, sets, 75).collect())
    want = sorted(p for p, n in common.items() if 0 < p[0] < p[1] and 100 * n >= 75 * (len(grams[p[0]]) + len(grams[p[1]]) - n))
    assert want and len(want) < 59 * 58 // 2 and got == want


def test_sets_that_share_single_passages_are_not_compared_in_full(spark, monkeypatch):
    from restock.llm import ngram_join

    compared = []
    links = ngram_join._links_beside_hubs
    monkeypatch.setattr(ngram_join, "_links_beside_hubs", lambda apart, *rest: compared.append(apart.count()) or links(apart, *rest))
    # Made up for the test: every two of the documents have one passage in common, and the last is nearly a copy of the first.
    docs = [(i, " ".join(f"p{min(i, j)}q{max(i, j)}w{k}" for j in range(12) if j != i for k in range(40))) for i in range(12)]
    docs.append((12, docs[0][1] + " and three more words"))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.link_similar(df, words=4, percent=85).collect()}
    assert got == plain_components(docs) and got[12][1] == 0
    assert compared == [0]


def test_corpus_keeps_no_copy_with_a_fifth_more_text(spark, tmp_path):
    import corpus_pipeline
    # Texts made up for this test.
    text = " ".join(f"w{i}" for i in range(204))
    rows = [(1, text), (2, text + "".join(f" more{i}" for i in range(40))), (3, " ".join(f"v{i}" for i in range(204)))]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "documents"))
    kept = corpus_pipeline.drop_similar(spark, spark.read.parquet(str(tmp_path / "documents")), str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_similar_rows_stay_told_apart_when_files_are_dealt_out_anew(spark, tmp_path):
    from restock.llm import ngram_join
    # Texts made up for this test: every third document has a copy.
    rows = [(i, " ".join(f"d{i - i % 3 // 2}w{j}" for j in range(30))) for i in range(48)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(12, "doc_id").write.parquet(str(tmp_path / "docs"))
    spread = {"spark.sql.files.maxPartitionBytes": "1k", "spark.sql.files.openCostInBytes": "1k"}
    before = {k: spark.conf.get(k) for k in spread}
    kept = ngram_join.keep_one_of_each_group(spark.read.parquet(str(tmp_path / "docs")))
    try:
        for k, v in spread.items():
            spark.conf.set(k, v)
        texts = [r["text"] for r in kept.collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(texts) == sorted({t for _, t in rows})


def test_toxicity_chain(spark, small_dir):
    from restock.llm import toxicity
    base = os.path.join(os.path.dirname(small_dir), "sf0.1")
    docs, labels = [spark.read.parquet(os.path.join(base, f"{t}.parquet")) for t in ("documents", "labels")]
    learnt, unseen = labels.where("doc_id % 4 > 0"), labels.where("doc_id % 4 = 0")
    categories = queries.TOXICITY_CATEGORIES
    chain = toxicity.train_chain(docs, learnt, categories)
    got = toxicity.score_toxicity(docs.select("doc_id", "text"), chain).join(unseen.withColumnRenamed("toxic", "truth"), "doc_id").toPandas()
    assert got.loc[got["truth"] == 1, "toxic"].mean() > 0.9 and got.loc[got["truth"] == 0, "toxic"].mean() < 0.01
    odd = odd_docs(spark)
    judged = toxicity.score_toxicity(odd, chain).toPandas()
    assert len(judged) == odd.count() and not judged["toxic"].any()
    nothing = toxicity.train_chain(docs, labels.limit(0), categories)
    assert not toxicity.score_toxicity(odd, nothing).toPandas()["toxic"].any()


def luhn(digits):
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_personal_data(text):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15),
    }
    found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, holds)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text or "") if holds(m[0])]
    return [s for _, _, s in sorted(found)]


def test_personal_data(spark, small_dir):
    from restock.llm import personal_data as pii
    # Addresses, numbers and the token are made up for this test.
    texts = [*ODD_TEXTS, "🙂 a@b.example,c.d@e.f.g_h@i.j +1 (555) 555-0100", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4", "4111 1111-1111 1111 4111111111111112",
             "5 4111111111111111", "4111111111111111 ", "x@@y.z a@b", "9" * 5000, "+1" * 50, "a." * 3000, "1 " * 4000,
             'token = "0123456789abcdef0123456789abcdef01234567" and on', "+12 34 56 78 90 12 34 56 78"]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, `row` string")
    docs = spark.read.parquet(os.path.join(os.path.dirname(small_dir), "sf0.01", "documents.parquet")).select("doc_id", "text")
    for table in (df, docs):
        source = {r["doc_id"]: r["text"] for r in table.collect()}
        got = pii.find_personal_data(table).collect()
        assert len(got) == len(source)
        for row in got:
            assert [f"{s['kind']}:{s['start']}:{s['end']}" for s in row["spans"] if s["certain"]] == plain_personal_data(source[row["doc_id"]])
    added = {source[r["doc_id"]][s["start"]:s["end"]] for r in got for s in r["spans"] if not s["certain"]}
    tokens = {m[1] for t in source.values() for m in re.finditer('(?i)token = "([0-9a-f]{40})"', t or "")}
    assert tokens and tokens <= added
    assert pii.find_personal_data(df.limit(0)).count() == 0


def test_pipeline(spark, small_dir):
    """Runs the five stages and looks at what each kept."""
    import corpus_pipeline
    base = os.path.join(os.path.dirname(small_dir), "sf0.01")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    out = corpus_pipeline.run(spark, base)
    assert out.columns == [*docs.columns, "shard", "slot"]
    got = out.toPandas()
    assert 500 < got["doc_id"].nunique() and not got.duplicated(["shard", "slot"]).any()
    assert not got["text"].fillna("").str.contains(r"\b(?:idiot|moron|scum)\b").any()


def test_pipeline_stages_on_odd_rows(spark, small_dir, tmp_path):
    import corpus_pipeline
    for name, rows in (("odd", odd_docs(spark)), ("none", odd_docs(spark).limit(0))):
        rows.write.parquet(str(tmp_path / name / "in"))
        docs = spark.read.parquet(str(tmp_path / name / "in"))
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, small_dir).write.parquet(str(tmp_path / name / str(i)))
            docs = spark.read.parquet(str(tmp_path / name / str(i)))
            assert docs.columns == rows.columns + (["shard", "slot"] if i == 4 else [])
            if i == 1 and name == "odd":  # the texts without words, and one of each group of similar ones
                assert docs.count() == 12


def test_language_scores_depend_on_neither_cuts_nor_neighbours(monkeypatch):
    import numpy as np
    import pandas as pd
    from restock.llm import language_id

    weights = np.random.default_rng(1).normal(size=(1 << language_id.BUCKET_BITS, 3)) / 50
    model = language_id.LanguageModel(["a", "b", "c"], weights, np.zeros(3))
    texts = ["Der Hund", None, "12 34", "le chat noir et le chien" * 9, "", "x", " ΑΣ İ ", "one two  three"]
    alone = [model.predict(pd.Series([t], dtype=object)) for t in texts]
    for piece in (1, 2, 3, 7, 50, 1 << 20):
        monkeypatch.setattr(language_id, "PIECE", piece)
        names, scores = model.predict(pd.Series(texts, dtype=object))
        assert names == [n[0] for n, _ in alone]
        assert np.allclose(scores, [s[0] for _, s in alone], rtol=1e-9)
