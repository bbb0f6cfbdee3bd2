"""Near-duplicates, benchmark passages, site lines, shards and quality rules against plain Python versions.

All texts here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakeworks.llm import kd_shards, simhash, site_lines, weak_rules, winnowing
from lakeworks.llm.components import connected_components

ODD_TEXTS = [None, "", " \n\t ", "one", "Two words", "É é A a", "x" * 5000, "same same same same same"]


def made_up_texts(seed: int, count: int = 60) -> list[str | None]:
    """Odd texts, random ones, exact copies and copies with one word changed."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([12, 80, 400]))) for _ in range(count)]
    near = [t.replace(t.split()[5], "changed", 1) for t in texts[:20] for _ in range(2)]
    return ODD_TEXTS + texts + texts[:10] + near


def roots(links, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_simhash(text, size=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    frame = spark.createDataFrame(links + links[:5], "a long, b long")
    found = {r.node: r.root for r in connected_components(frame).collect()}
    assert found == roots(links, {n for link in links for n in link})
    assert connected_components(frame.limit(0)).count() == 0


def test_close_pairs_equal_all_pairs(spark):
    rng = random.Random(3)
    numbers = {rng.getrandbits(64) for _ in range(60)}
    numbers |= {n ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for n in list(numbers) for _ in range(3)} | {0, 1, 3, 7}
    signed = [simhash._signed(n) for n in numbers]
    frame = spark.createDataFrame([(n,) for n in signed], "fingerprint long")
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    rows = simhash.close_pairs(frame, 2).collect()
    assert {(r.a, r.b) for r in rows} == want and len(rows) == len(want)


def test_the_index_of_fingerprints_is_never_broadcast(spark, tmp_path, capsys):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{tmp_path}/prints")
    simhash.close_pairs(spark.read.parquet(f"{tmp_path}/prints"), 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_groups(spark):
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = roots(links, prints)
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == len(texts)
    assert all((r.fingerprint & (1 << 64) - 1, r.component_id) == (prints[r.doc_id], groups[r.doc_id]) for r in found)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def plain_hits(texts, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())

    windows = {}
    for item, text in items:
        found = words(text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[i : i + size]), set()).add(str(item))
    for text in texts:
        found, hit, ids = words(text), set(), set()
        for window, named in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= named
        yield len(found), len(hit), sorted(ids)


@pytest.mark.parametrize("short_items", [True, False])
def test_benchmark_passages(spark, short_items):
    texts = made_up_texts(2, 25)
    long = [" ".join(texts[i].split()[s : s + n]) for i, s, n in [(9, 0, 10), (10, 2, 9), (12, 1, 11), (15, 0, 60)]]
    items = [(i, t) for i, t in enumerate([*long, long[0], "É é, a-A"])]
    items = items + [(9, "one"), (10, None), (11, "w1 w2"), (12, "")] if short_items else [x for x in items if len(x[1].split()) >= 10]
    texts += [long[3].upper().replace(" ", "; "), "before " + long[0] + " between " + long[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in winnowing.contaminated_words(docs, benchmark).collect()}
    assert found == dict(enumerate(plain_hits(texts, items)))
    none = winnowing.contaminated_words(docs, benchmark.limit(0))
    assert {(r.n_hit, *r["items"]) for r in none.collect()} == {(0,)}


def test_repeated_rows_keep_their_results(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    docs = spark.createDataFrame([(1, passage), (1, passage), (1, "other text"), (None, passage)], "doc_id long, text string")
    found = winnowing.contaminated_words(docs, spark.createDataFrame([(5, passage)], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_hit) for r in found.collect()) == [(0, 12), (1, 0), (1, 12), (1, 12)]


def kept_lines(spark, rows, ratio):
    """{page: lines} after the cut, of rows (site, text)."""
    pages = spark.createDataFrame([(s, t, i) for i, (s, t) in enumerate(rows)], "host string, text string, site int").repartition(3)
    found = site_lines.drop_site_boilerplate(pages, "host", "site", ratio)
    assert found.columns == pages.columns
    kept = {r.site: r.text for r in found.collect()}
    assert len(kept) == len(rows)
    return kept


def test_frequent_lines_stay_in_one_page_of_their_site(spark):
    rng = random.Random(9)
    rows = [(rng.choice("ab"), "\n".join(rng.choice(["", " ", "x", "y", "z", f"own {i}", f"rare {i % 40}"]) for _ in range(6))) for i in range(150)]
    rows += [("c", "menu\nonly"), (None, "menu"), (None, "menu"), ("a", None), ("a", ""), ("d", "two\ntwo"), ("d", "two")]
    kept = kept_lines(spark, rows, 0.3)
    for site in "abcd":
        own = {i: (t or "").split("\n") for i, (s, t) in enumerate(rows) if s == site}
        carriers = {line: [i for i in own if line in own[i]] for lines in own.values() for line in lines if line.strip()}
        frequent = {line for line, pages in carriers.items() if len(pages) > max(1, 0.3 * len(own))}
        for line in frequent:
            assert [i for i in carriers[line] if line in (kept[i] or "").split("\n")] == carriers[line][:1]
        for i, lines in own.items():
            rest = [line for line in (kept[i] or "").split("\n") if line not in frequent]
            assert "\n".join(rest) == "\n".join(line for line in lines if line not in frequent)
    assert all(kept[i] == t for i, (s, t) in enumerate(rows) if s in (None, "c") or t is None)


def test_a_story_with_changed_copies_survives_whole(spark):
    story = [f"line {i} of a story told on one site" for i in range(8)]
    copies = ["\n".join([*story[:c], f"changed in copy {c}", *story[c + 1 :]]) for c in range(4)]
    rows = [("a", t) for t in copies + [f"page {i}" for i in range(26)]]
    assert kept_lines(spark, rows, 0.1)[0] == copies[0]


def test_sites_of_an_empty_table(spark):
    pages = spark.createDataFrame([], "host string, text string, page int")
    assert site_lines.drop_site_boilerplate(pages, "host", "page").count() == 0


def test_html_lines(spark):
    html = "<html><style>p{}</style><p>One <b>bold</b> word</p><!-- <p>no</p> --><div>two<br>three</div><script>x('<p>')</script>"
    frame = spark.createDataFrame([(html,), (None,)], "html string").select(site_lines.html_lines("html").alias("t"))
    assert [r.t and r.t.strip() for r in frame.collect()] == ["One bold word\ntwo\nthree", None]


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_are_even_and_complete(spark, shards):
    rng = random.Random(4)
    rows = [(i, rng.choice([1, 5, 40]), 0.5 if i % 3 else rng.random(), rng.random()) for i in range(3000)]
    items = spark.createDataFrame(rows, "id int, size long, x double, y double")
    placed = kd_shards.kd_shards(items, ["x", "y"], "size", ["id"], shards).collect()
    assert sorted(r.id for r in placed) == list(range(3000))
    held = [[r for r in placed if r.shard == s] for s in range(shards)]
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in held)
    sizes = [sum(r.size for r in part) for part in held]
    assert max(sizes) - min(sizes) <= 40 * 5
    assert kd_shards.kd_shards(items.limit(0), ["x", "y"], "size", ["id"], shards).count() == 0


def test_measures_equal_a_plain_count():
    rng = random.Random(5)
    for text in [*ODD_TEXTS, *["".join(rng.choices(["a ", "b ", "é", "\n", "# ", "A! ", "a b c "], k=60)) for _ in range(50)]]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert weak_rules.measure(text and text.encode())[:5] == want


def test_expectation_maximisation_finds_the_hidden_classes():
    rng = np.random.default_rng(6)
    good = rng.random(20_000) < 0.8
    right = np.where(rng.random((7, 20_000)) < 0.85, 1, -1) * np.where(good, 1, -1)
    votes = np.where(rng.random((7, 20_000)) < 0.3, 0, right).T
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = weak_rules.estimate_accuracies(patterns, counts.astype(float))
    weights = np.array(model.weights)
    score = model.prior + sum(weights[j][votes[:, j] + 1] for j in range(7))
    assert ((score > 0) == good).mean() > 0.95


def test_judge_keeps_prose_and_rejects_junk(spark):
    rng = random.Random(7)
    prose = [" ".join(rng.choices("the of and to stone river bridge walks under morning".split(), k=90)) + "." for _ in range(80)]
    junk = [" ".join(rng.choices(["###", "BUY!!", "$$$", "NOW!!", "|"], k=90)) for _ in range(12)]
    rows = [(i, t, i) for i, t in enumerate([*prose, *junk, None, "", "too short"])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, kept int")
    judged = weak_rules.judge(docs, weak_rules.fit_rules(docs)).select("document.doc_id", "kept").collect()
    repeated = {i for i, t in enumerate(prose) if 100 * weak_rules.measure(t.encode())[4] > 50 * 90}
    assert {r.doc_id for r in judged if r.kept} == set(range(80)) - repeated and len(judged) == len(rows)
    assert weak_rules.judge(docs.limit(0), weak_rules.fit_rules(docs.limit(0))).count() == 0
