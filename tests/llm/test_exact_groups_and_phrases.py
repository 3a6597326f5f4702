"""Exact duplicates, conversation prefixes and collocations against plain versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hazecast.llm.collocations import collocations
from hazecast.llm.exact_duplicates import exact_duplicates
from hazecast.llm.prefix_trie import prefix_trie, trie_digests

DOCS = "doc_id long, text string, lang string, digest int, run string"


@pytest.mark.parametrize("largest", [False, True])
def test_exact_duplicates_equal_a_plain_grouping(spark, largest):
    rng = random.Random(5)
    texts = [None, "", " ", "a", "A", "é" * 5000, "x\ny"]
    rows = [(i, "hot" if i % 3 == 0 else rng.choice(texts), None, 1, "x") for i in range(400)]
    rows += [(7, "hot", None, 1, "x"), (None, "a", None, 1, "x"), (None, "only without ids", None, 1, "x")] * 2
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = [i for i in groups[text or ""] if i is not None]
        keep = (max if largest else min)(ids) if ids else None
        want[doc_id, keep, len(groups[text or ""]), doc_id == keep, hashlib.sha256((text or "").encode()).digest()] += 1
    docs = spark.createDataFrame(rows, DOCS).repartition(23)
    got = exact_duplicates(docs, largest=largest, fan_in=3)
    assert Counter((*r[:4], bytes(r["digest"])) for r in got.collect()) == want


def test_exact_duplicates_after_normalising_and_without_rows(spark):
    docs = spark.createDataFrame([(1, "One  two ", "", 0, ""), (2, "one two", "", 0, "")], DOCS)
    got = exact_duplicates(docs, lambda text: F.lower(F.trim(F.regexp_replace(text, r"\s+", " "))))
    assert {(r["doc_id"], r["keep_id"]) for r in got.collect()} == {(1, 1), (2, 1)}
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_exact_duplicates_merge_runs_longer_than_a_batch(spark):
    docs = spark.range(0, 25_000, numPartitions=2).select(F.col("id").alias("doc_id"), (F.col("id") % 24_000).cast("string").alias("text"))
    got = exact_duplicates(docs).groupBy("group_size").agg(F.count("*"), F.count_if("kept")).collect()
    assert {tuple(r) for r in got} == {(1, 23_000, 23_000), (2, 2_000, 1_000)}


def conversations(rng: random.Random) -> dict[int, list[tuple[str, str]]]:
    """Chats made up for the test: few openings, many repeats, some without turns."""
    out = {}
    for c in range(300):
        turns = [("user" if k % 2 == 0 else "assistant", rng.choice(["hi", "yes", "", "né"])) for k in range(rng.choice([0, 1, 2, 2, 5]))]
        out[c] = turns + ([("user", f"alone {c}"), ("assistant", "end")] if rng.random() < 0.4 else [])
    out[900] = [("user", str(k)) for k in range(3000)]
    out[901] = out[900][:2000]
    return out


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(chats):
        key = hashlib.sha256()
        path = [key.digest()]
        for turn in chats[c]:
            key.update(repr(turn).encode())
            path.append(key.digest())
        for depth, node in enumerate(path):
            members[node].append((c, depth, path[depth - 1] if depth else None, len(chats[c][depth - 1][1]) if depth else 0))
        ends[path[-1]].append(c)
    leaves, saved, children = Counter(), Counter(), Counter()
    for node in sorted(members, key=lambda n: -members[n][0][1]):
        _, _, parent, chars = members[node][0]
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * chars
        if parent:
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    return {
        (m[0][0], m[0][1], members[m[0][2]][0][0] if m[0][2] else None, len(m), children[n], leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, m in members.items()
    }


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
TURNS = "conv_id long, turn int, role string, text string, depth int, node string"


def test_prefix_trie_equals_a_plain_one(spark):
    chats = conversations(random.Random(8))
    rows = [(c, k or None, role, text or None, 1, "x") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", 1, "x"))
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    got = trie_digests(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long")).select(COLUMNS).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == plain_trie(chats)


def test_prefix_trie_stays_right_when_the_sketch_is_full(spark, monkeypatch):
    monkeypatch.setattr("hazecast.llm.prefix_trie._places", lambda nodes, cells: __import__("numpy").zeros((len(nodes), 4), "int64"))
    chats = {1: [("user", "a"), ("assistant", "b")], 2: [("user", "a")], 3: [("user", "c")]}
    turns = spark.createDataFrame([(c, k, *t, 1, "x") for c, ts in chats.items() for k, t in enumerate(ts)], TURNS)
    assert {tuple(r) for r in trie_digests(turns).select(COLUMNS).collect()} == plain_trie(chats)
    nodes, ends = prefix_trie(turns.limit(0))
    assert nodes.count() == ends.count() == 0


def plain_collocations(docs: list[tuple[str | None, str | None]], least: int, most: int, inside: int) -> list[tuple]:
    total, count = Counter(), Counter()
    for text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", tuple(words[i : i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    often = {k: a for k, a in count.items() if a >= least}
    rows = defaultdict(list)
    for (lang, phrase), a in often.items():
        longer = [b for (other, q), b in often.items() if other == lang and len(q) > len(phrase)
                  and any(q[i : i + len(phrase)] == phrase for i in range(len(q)))]
        if len(phrase) < 2 or any(100 * b >= inside * a for b in longer):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            l, r = count[lang, phrase[:k]], count[lang, phrase[k:]]
            cuts.append((1000 * a * total[lang] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        rows[lang].append((-score, -a, " ".join(phrase).encode(), l, r))
    return [
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, found in rows.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1)
    ]


@pytest.mark.parametrize(("inside", "most"), [(100, 2000), (60, 25)])
def test_collocations_equal_plain_counting(spark, inside, most):
    rng = random.Random(2)
    vocabulary = ["a", "A", "b", "été", "EU", "x-y", "the", "of", "the", "new\tyork", "rare phrase here", "\x01"]
    docs = [(" ".join(rng.choice(vocabulary) + rng.choice(["", "", "", "", ".", ",\n", "\x0b"]) for _ in range(60)), rng.choice(["en", "en", "de", None])) for _ in range(60)]
    docs += [("a a a a a a a a", "en"), (None, "en"), ("", None), ("...", "fr")] + [("said of the new york times today", "en")] * 12
    frame = spark.createDataFrame([(t, lang, 5, "x") for t, lang in docs], "text string, lang string, n int, phrase string").repartition(3)
    got = collocations(frame, least=10, most=most, inside=inside, shard_words=700)
    assert sorted(map(tuple, got.collect())) == sorted(plain_collocations(docs, 10, most, inside))
    assert collocations(frame.limit(0)).count() == 0
