"""SimHash groups against a brute-force version over small made-up texts."""

import random

import xxhash

from cohortkit.llm.components import connected_components
from cohortkit.llm.simhash import covering_masks, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_groups(values, radius):
    """The smallest reachable value of each distinct value."""
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= radius:
                    low = min(group[a], group[b])
                    changed |= group[a] != low or group[b] != low
                    group[a] = group[b] = low
    return group


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def made_up_values(rng, centres=12, around=9):
    values = set()
    for _ in range(centres):
        c = rng.getrandbits(64)
        for _ in range(around):
            values.add(signed(c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5)))))
    return sorted(values)


def test_fingerprint_matches_plain_version():
    rng = random.Random(3)
    texts = [None, "", " \n\t", "One", "two  words", "a b c D", "É é x y Z z\x0bq", "x " * 500]
    texts += [" ".join(rng.choice(["the", "of", "Éa", "B,"]) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_every_pair_within_the_radius_shares_a_mask():
    rng = random.Random(4)
    masks = covering_masks(4)
    for _ in range(5000):
        difference = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
        assert any(not m & (1 << 64) - 1 & difference for m in masks)


def test_links_connect_the_same_values_as_brute_force(spark):
    values = made_up_values(random.Random(5))
    want = plain_groups(values, 4)
    prints = spark.createDataFrame([(v,) for v in values], "f long")
    for limit in (20_000, 3):  # 3: most buckets are crowded
        links = fingerprint_links(prints, 4, limit)
        assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 4 for a, b in links.collect())
        got = {v: v for v in values} | {r.node: r.component for r in connected_components(links, "a", "b").collect()}
        assert got == want


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (None, 3), (200, 100)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 130), 200]}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_groups_of_documents(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base, 1), (3, base + " end", 2), (9, "something else entirely here now", 3), (7, None, 4), (4, " ", 5),
            (None, base, 6), (9, "something else entirely here now", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, f int")
    got = sorted((r.doc_id is None, r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(False, 3, 3), (False, 4, 4), (False, 5, 3), (False, 7, 4), (False, 9, 9), (False, 9, 9), (True, 0, 3)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_are_not_copied_to_every_executor(spark, written_plans):
    """Each meets the others in 31 tables, which Spark's guess of their size leaves out."""
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "v w x y z")], "doc_id long, text string")
    groups = near_duplicates(docs)
    buckets = next(p for p in written_plans if "posexplode" in p)
    assert "SortMergeJoin" in buckets and "Broadcast" not in buckets
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.doc_id, r.component_id) for r in groups.collect()) == [(1, 1), (2, 1), (3, 3)]


def test_kept_documents_are_not_copied_to_every_executor(spark, scratch):
    """One key for each kept document is too much for one machine."""
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "v w x y z")], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/kept")
    left = drop_near_duplicates(spark.read.parquet(f"{scratch}/kept"))
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]
    assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString()
