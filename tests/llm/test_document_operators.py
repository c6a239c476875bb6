"""Languages, quality, fingerprints, shards and mixes on small tables."""

from collections import Counter, defaultdict

import numpy as np

from contrail.llm import language_id, mixing, sharding, winnowing


def test_shards_have_the_least_capacity(spark):
    random = np.random.default_rng(6)
    sizes = {int(k): int(s) for k, s in zip(random.integers(-(1 << 62), 1 << 62, 400), random.integers(1, 90, 400))}
    sizes[min(sizes)] = 2000
    groups = spark.createDataFrame(list(sizes.items()), "group_key long, size long")

    def shards_needed(capacity):
        count, held = 1, 0
        for key in sorted(sizes):
            if held + sizes[key] > capacity:
                count, held = count + 1, 0
            held += sizes[key]
        return count

    least = next(c for c in range(max(sizes.values()), sum(sizes.values()) + 1) if shards_needed(c) <= 8)
    borders, held = sharding.shard_borders(groups, 8), Counter()
    for key, size in sizes.items():
        held[sum(key >= b for b in borders)] += size
    assert max(held.values()) == least


def test_odd_rows_are_sharded(spark, odd_documents, no_documents):
    rows, slots, texts = sharding.shard_documents(odd_documents).collect(), defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        texts[r["group_key"]].add(r["shard"])
    assert len(rows) == odd_documents.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in texts.values())
    assert sharding.shard_documents(no_documents).count() == 0


def test_fingerprints(spark, odd_documents, no_documents):
    rows = winnowing.edit_sensitivity(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in rows)
    assert next(r for r in rows if r["doc_id"] == 10)["near_next"] == 1
    assert winnowing.edit_sensitivity(no_documents).count() == 0


def test_passages_without_spaces_share_a_hash(spark):
    random = np.random.default_rng(9)
    # Made-up runs of Chinese characters: a passage of 30 after 20 to 35 others.
    signs = ["".join(map(chr, random.integers(0x4E00, 0x9000, n))) for n in (30, *range(20, 36))]
    texts = spark.createDataFrame([(before + signs[0],) for before in signs[1:]], "text string")
    kept = [{k["hash"] for k in r["kept"]} for r in winnowing.with_winnowed(texts, "text", "kept").collect()]
    assert all(one & two for one in kept for two in kept)


def test_languages(spark, odd_documents, no_documents):
    profiles = language_id.learn_profiles(odd_documents)
    found = {r["doc_id"]: r for r in language_id.identify_language(odd_documents, profiles).collect()}
    assert found[0]["lang_pred"] == found[1]["lang_pred"] == "und" and found[9]["lang_pred"] in ("en", "de")
    nothing = language_id.learn_profiles(no_documents)
    assert {r["lang_pred"] for r in language_id.identify_language(odd_documents, nothing).collect()} == {"und"}


def test_mix_meets_targets(spark, odd_documents, no_documents):
    # Made-up texts of 1 to 20 words from three sources of unlike size.
    rows = [(i, "w " * (i % 20 + 1), "abc"[min(i % 7, 2)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.plan_mix(docs)
    taken = Counter()
    for r in mixing.mix_documents(docs, mix).collect():
        taken[r["source"]] += len(r["text"].split())
    for r in mix.targets.collect():
        assert abs(taken[r["source"]] - r["target"]) <= 40 and taken[r["source"]] <= 2 * r["source_size"]
    assert mixing.with_draws(odd_documents, mixing.plan_mix(odd_documents)).count() == odd_documents.count()
    assert mixing.mix_documents(no_documents, mixing.plan_mix(no_documents)).count() == 0
