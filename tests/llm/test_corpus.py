"""Rules for what a corpus keeps: mixing, shards, languages and near duplicates."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import documents
from tickstats.llm import components, language, mixing, sharding, simhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def fair_targets(sizes, weights, ratio, repeats):
    """Shares by weight, what is above a limit shared again until nothing is."""
    budget, capped = ratio * sum(sizes), {}
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        rest = budget - sum(capped.values())
        shares = {i: rest * weights[i] / sum(weights[j] for j in free) for i in free}
        over = [i for i in free if shares[i] > repeats * sizes[i]]
        if not over:
            return [capped.get(i, shares.get(i)) for i in range(len(sizes))]
        capped |= {i: repeats * sizes[i] for i in over}


@pytest.fixture(scope="module")
def sources(spark):
    rng = random.Random(3)
    rows = [(i, "word " * rng.randint(1, 40), "en", rng.choice(["a", "b", "b", "b", "\U0001f600", "￮", None])) for i in range(1500)]
    return documents(spark, rows), rows


def test_mix_meets_targets(sources):
    docs, rows = sources
    plan = mixing.plan_mix(docs, (3, 1, 2)).select("doc_id", "size", "source_size", "target", "taken").toPandas().set_index("doc_id")
    sizes = Counter()
    for i, text, _, source in rows:
        sizes[source] += len(WORDS.findall(text))
        assert plan["size"][i] == len(WORDS.findall(text))
    order = sorted((s for s in sizes if s), key=lambda s: s.encode()) + [None]
    targets = dict(zip(order, fair_targets([sizes[s] for s in order], [3, 1, 2, 3, 1], 1.5, 2)))
    taken = Counter()
    for i, _, _, source in rows:
        assert plan.target[i] == pytest.approx(targets[source]) and plan.source_size[i] == sizes[source]
        assert plan.taken[i] in (0, plan["size"][i], 2 * plan["size"][i])
        taken[source] += plan.taken[i]
    assert all(abs(taken[s] - targets[s]) <= 20 for s in sizes)  # half of the longest document


def test_mix_order_interleaves_sources(sources):
    docs, _ = sources
    mixed = mixing.mix(docs, (3, 1, 2)).toPandas()
    assert list(mixed.columns) == docs.columns
    words = mixed.assign(n=mixed.text.str.split().str.len(), s=mixed.source.fillna("none"))
    early = words[: len(words) // 4].groupby("s").n.sum()
    assert early["a"] / early["b"] == pytest.approx(3, rel=0.15)


def test_mix_of_odd_rows(odd_docs, no_docs):
    plan = mixing.plan_mix(odd_docs, (3, 1, 2))
    assert plan.count() == odd_docs.count()
    assert sorted(map(str, plan.collect())) == sorted(map(str, mixing.plan_mix(odd_docs.repartition(5), (3, 1, 2)).collect()))
    mixed = Counter(r.doc_id for r in mixing.mix(odd_docs, (3, 1, 2), most_repeats=2, budget_ratio=2.0).collect())
    assert mixed[1] == 4 and mixed[2] == 2 and mixed[None] == 2
    assert mixing.plan_mix(no_docs, (1,)).count() == mixing.mix(no_docs, (1,)).count() == 0


def test_shards_are_even_and_stable(spark, odd_docs, no_docs):
    names = [f"s{i}" for i in range(20)]
    table = {r.slot: r.shard for r in sharding.slot_table(spark, names, 2003).collect()}
    counts = Counter(table.values())
    assert len(table) == 2003 and max(counts.values()) - min(counts.values()) <= 1
    fewer = {r.slot: r.shard for r in sharding.slot_table(spark, names[:-1], 2003).collect()}
    moved = sum(table[s] != fewer[s] for s in table if table[s] != "s19")
    assert moved < 0.15 * len(table)
    placed = sharding.assign_shards(odd_docs, names)
    assert placed.columns == [*odd_docs.columns, "_slot", "shard"] and placed.count() == odd_docs.count()
    assert placed.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert sharding.assign_shards(no_docs, names).count() == 0
    for wrong in ((["a", "a"], 11), (["a", "b"], 12)):  # a repeated name, and slots that aren't a prime
        with pytest.raises(ValueError):
            sharding.slot_table(spark, *wrong)


def test_slots_go_to_shards_in_turn():
    # Two shards that want the same slots: the first to move gets each.
    assert sharding.slot_owners([(0, 1), (0, 1)], 5) == [0, 1, 0, 1, 0]


def slow_fingerprint(text, shingle):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    spans = [" ".join(words[i : i + shingle]) for i in range(max(len(words) - shingle + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_by_definition(odd_docs):
    rows = simhash.fingerprints(odd_docs, {"doc_id": "doc_id", "source": "text"}, 3).collect()
    assert all(r.fingerprint % (1 << 64) == slow_fingerprint(r.source, 3) for r in rows)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_all_near_fingerprints(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):  # chains and clusters of near values
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    prints = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), distance)
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    group = {p: p for p in prints}
    for _ in group:
        for p in group:
            group[p] = min(group[o] for o in group if ((p ^ o) & (1 << 64) - 1).bit_count() <= distance)
        if all(group[group[p]] == group[p] for p in group) and group == {p: group[group[p]] for p in group}:
            stable = {p: min(group[o] for o in group if ((p ^ o) & (1 << 64) - 1).bit_count() <= distance) for p in group}
            if stable == group:
                break
    assert {p: roots.get(p, p) for p in group} == group


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(300)]
    hub = [(1000, 2000 + i) for i in range(300)]
    roots = components.connected_components(spark.createDataFrame(chain + hub + [(5000, 5000)], "a long, b long")).collect()
    assert {r.node: r.root for r in roots} == {i: 0 for i in range(301)} | {i: 1000 for i in [1000, *range(2000, 2300)]}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_docs).collect()}
    assert found[1] == found[2] == 1 and found[3] == found[4] == found[5] == 3
    assert found[None] is None and found[7] == 7
    kept = simhash.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "6", "7", "None"]
    assert simhash.near_duplicates(no_docs).count() == simhash.keep_one(no_docs).count() == 0


def test_languages(spark, odd_docs, no_docs):
    en = "the river runs past the old mill and under the bridge "
    de = "der Fluss fließt an der alten Mühle vorbei und unter der Brücke "
    rows = [(i, (en, de)[i % 2] * 3, ("en", "de")[i % 2], ("x.example.org", "y.example.de")[i % 2]) for i in range(40)]
    rows += [(100, de * 3, "en-GB", "y.example.de"), (101, en, None, "new.example.org"), (102, "12 34", "en", None), (103, "ok", None, "y.example.de")]
    args = (("en", "de"), F.col("lang"), F.col("source"))
    found = {r.doc_id: r for r in language.identify_languages(documents(spark, rows), *args).collect()}
    assert all(found[i].language == ("en", "de")[i % 2] and found[i].accepted for i in range(40))
    assert found[100].language == "de"  # the text outweighs what the markup says
    assert found[101].language == "en"
    assert found[102].language is None and not found[102].accepted
    assert found[103].language == "de"  # too short to tell, so its host decides
    kept = language.keep_languages(odd_docs, *args)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 1, 2, None, 7])  # 6 declares French
    assert language.keep_languages(no_docs, *args).count() == 0


def test_documents_in_other_languages_are_rejected(spark):
    en = "the river runs past the old mill and under the bridge "
    de = "der Fluss fließt an der alten Mühle vorbei und unter der Brücke "
    nl = "de rivier stroomt langs de oude molen en onder de brug door naar de stad "
    ru = "река течёт мимо старой мельницы и под каменным мостом в город "
    rows = [(i, (en, de)[i % 2] * 3, ("en", "de")[i % 2], "a.example.org") for i in range(40)]
    rows += [(100 + i, text, declared, "a.example.org") for i, (text, declared) in enumerate([(nl, None), (nl, "nl"), (ru, None), (ru, "ru-RU")])]
    rows += [(200, "ok", "nl", None), (201, en, "und", None), (202, en, "nl", None)]
    found = {r.doc_id: r for r in language.identify_languages(documents(spark, rows), ("en", "de"), F.col("lang"), F.col("source")).collect()}
    assert {i for i, r in found.items() if not r.accepted} == {100, 101, 102, 103, 200}
    assert all((r.language is not None) == r.accepted for r in found.values())


def test_languages_that_no_document_declares(spark):
    en = "the river runs past the old mill and under the bridge "
    de = "der Fluss fließt an der alten Mühle vorbei und unter der Brücke "
    args = (("en", "de"), F.col("lang"), F.col("source"))
    rows = [(i, (en, de)[i % 2] * 3, "en" if i % 2 == 0 else None, None) for i in range(40)]
    found = language.identify_languages(documents(spark, rows), *args).collect()
    assert {r.doc_id for r in found if r.language == "en" and r.accepted} == set(range(0, 40, 2))
    assert all(r.language is None for r in found if r.doc_id % 2)
    none = language.identify_languages(documents(spark, [(i, t, None, s) for i, t, _, s in rows]), *args).collect()
    assert len(none) == 40 and not any(r.language or r.accepted for r in none)
