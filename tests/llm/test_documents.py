"""Corpus operators on small made-up documents, with null, empty, repeated and very long ones."""

import re

from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from loadgate.llm import exact_dedup, mixing, packing, quality_rules, secrets, sharding, simhash, token_counts
from loadgate.llm.common import join_groups, whole_text
from loadgate.llm.components import components
from loadgate.llm.encoders import vocabulary, word_encoder
from loadgate.plans.tables import table
from loadgate.session import new_run_dir
from tests.test_plans import plan

DDL = "doc_id long, text string, lang string, source string, n_chars long, size string, digest string, length string"
GOOD = " ".join(f"word{i} said{i % 7}," for i in range(60)) + "\nand the last line."


def documents(spark, texts):
    rows = [(i, t, "en" if i is None or i % 3 else None, f"s{(i or 0) % 2}", None, "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, DDL)


ODD = [(5, GOOD), (3, GOOD.replace(" ", "\t ")), (3, GOOD.replace(" ", "\t ")), (9, None), (None, ""), (8, " \n "),
       (2, "Ünïcode ΑΣ İ <|endoftext|> it's á 123!"), (7, "x " * 30_000), (6, GOOD.upper() + "!!"), (1, "one two three")]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


@pytest.fixture(scope="module")
def none(spark):
    return documents(spark, ODD).where("false")


def test_measurements_equal_plain_counts(spark, odd, none):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        triples = list(zip(words, words[1:], words[2:]))
        seen = Counter(triples)
        covered = {i + j for i, x in enumerate(triples) if seen[x] > 1 for j in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered))

    got = Counter(tuple(r)[:6] for r in quality_rules.ledger(odd).collect())
    assert got == Counter((i, *plain(t)) for i, t in ODD)
    assert quality_rules.ledger(none).count() == 0


def test_policies_and_ablation(spark, odd):
    entries = quality_rules.ledger(odd)
    assert quality_rules.drop_rejected(odd).columns == odd.columns
    assert sorted(r.doc_id for r in quality_rules.drop_rejected(odd).collect()) == [3, 3, 5]
    effect = {r.rule: r for r in quality_rules.ablation(entries, "v1").collect()}
    assert effect["mostly_capitals"].rejected_alone == 1 and effect["too_few_words"].failed == 5


def test_exact_dedup_across_batches(spark, odd, none):
    index = exact_dedup.DigestIndex(spark, new_run_dir(spark, "test-index"), buckets=4)
    assert index.add(none).count() == 0
    for _ in range(2):  # adding a batch again changes nothing
        got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in index.add(odd).collect()}
        assert (5, 3, 3, False) in got and (3, 3, 3, True) in got
        assert (9, 9, 2, True) in got and (None, 9, 2, False) in got and (8, 8, 1, True) in got
        assert index.rows().count() == 7
    later = documents(spark, [(0, GOOD), (4, "new")])
    assert [r.doc_id for r in exact_dedup.drop_copies(later, index).collect()] == [4]
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns and Counter(r.doc_id for r in kept.collect()) == Counter([3, 9, 8, 2, 7, 6, 1])


def test_simhash_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 20, dtype=np.uint64)
    values = {int(c) for c in centres}
    for c in centres[:3]:  # crowded: many values around one
        values |= {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 64, (60, 2))}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    sizes = Counter(root.values())
    got = {r.node: r.root for r in components(simhash.links(table)).collect()}
    assert got == {v: r for v, r in root.items() if sizes[r] > 1}


def test_near_duplicates_of_odd_rows(spark, odd, none):
    groups = simhash.near_duplicate_groups(odd).select("doc_id", "first.id", "fingerprint").collect()
    assert len(groups) == len(ODD)
    assert {r.id for r in groups if r.fingerprint == 0} == {8} and {r.id for r in groups if r.doc_id in (3, 5, 6)} >= {3}
    assert Counter(r.doc_id for r in simhash.drop_near_duplicates(odd).collect())[3] == 1
    assert simhash.drop_near_duplicates(none).count() == 0


def test_packing_holds_every_token_once(spark, odd, none):
    path = vocabulary("word_bpe_49k.json")
    rows = packing.pack(packing.token_pieces(odd, path, 64), 64).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    tokenizer = word_encoder(path).tokenizer
    for doc_id, text in {i: t for i, t in ODD if i not in (3, None)}.items():
        ids = b"".join(r.ids for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == doc_id)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert packing.pack(packing.token_pieces(none, path)).count() == 0


def test_packing_plan_is_near_the_bound():
    rng = np.random.default_rng(0)
    histogram = Counter(np.minimum(rng.lognormal(6, 1, 20_000).astype(int) + 1, 2048).tolist())
    plan = packing.plan_packing(histogram)
    placed = Counter()
    for length, _, bins, per_bin, *_ in plan:
        placed[length] += bins * per_bin
    assert placed == histogram
    assert max(r[4] + r[2] for r in plan) <= 1.01 * sum(n * c for n, c in histogram.items()) / 2048


def test_sharding_keeps_groups_together(spark):
    rows = [(i, f"g{i % 40}", int(i % 40 + 1)) for i in range(400)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, group string, size long"), shards=4,
                                    order=("group", "doc_id")).collect()
    of_group, slots, sizes = defaultdict(set), defaultdict(list), Counter()
    for r in placed:
        of_group[r.group].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert len(placed) == 400 and all(len(s) == 1 for s in of_group.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) <= 1.05 * sum(sizes.values()) / 4
    empty = spark.createDataFrame([], "doc_id long, group string, size long")
    assert sharding.assign_shards(empty, shards=4).count() == 0


def test_best_fit_decreasing_equals_a_plain_search():
    sizes = np.random.default_rng(3).integers(1, 60, 300).tolist()
    rooms, want = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = [(room, b) for b, room in enumerate(rooms) if room >= sizes[i]]
        if not fitting:
            rooms.append(100)
            fitting = [(100, len(rooms) - 1)]
        want[i] = min(fitting)[1]
        rooms[want[i]] -= sizes[i]
    assert sharding.best_fit_decreasing(sizes, 100) == want


def test_raking_meets_the_margins(spark, odd, none):
    cells = np.array([[80.0, 10.0], [5.0, 5.0]])
    fitted = cells * mixing.rake(cells, [np.array([0.5, 0.5]), np.array([0.6, 0.4])])
    assert np.allclose(fitted.sum(axis=1), 50) and np.allclose(fitted.sum(axis=0), [60, 40])
    dimensions = {"source": odd["source"], "lang": odd["lang"]}
    rows = mixing.mixing_weights(odd, dimensions).collect()
    assert len(rows) == len(ODD) and all(0 < r.probability <= 1 for r in rows)
    given = mixing.mixing_weights(odd, dimensions, {"source": {"s0": 1.0}, "lang": {"en": 0.5}}).collect()
    assert {r.weight for r in given if r.source == "s1"} == {0.0}
    assert mixing.sample_mix(none).count() == 0


def test_a_rare_value_does_not_lower_the_share_kept(spark):
    common = [(i, f"made up text {i}", ("en", "de")[i % 4 == 0], f"s{i % 3}") for i in range(600)]
    shares = []
    for rows in (common, [*common, (600, "a single stray row", None, "s0")]):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        mixed = mixing.mixing_weights(docs, {"source": docs["source"], "lang": docs["lang"]}, 0.5).collect()
        shares.append(sum(r.tokens * r.probability for r in mixed) / sum(r.tokens for r in mixed))
        assert all(r.sampled and r.probability > 0.999 for r in mixed if r.lang == "")
    assert np.isclose(*shares)


def test_every_value_has_its_own_target(spark):
    docs = spark.range(1200).selectExpr("id as doc_id", "'three made up' as text", "concat('s', id % 300) as source")
    assert np.ptp([r.weight for r in mixing.mixing_weights(docs, {"source": docs["source"]}).collect()]) < 1e-9


def test_spark_rakes_as_in_memory(spark):
    common = spark.range(400).selectExpr("id as doc_id", "repeat('word ', int(id % 9)) as text",
                                         "if(id = 7, null, if(id % 4 = 0, 'en', 'de')) as lang", "concat('s', int(sqrt(id)) % 5) as source")
    for aim in (0.5, {"source": {"s0": 0.4, "s1": 0.3}, "lang": {"en": 0.5, "de": 0.5}}):
        mixes = [{r.doc.doc_id: (r.weight, r.probability) for r in mixing.mixing_weights(
            common, {"source": common["source"], "lang": common["lang"]}, aim, most_cells=most).collect()} for most in (10_000, 0)]
        assert len(mixes[1]) == 400 and all(np.allclose(mixes[0][i], mixes[1][i], rtol=1e-2) for i in mixes[0])


def test_secrets_known_and_random(spark, none):
    # the credentials are made up for the test
    key = "q7Zp0XvB93LmT5sKdW2rYc8F"
    texts = [(1, f'ü token=abc; PASSWORD: "hunter22" {key}'), (2, None), (3, "AKIA" + "Q" * 15 + " the_quick_brown_foxes"),
             (4, "AKIA" + "Q7" * 8), (5, "deadbeef" * 3)]
    words = documents(spark, [(i, "getting ordinary identifiers together with reasonable description " + GOOD) for i in range(9)])
    ratios = secrets.train(secrets.labelled_samples(words))
    rows = {r.doc_id: r for r in secrets.find_secrets(documents(spark, texts), ratios).select(
        "doc_id", secrets.span_list("known").alias("known"), secrets.span_list("random").alias("random")).collect()}
    assert rows[1].known == "assign:13:32" and rows[1].random == f"random:34:{34 + len(key)}"
    assert (rows[2].known, rows[2].random, rows[3].known) == ("", "", "")
    assert rows[4].known == "access:0:20" and rows[5].known == "hex:0:24"
    assert secrets.find_secrets(none, ratios).count() == 0


def random_spans(spark, texts):
    prose = "getting ordinary identifiers together with reasonable description of articles about history in europe "
    ratios = secrets.train(secrets.labelled_samples(documents(spark, [(i, prose + GOOD) for i in range(9)])))
    found = secrets.find_secrets(documents(spark, list(enumerate(texts))), ratios)
    return [r.random for r in found.orderBy("doc_id").select(secrets.span_list("random").alias("random")).collect()]


def test_paths_and_names_are_not_random(spark):
    assert random_spans(spark, ["see articles/history/europe/description", "ordinary-description-together", "identifiers2026/history"]) == [""] * 3


def test_short_random_strings_are_found(spark):
    # the passwords are made up for the test
    assert random_spans(spark, ["it is q7Zp0XvB93Lm now", "it is X9vK2qZ7 now"]) == ["random:6:18", "random:6:14"]


def test_samples_come_from_one_pass_over_the_documents(spark, data_root):
    samples = secrets.labelled_samples(table(spark, f"{data_root}/sf0.001", "documents"))
    assert plan(samples).split("\n\n")[0].count("Scan parquet") == 1
    rows = secrets.labelled_samples(documents(spark, [(1, "see made-up/names made-up/names"), (2, None), (3, "")])).where("not random")
    found = {r["sample"]: r.times for r in rows.collect()}
    assert found["made-up/names"] == found["made/made"] == found["namesNames"] == found["NAMES"] == 2 and len(found) == 17


def test_only_neighbours_that_the_models_know_count(spark):
    def ratios(*rows):
        return secrets.train(spark.createDataFrame(rows, "sample string, random boolean, times long"))

    assert set(ratios(("a\u00fcb", False, 5), ("a b{c", False, 5), ("a", True, 1), ("", True, 1), (None, True, 1))) == {0}
    assert ratios(("ab\u00fcbc", False, 3)) == ratios(("ab", False, 2), ("ab", False, 1), ("bc", False, 3)) != ratios(("abc", False, 1))


def test_positions_in_texts_with_many_lines(spark):
    # a made-up log of digests: 60,000 lines, each with a string of hexadecimal digits
    line = "ü deadbeef" + "0123456789abcdef" * 2
    rows = documents(spark, [(1, "\n".join([line] * 60_000)), (2, None), (3, "\n" * 300)])
    spans = secrets.find_secrets(rows, secrets.train(spark.createDataFrame([], "sample string, random boolean")))
    known = {r.doc_id: r.known for r in spans.collect()}
    assert [(s.start, s.end) for s in known[1]] == [(i * (len(line) + 1) + 2, (i + 1) * (len(line) + 1) - 1) for i in range(60_000)]
    lines = {r.doc_id: r.s for r in rows.select("doc_id", token_counts.line_sections(whole_text()).alias("s")).collect()}
    assert [(s.start, s.end) for s in lines[1][:-1]] == [(i * (len(line) + 1), (i + 1) * (len(line) + 1)) for i in range(59_999)]
    assert lines[2] == [(0, 0)] and lines[3] == [(i, min(i + 1, 300)) for i in range(301)]


def test_section_tokens_add_up(spark, odd, none):
    path = vocabulary("byte_bpe_50k.tiktoken")
    encoding, _ = token_counts.byte_encoding(path)
    lines = odd.select("doc_id", "text", token_counts.line_sections(whole_text()).alias("sections"))
    total = Counter()
    for r in token_counts.section_tokens(lines, path).collect():
        total[r.doc_id] += r.n_tokens
    assert total[2] == len(encoding.encode_ordinary(ODD[6][1])) and total[9] == 0 and len(total) == 9
    for rule, want in (("first", [0, 1]), ("last", [1, 1]), ("most", [1, 1])):
        owner = token_counts.attribute(np.array([0, 4]), np.array([4, 6]), np.array([0, 1]), np.array([1, 6]), rule)
        assert owner.tolist() == want


def test_pipeline_on_odd_rows(spark, odd, none):
    for docs, at_least in ((odd, 1), (none, 0)):
        for _, stage in corpus_pipeline.STAGES[:3]:
            docs = stage(spark, docs, "")
            assert docs.columns == odd.columns
        assert docs.count() == at_least


def test_rows_join_large_and_small_groups_alike(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 3 == 0 else f"k{i % 50}") for i in range(300)], "id long, key string")
    groups = rows.groupBy("key").count()
    joined = join_groups(rows, groups, "key", "count", share=10)
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, rows.join(groups, "key").collect()))
    assert joined.count() == 300


def test_only_new_texts_of_later_batches(spark, odd, none):
    index = exact_dedup.DigestIndex(spark, new_run_dir(spark, "test-index"), buckets=4, digest=exact_dedup.exact_digest)
    first = index.add_new(odd)
    assert first.columns == odd.columns and Counter(r.doc_id for r in first.collect()) == Counter([5, 3, 9, 8, 2, 7, 6, 1])
    assert index.add_new(odd).count() == index.add_new(none).count() == 0
    later = documents(spark, [(20, GOOD + " "), (22, "new"), (21, "new"), (23, GOOD)])
    assert sorted(r.doc_id for r in index.add_new(later).collect()) == [20, 21]
