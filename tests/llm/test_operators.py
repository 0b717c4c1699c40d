"""Corpus operators against brute force, hand-worked results and odd rows. All texts are made up for the tests."""

import math
import pathlib
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerolake.llm import jaccard_join, loss_difference, queries, source_mix
from aerolake.llm.decontaminate import SPAN, find_contamination, without_passages
from aerolake.llm.loss_difference import score_loss_difference
from aerolake.llm.preferences import format_preferences
from aerolake.llm.quality_votes import score_quality
from aerolake.llm.sharding import shard_documents
from aerolake.llm.text_rules import judge_texts
from aerolake.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity
from aerolake.llm.url_rules import DEFAULT_RULES, judge_urls
from aerolake.session import SHUFFLE_CLEANUP, checkpoint_dir

WORDS = "alder birch cedar dune elm fir grove heath iris juniper kelp larch moss nettle oak pine quince reed sedge thyme".split()
# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, key string, score double, copies int, label int"


def prose(seed, count):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(count))


def documents(spark, texts, sources=None):
    rows = [(i, t, None, (sources or {}).get(i, "s"), None, 1, "k", 0.5, 9, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty, blank and very long texts, ties and repeated rows."""
    base = prose(1, 120)
    rows = [
        (0, base), (1, base), (1, base), (2, None), (3, ""), (4, " \t\n"), (5, "one"), (6, "ONE"), (None, base), (None, None),
        (7, prose(2, 200_000)), (8, "é" * 100_000), (9, "a\x00b   c"), (10, base + " extra"),
    ]
    return spark.createDataFrame([(i, t, None, None if i == 5 else "s", None, None, None, None, None, None) for i, t in rows], SCHEMA)


def brute_components(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label, links = list(range(len(texts))), [0] * len(texts)
    for turn, _ in enumerate(texts):
        for a in range(len(texts)):
            for b in range(len(texts)):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
                    links[a] += turn == 0 and a != b
    return {i: (len(s), label[i], links[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("small_region", [200, 3])
def test_jaccard_components_match_brute_force(spark, monkeypatch, small_region):
    monkeypatch.setattr(jaccard_join, "SMALL_REGION", small_region)
    rng, texts = random.Random(5), []
    for group in range(6):
        words = prose(group, 60 + 30 * group).split()
        for _ in range(7):
            changed = list(words)
            for _ in range(rng.randrange(6)):
                changed[rng.randrange(len(changed))] = "changed" + str(rng.randrange(9))
            texts.append(" ".join(changed))
    shared = prose(99, 25)
    texts += [shared + " " + prose(200 + k, 10 + k) for k in range(8)] + ["", None, "a b", "A  b", "a b c"]
    got = jaccard_join.jaccard_components(documents(spark, texts), count_links=True).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in got} == brute_components(texts)


def test_near_duplicates_leave_only_their_result_on_disk(spark):
    texts = [prose(400, 60), prose(400, 60) + " more", prose(401, 60)]
    stored = pathlib.Path(checkpoint_dir(spark).removeprefix("file:"), "aerolake-tables")
    before, setting = set(stored.glob("*")), spark.conf.get(SHUFFLE_CLEANUP)
    groups = jaccard_join.jaccard_components(documents(spark, texts))
    (left,) = set(stored.glob("*")) - before
    assert left.name.startswith("near-duplicate-groups") and spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert {r["doc_id"]: r["component_id"] for r in groups.collect()} == {0: 0, 1: 0, 2: 2}


def test_only_texts_that_can_be_linked_are_stored(spark, monkeypatch):
    phrase, stored, links = prose(410, 14), set(), jaccard_join._links
    texts = [f"{phrase} {prose(420 + k, 300)}" for k in range(12)]
    texts.append(texts[0] + " more")

    def noted(regions, samples, placed, *rest):
        stored.update(r["doc_id"] for r in placed.collect())
        return links(regions, samples, placed, *rest)

    monkeypatch.setattr(jaccard_join, "_links", noted)
    groups = {r["doc_id"]: r["component_id"] for r in jaccard_join.jaccard_components(documents(spark, texts)).collect()}
    assert stored == {0, 12} and groups == {k: k % 12 for k in range(13)}


def test_source_targets_fill_small_sources_first(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 100), (None, 100)], "source string, size long")
    got = {r["source"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    # Weights 1, 2, 3, 1 share 310; b stops at 30 and the others share 280 as 1, 3, 1.
    assert got == {"a": 56.0, "b": 30.0, "c": 168.0, None: 56.0}


def test_mix_comes_near_its_targets_and_repeats(spark):
    texts = [prose(k, 5 + k % 50) for k in range(600)]
    docs = documents(spark, texts, {i: f"s{i % 3}" for i in range(600)})
    got = source_mix.mix_sources(docs)
    for row in got.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(row["taken"] - row["target"]) <= 55
    assert got.where("taken > 3 * size").isEmpty()
    again = source_mix.mix_sources(docs.repartition(7))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, again.collect()))


def test_mix_meets_its_targets_and_favours_long_documents(spark):
    rng = random.Random(12)
    texts = [prose(k, rng.choice([5, 50])) for k in range(3000)]
    got = source_mix.mix_sources(documents(spark, texts, {i: f"s{i % 3}" for i in range(3000)})).collect()
    for source in ("s0", "s1", "s2"):
        rows = [r for r in got if r["source"] == source]
        whole = int(rows[0]["target"] // rows[0]["source_size"])
        assert {r["copies"] for r in rows} == {whole, whole + 1}
        drawn = {size: [r["copies"] - whole for r in rows if r["size"] == size] for size in (5, 50)}
        part = rows[0]["target"] / rows[0]["source_size"] - whole
        if 0.2 < part < 0.8:  # otherwise nearly all or no documents are drawn, whatever their size
            assert sum(drawn[50]) / len(drawn[50]) > sum(drawn[5]) / len(drawn[5]) + 0.1
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 25


def test_rows_without_an_id_or_with_a_shared_one_are_mixed_and_filtered_by_their_own_text(spark):
    texts = [prose(k, 20 + k % 9) for k in range(400)]
    rows = [(None if k % 2 else 7, t, None, f"s{k % 3}", None, 1, "k", 0.5, 9, 0) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    targets = {r["source"]: r["target"] for r in source_mix.mix_sources(docs).collect()}
    taken = Counter()
    for row in source_mix.take_mix(docs).collect():
        taken[row["source"]] += len(row["text"].split())
    assert all(abs(taken[source] - target) <= 28 for source, target in targets.items())
    benchmark = spark.createDataFrame([(1, texts[0]), (2, texts[1])], "item_id long, text string")
    kept = without_passages(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["text"] for r in kept.collect()) == sorted(texts[2:])


def test_shards_are_even_gapless_and_split_a_hot_text(spark):
    texts = [prose(k, 40) for k in range(1200)] + [prose(5000, 40)] * 800
    got = shard_documents(documents(spark, texts), 8).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(2000))
    sizes = Counter()
    for row in got:
        sizes[row["shard"]] += row["size"]
        assert row["text_crc32"] == zlib.crc32(texts[row["doc_id"]].encode())
    assert max(sizes.values()) - min(sizes.values()) < 1000
    for shard in sizes:
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_contamination_tolerates_two_changed_words(spark):
    item = prose(7, 30).split()
    other = prose(8, SPAN).split()
    changed = list(item)
    changed[3] = changed[20] = "swapped"
    thrice = list(other)
    thrice[1] = thrice[5] = thrice[9] = "swapped"
    texts = [
        prose(1, 80) + " " + " ".join(item).upper() + ". " + prose(2, 80),
        prose(3, 50) + " " + ", ".join(changed) + " " + prose(4, 5),
        " ".join(item[: SPAN - 3]) + " " + prose(5, 50),
        " ".join(thrice),
        prose(6, 300),
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, "too short"), (4, None)], "item_id int, text string")
    got = find_contamination(documents(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["n_words"]) for r in got) == [(0, 1, 30), (1, 1, 30)]
    assert next(r["first_word"] for r in got if r["doc_id"] == 0) == 80


def brute_shape(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_shape_matches_brute_force(spark):
    texts = ["", "a", "é ü\nß", "x y z x y z", "a a a a", "l1 b\n\nl1 b\n  \nl1 b", "#a*b$ %&|<>", prose(1, 90) + "\n" + prose(1, 90), "ends\n", "\n\n"]
    got = judge_texts(documents(spark, texts), documents(spark, [prose(3, 100)])).collect()
    for row in got:
        shape = row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]
        assert shape == brute_shape(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_text_rules_and_losses_prefer_trusted_texts(spark):
    clean = [prose(k, 100) for k in range(30)]
    noisy = [re.sub(" ", "$$$ ", prose(100 + k, 100)).upper() for k in range(10)]
    docs, trusted = documents(spark, clean + noisy), documents(spark, clean[:20])
    assert {r["doc_id"] for r in judge_texts(docs, trusted).where("kept").collect()} == set(range(30))
    losses = {r["doc_id"]: r["difference"] for r in score_loss_difference(docs, trusted).collect()}
    assert max(losses[i] for i in range(20)) < min(losses[i] for i in range(30, 40))


def test_poor_text_in_plain_words_is_told_from_trusted_text(spark):
    rng, filler = random.Random(6), "click here offer cheap deal winner bonus order prize today".split()
    clean = [". ".join(prose(100 * k + j, 8).capitalize() for j in range(12)) + "." for k in range(40)]
    poor = [". ".join(" ".join(rng.choices(filler, k=8)).capitalize() for _ in range(12)) + "." for _ in range(10)]
    got = judge_texts(documents(spark, clean + poor), documents(spark, clean[:20])).collect()
    assert not any(r["base_failed"] for r in got) and {r["doc_id"] for r in got if r["kept"]} == set(range(40))


def test_every_good_text_is_trusted(spark, tmp_path):
    ids = spark.range(12_000).withColumnRenamed("id", "doc_id")
    ids.withColumn("text", F.lit("a b")).write.parquet(f"{tmp_path}/documents.parquet")
    labels = ids.withColumn("quality", F.when(F.col("doc_id") < 11_000, 1).otherwise(0))
    labels.union(labels.limit(5)).write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.trusted_texts(spark, str(tmp_path)).count() == 11_000


def brute_losses(texts, target):
    """Mean loss per word of each text under word-pair counts of ``target`` and of all texts."""
    vocabulary, models = {w for t in texts for w in t.split()}, []
    for side in (target, texts):
        pairs = Counter(p for t in side for p in zip(["", *t.split()], t.split()))
        single = Counter(w for t in side for w in ["", *t.split()])
        models.append((pairs, single, single.total() + len(vocabulary) + 1))

    def loss(text, pairs, single, total):
        steps = list(zip(["", *text.split()], text.split()))
        return -sum(math.log((pairs[s] + 20 * (single[s[1]] + 1) / total) / (single[s[0]] + 20)) for s in steps) / len(steps)

    return [tuple(loss(text, *model) for model in models) for text in texts]


@pytest.mark.parametrize("block_bytes", [1 << 23, 3000])
def test_losses_count_every_word(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(loss_difference, "BLOCK_BYTES", block_bytes)
    # 3,000 words that occur once each, besides frequent ones.
    texts = [prose(k, 40) + " " + " ".join(f"rare{k}x{i}" for i in range(50)) for k in range(60)]
    texts += [prose(0, 40) + " rare1x1", prose(0, 40) + " rare50x1"]
    got = {r["doc_id"]: r for r in score_loss_difference(documents(spark, texts), documents(spark, texts[:20])).collect()}
    for i, (target, background) in enumerate(brute_losses(texts, texts[:20])):
        assert (got[i]["target_loss"], got[i]["background_loss"]) == pytest.approx((target, background), abs=1e-6)
    assert got[60]["difference"] < got[61]["difference"]


def test_quality_votes_on_held_out_texts(spark):
    clean = [prose(k, 60) for k in range(60)]
    noisy = [re.sub(" ", "!! ", prose(100 + k, 60)).upper() for k in range(20)]
    labelled = spark.createDataFrame([(t, 1) for t in clean[:40]] + [(t, 0) for t in noisy[:10]], "text string, label int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(documents(spark, clean[40:] + noisy[10:]), labelled).collect()}
    assert min(scores[i] for i in range(20)) > 0.7 > 0.3 > max(scores[i] for i in range(20, 30))


def test_toxicity_folds_disguises_and_respects_exceptions():
    lexicon = Lexicon({fold("clown").strip(): 5.0}, (fold("clown fish").strip(),), slope=20, offset=-3)
    bad = ["what a clown", "what a C1OWN!", "what a сlоwn", "clown​ of a clown fish", "ｃlown"]
    good = ["a clown fish", "uncrowned", "", None, "down"]
    assert min(map(lexicon.score, bad)) > 0.7 > 0.3 > max(map(lexicon.score, good))


def test_lexicon_is_learned_from_labels(spark):
    toxic = [prose(k, 50) + " blighter " + prose(k + 500, 20) for k in range(20)]
    clean = [prose(1000 + k, 70) for k in range(60)]
    labelled = spark.createDataFrame([(t, 1) for t in toxic] + [(t, 0) for t in clean], "text string, label int")
    lexicon = learn_lexicon(labelled)
    assert any(fold("blighter").strip().startswith(term) for term in lexicon.weights)
    assert lexicon.score("you blighter") > 0.7 > lexicon.score("you there")


def test_url_rules(spark):
    urls = {
        "http://www.example.com/en/1": ("www.example.com/en/", "allow"),
        "https://Shop.Example.COM/en/x?q=/fr/": ("example.com/en/", "block"),
        "https://example.com/de/": ("com/", "allow"),
        "http://a.net/es/": ("net/es/", "block"),
        "http://a.net/esx": (None, "allow"),
        "http://notexample.com?x": (None, "allow"),
        "http://internet/es/": (None, "allow"),
        "example.com/en/": (None, "allow"),
        None: (None, "allow"),
    }
    rules = spark.createDataFrame(DEFAULT_RULES, "verdict string, host string, path string")
    pages = spark.createDataFrame([(u, "clash") for u in [*urls, None]], "url string, rule string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 1
    assert {r["url"]: (r["rule"], r["verdict"]) for r in got} == urls
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls) + 1


def test_preferences_share_a_prompt_and_mask_answers(spark):
    shared = [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "why")]
    schema = "pair_id int, turn int, role string, text string"
    chosen = spark.createDataFrame([(1, *t) for t in [*shared, (3, "assistant", "because")]] + [(2, 0, "user", None)], schema)
    rejected = spark.createDataFrame([(1, *t) for t in [*shared, (3, "assistant", "no"), (4, "user", "oh")]], schema)
    (row,) = format_preferences(chosen, rejected).collect()
    assert row["prompt"].count("<|end|>") == 3 and row["prompt"].count("hello") == 1
    for side, text in (("chosen", "because"), ("rejected", "no")):
        (span,) = row[f"{side}_mask"]
        assert row[side][span["start"] : span["start"] + span["length"]] == text + "\n<|end|>\n"
    pieces = format_preferences(chosen, rejected, 2).orderBy("piece").collect()
    assert "".join(p["prompt"] for p in pieces) == row["prompt"] and "".join(p["rejected"] for p in pieces) == row["rejected"]


OPERATORS = {
    "jaccard": lambda d: jaccard_join.jaccard_components(d),
    "jaccard links": lambda d: jaccard_join.jaccard_components(d, count_links=True),
    "mix": lambda d: source_mix.mix_sources(d),
    "shards": lambda d: shard_documents(d, 4),
    "rules": lambda d: judge_texts(d, d),
    "losses": lambda d: score_loss_difference(d, d),
    "votes": lambda d: score_quality(d, d.select("text", F.lit(1).alias("label"))),
    "toxicity": lambda d: score_toxicity(d, learn_lexicon(d.select("text", F.lit(0).alias("label")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, odd, name):
    got = OPERATORS[name](odd)
    assert sorted(str(r["doc_id"]) for r in got.collect()) == sorted(str(r["doc_id"]) for r in odd.collect())
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_pipeline_keeps_clean_documents_and_columns(spark, odd, tmp_path):
    item = prose(300, 40)
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak = spark.createDataFrame([(20, prose(301, 50) + " " + item, None, "s", None, None, None, None, None, None)], SCHEMA)
    docs = odd.union(leak)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == leak.columns
        ids.append(sorted(r["doc_id"] for r in docs.where("doc_id is not null").collect()))
    assert ids[0] == [0, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 20]
    assert ids[1] == [0, 2, 3, 4, 5, 7, 8, 9, 20]
    assert ids[2] == [0, 2, 3, 4, 5, 7, 8, 9]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()
