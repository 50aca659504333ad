"""Exact and near copies, and the pipeline, against brute force over small tables."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from docmart.llm import exact, near
from docmart.llm.components import connected_components
from docmart.llm.shingles import shingle_hashes, word_hashes
from tests.conftest import data_dir


def made_up(seed: int) -> list[tuple[int | None, str | None]]:
    """Families of texts that drift apart word by word, and odd rows."""
    rng, rows = random.Random(seed), []
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 40, 120]))]
        for _ in range(rng.randrange(1, 25)):
            own = [w if rng.random() > rng.choice([0, 0.02, 0.06]) else f"n{rng.randrange(10**6)}" for w in words]
            rows.append(" ".join(own))
    rows += [None, "", " \n", "one", "ONE", "two words", "É é", "é é"]
    return [*enumerate(rng.sample(rows, len(rows)))]


def brute_groups(rows, words, percent=80):
    sets = {}
    for i, text in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                common = len(sets[i] & sets[j])
                if common and 100 * common >= percent * len(sets[i] | sets[j]) and group[i] > group[j]:
                    group[i], changed = group[j], True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("words, task_shingles", [(2, 2_000_000), (5, 300)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, words, task_shingles):
    monkeypatch.setattr(near, "TASK_SHINGLES", task_shingles)  # the small one deals families into blocks
    rows = made_up(words)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int")
    got = {r.doc_id: tuple(r)[1:] for r in near.near_duplicates(docs, words=words).collect()}
    assert got == brute_groups(rows, words)


def test_near_duplicates_of_repeated_and_nameless_rows(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (None, "x y"), (None, None)]
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted([(r.doc_id, r.component_id, r.kept) for r in got], key=repr) == sorted(
        [(5, 5, True), (5, 5, True), (None, 5, False), (None, None, True), (None, None, True)], key=repr
    )
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_within_the_distance_share_a_key():
    settings, rng = near.Signatures(), np.random.default_rng(1)
    a = rng.integers(0, 256, (500, settings.size), dtype=np.uint8)
    b = a.copy()
    for row in b:
        row[rng.choice(settings.size, settings.distance, replace=False)] ^= rng.integers(1, 256, dtype=np.uint8)
    keys = [near.keys_of(x, settings.kept_places) for x in (a, b)]
    assert (keys[0] == keys[1]).any(1).all()


def test_word_hashes_cut_long_texts_between_words(monkeypatch):
    from docmart.llm import shingles

    text = " ".join(f"Word{i % 97}é" for i in range(5000))
    whole = word_hashes(text)
    monkeypatch.setattr(shingles, "_SEGMENT", 1000)
    assert (word_hashes(text) == whole).all() and len(set(whole.tolist())) == 97
    assert len(shingle_hashes(whole[:3], 5)) == 1 and len(shingle_hashes(whole[:0], 5)) == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), "chain").distinct().collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(200, 260)}, 7: 7}


def test_exact_copies_equal_plain_grouping(spark):
    rows = [(i, random.Random(i).choice(["a", "b", "A", "", None, "é", f"own {i}"])) for i in range(300)]
    rows += [(900, "twice"), (900, "twice"), (None, "nameless"), (None, "a")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, salt int")
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    got = exact.mark_copies(docs.repartition(5)).collect()
    for r in got:
        text = next(t or "" for i, t in rows if i == r.doc_id and hashlib.sha256((t or "").encode()).hexdigest() == r.text_sha256)
        ids = [i for i in groups[text] if i is not None]
        assert (r.keep_id, r.group_size) == (max(ids, default=None), len(groups[text]))
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    kept = exact.drop_copies(docs.repartition(5)).collect()
    assert {r.text or "" for r in kept} == set(groups) and len(kept) == len(groups)
    assert {r.doc_id for r in kept} == {r.doc_id for r in got if r.kept} and kept[0].digest == "x"
    assert exact.mark_copies(docs.limit(0)).count() == exact.drop_copies(docs.limit(0)).count() == 0


def test_pipeline_keeps_one_clean_document_of_each_text(spark):
    import corpus_pipeline

    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    kept = docs.join(pieces.select("doc_id").distinct(), "doc_id")
    assert kept.count() == kept.select("text").distinct().count() > 0.7 * docs.select("text").distinct().count()


def test_every_stage_reads_odd_and_empty_documents(spark):
    import corpus_pipeline

    folder = data_dir("sf0.001")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    odd = [(1, None, None, None, None), (2, "", "en", "s", 0), (2, "", "en", "s", 0), (None, "x " * 9000, "en", "s", 1)]
    for rows in (odd, []):
        docs = spark.createDataFrame(rows, schema)
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, folder)
            assert name == "packing" or out.columns == docs.columns
            out.collect()


def test_near_duplicates_among_texts_that_share_a_passage(spark):
    """Many texts that are a third one passage come before the pairs, and share keys with them."""
    rng = random.Random(5)
    own = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage = own(40)
    rows = [(i, " ".join(passage + own(80))) for i in range(3000)]
    for i in range(3000, 3200, 2):
        words = passage + own(80)
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:-10] + own(10)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near.near_duplicates(docs, words=2).collect()}
    assert got == {i: i - i % 2 if i >= 3000 else i for i, _ in rows}


@pytest.mark.parametrize("task_signatures", [10_000, 2])
def test_close_signatures_are_tied_though_each_key_has_an_earlier_one_far_away(spark, monkeypatch, task_signatures):
    """As with two short texts that stand inside many longer ones."""
    monkeypatch.setattr(near, "TASK_SIGNATURES", task_signatures)  # the small one deals a key's sets into blocks
    settings, rng = near.Signatures(), np.random.default_rng(2)
    some = lambda *shape: rng.integers(0, 1 << 16, shape, dtype=np.uint16)
    places = settings.kept_places
    far, pair = some(len(places), settings.size), np.repeat(some(1, settings.size), 2, 0)
    pair[1, rng.choice(settings.size, settings.distance, replace=False)] ^= np.uint16(1)
    for own, kept in zip(far, places):
        own[kept] = pair[0, kept]
    rows = [(i, 9, bytearray(x.tobytes())) for i, x in enumerate([*far, *pair])]
    sets = spark.createDataFrame(rows, "node long, n_shingles long, signature binary")
    ties = {tuple(r) for r in near.related_pairs(sets, settings).select("least", "node").collect()}
    assert ties == {(len(far), len(far) + 1)}


def test_sets_that_share_a_key_by_chance_are_parted_not_compared(spark, monkeypatch):
    """As with texts that share one phrase: what is compared must not grow with their number."""
    compared = []
    compare = near.compare_signatures
    monkeypatch.setattr(near, "TASK_SIGNATURES", 50)
    monkeypatch.setattr(near, "compare_signatures", lambda mixed, *args: compared.append(mixed.count()) or compare(mixed, *args))
    settings, rng = near.Signatures(), np.random.default_rng(3)
    for n in (100, 400):
        signatures = rng.integers(0, 1 << 16, (n, settings.size), dtype=np.uint16)
        signatures[:, :settings.chunk_size] = 7
        signatures[n - 1, 10:] = signatures[n - 2, 10:]
        sets = spark.createDataFrame([(i, 9, bytearray(x.tobytes())) for i, x in enumerate(signatures)], "node long, n_shingles long, signature binary")
        ties = {tuple(r) for r in near.related_pairs(sets, settings).select("least", "node").collect()}
        assert ties == {(n - 2, n - 1)}
    assert compared == [0, 0]


def test_a_hot_key_is_split_in_joins_with_stored_sums(spark, monkeypatch):
    from docmart.llm import components

    conf = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        pairs = spark.range(60_000, numPartitions=8).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("node"), F.col("id").alias("other"))
        joined = components._with_least_neighbour(pairs)
        assert joined.collect() and "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in conf:
            spark.conf.unset(name)


def test_stages_decide_by_row_where_ids_are_missing_or_shared(spark):
    from docmart.llm import decontaminate

    words = [f"w{i}" for i in range(60)]
    text, near_copy = " ".join(words), " ".join(words[:58] + ["x", "y"])
    rows = [(1, text, "a"), (None, near_copy, "b"), (1, "something else", "c"), (None, "nameless", "d"), (None, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string")
    assert {r["_id"] for r in near.drop_near_copies(docs).collect()} == set("acde")
    benchmark = spark.createDataFrame([("q", " ".join(words[20:40]))], "item_id string, text string")
    docs = docs.withColumnRenamed("_id", "tag")
    assert {r.tag for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == set("cde")
