"""Corpus operators on small rows, odd ones included, against plain Python versions.

All texts, addresses and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailwatch.llm import (exact_duplicates, mixing, near_duplicates, nearest_vectors, packing, quality, secrets,
                            toxicity, url_rules)
from trailwatch.llm.graph import components
from trailwatch.llm.token_rollups import TokenRollup, count_tokens
from trailwatch.session import scratch_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, component long"


def words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = words(rng, 120)
    out = [None, "", "  \t\n", "one", "ONE", "one two", "é É", "é é", "word " * 9000]
    for _ in range(60):  # variants of one text, some alike and some not
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(99))
        out.append(" ".join(copy))
    out += [" ".join(words(rng, rng.randrange(3, 60))) for _ in range(30)]
    return out + out[5:20] + [out[10].upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{min(i % 7, 2)}", 0, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def shingles(text):
    own = lower(text).encode().split()
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(docs, texts, percent):
    sets = [shingles(t) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs, percent=percent, block_documents=7).collect()}
    assert [found[i].component_id for i in range(len(texts))] == smallest
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(5, 60)] + [(100, 90)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 5 for i in range(5, 61)} | {90: 90, 100: 90}


@pytest.mark.parametrize("key_bits", [64, 3])
def test_exact_duplicates_also_with_colliding_keys(docs, texts, key_bits):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(lower(t), []).append(i)
    found = exact_duplicates.duplicate_groups(docs, key_bits=key_bits, bucket_texts=10).collect()
    assert len(found) == len(texts)
    for r in found:
        text = lower(texts[r.doc_id])
        assert (r.keep_id, r.group_size) == (max(groups[text]), len(groups[text]))
        assert r.kept == (r.doc_id == r.keep_id)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_packing_round_trip(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    least = max(rows.length.sum() / 64, (rows.length > 32).sum())  # two pieces of over half never share
    assert rows.sequence_id.nunique() <= 1.02 * least + 1
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert pieces.length.sum() == len(ids) and (pieces.length.iloc[1:] == 64).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())


def test_mixing_reads_all_and_keeps_to_the_limit(docs, texts):
    rows = mixing.mix_sources(docs, max_repeats=2.0, blocks=4, cell_rows=5).toPandas()
    assert set(rows.doc_id) == set(range(len(texts)))
    assert rows.groupby("doc_id").size().max() <= 2
    assert not rows.duplicated(["doc_id", "mix_copy"]).any()
    assert set(rows.mix_block) == {0, 1, 2, 3}


def test_mixing_reads_large_sources_to_their_last_token(spark):
    held = [100_000_000_007, 2_500_000_001, 300_000_000_019, 7]
    powers = spark.createDataFrame([(h, (h / sum(held)) ** e, e) for e in (1.0, 0.97) for h in held],
                                   "held long, power double, exponent double")
    same = mixing.source_parts(powers.where("exponent = 1")).collect()
    assert [(r.mix_part, r.mix_passes) for r in same] == [(h, 1) for h in held]
    assert all(r.mix_part >= r.held for r in mixing.source_parts(powers.where("exponent < 1")).collect())


def test_mixing_to_an_entropy(spark):
    shares = spark.createDataFrame([(0.9,), (0.1,)], "share double")
    exponent = mixing.choose_exponent(shares, min_entropy=0.6)
    weight = 0.9 ** exponent / (0.9 ** exponent + 0.1 ** exponent)
    entropy = -weight * np.log(weight) - (1 - weight) * np.log(1 - weight)
    assert entropy == pytest.approx(0.6, abs=1e-3)


def test_secret_spans():
    text = 'API_KEY="x7Gh29Lmq0" token: abc password = ${API_KEY} AKIA' + "A1" * 9 + " " + "0f" * 12
    spans = [(kind, text[start:end]) for start, kind, end, _ in secrets.secret_spans(text, 0.5)]
    assert ("assign", 'API_KEY="x7Gh29Lmq0') in spans and ("named", "x7Gh29Lmq0") in spans
    assert ("access", "AKIA" + "A1" * 9) in spans and ("hex", "0f" * 12) in spans
    assert not any("abc" in s for _, s in spans)
    passed_on = 'seed = "q9Zx81Lwv3" \npassword = seed'
    assert [passed_on[a:b] for a, kind, b, _ in secrets.secret_spans(passed_on, 0.5) if kind == "named"] == ["q9Zx81Lwv3"]


@pytest.mark.parametrize(("text", "expected"), [
    ('host: str = "localhost"\npassword: str = "x7Gh29Lmq0"', ["x7Gh29Lmq0"]),
    ('seed: str = "q9Zx81Lwv3"\npassword: str = "changeme"\ndef login(token: str): ...', []),
    ('password: Optional[str] = "x7Gh29Lmq0"; token: str | None = \'q9Zx81Lwv3\'', ["x7Gh29Lmq0", "q9Zx81Lwv3"]),
    ("const password: &'static str = \"x7Gh29Lmq0\"", ["x7Gh29Lmq0"]),
    ('def login(password:str="x7Gh29Lmq0")', ["x7Gh29Lmq0"]),
    ('env: SEED="x7Gh29Lmq0"\npassword: $SEED', ["x7Gh29Lmq0"]),
    ("password: x7Gh29Lmq0Q=\n", ["x7Gh29Lmq0Q="]),
    ('value = "localhost"\nvalue = "x7Gh29Lmq0"\npassword = value\nvalue = "q9Zx81Lwv3"', ["x7Gh29Lmq0"]),
    ('value = "x7Gh29Lmq0"\nvalue = value.strip()\npassword = value', ["x7Gh29Lmq0"]),
    ('password = value\nvalue = "x7Gh29Lmq0"', ["x7Gh29Lmq0"]),
])
def test_secrets_in_typed_declarations_and_reassigned_names(text, expected):
    assert [text[a:b] for a, kind, b, _ in secrets.secret_spans(text, 0.5) if kind == "named"] == expected


def test_url_rules(spark):
    urls = {1: ("http://A.Example.net/en/1?q", "allow"), 2: ("https://b.net/x", "block"), 3: (None, "allow"),
            4: ("no scheme/net/", "allow"), 5: ("http://example.com/de/#t", "block"), 6: ("http://notexample.com/de/", "allow"),
            7: ("http://net", "allow"), 8: ("http://b.net/x", "block")}
    pages = spark.createDataFrame([(k, u, "x") for k, (u, _) in urls.items()], "page_id long, url string, host string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")],
                                  "host string, path string, verdict string")
    found = {r.page_id: r for r in url_rules.judge_urls(pages, rules).collect()}
    assert {k: r.verdict for k, r in found.items()} == {k: v for k, (_, v) in urls.items()}
    assert found[1].rule == "example.net/en/" and found[1].host == "a.example.net" and found[3].rule is None


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 8)).round(2)
    x[300:420] = x[300]
    odd = [(700, None), (701, [0.0] * 8), (702, [float("nan")] * 8), (None, [1.0] * 8)]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5, list_vectors=100, search_ratio=9.0,
                                            searched_lists=99, copies=1).toPandas()
    for i in range(0, 600, 20):
        scores = (x * x[i]).sum(axis=1)
        scores[i] = -np.inf
        expected = np.lexsort((np.arange(600), -scores))[:5]
        assert found[found.query_id == i].sort_values("rank").vec_id.tolist() == expected.tolist()


def test_nearest_vectors_of_many_clusters(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(100, 32))
    x = np.repeat(centres, 40, axis=0) + 0.3 * rng.normal(size=(4000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5, list_vectors=20).toPandas()
    scores = x[::20] @ x.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    expected = {(20 * q, v) for q, best in enumerate(np.argsort(-scores, axis=1)[:, :5]) for v in best}
    assert len(expected.intersection(zip(found.query_id, found.vec_id, strict=True))) > 0.9 * len(expected)


def test_nearest_vectors_from_small_lists(spark):
    x = np.random.default_rng(4).normal(size=(300, 8))
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    for k, found in ((20, 20), (400, 299)):
        nearest = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=k, list_vectors=10, copies=2)
        assert {r["count"] for r in nearest.groupBy("query_id").count().collect()} == {found}


def test_token_rollup_batches(spark, docs):
    rollup = TokenRollup(spark, scratch_path(spark, "test-rollup"))
    counts = count_tokens(docs)
    assert rollup.commit("first", upserts=counts) and not rollup.commit("first", upserts=counts)
    revised = counts.where("doc_id in (3, 20)").withColumn("tokens", F.lit(1000)).withColumn("source", F.lit("new"))
    rollup.commit("second", upserts=revised, deletes=spark.createDataFrame([(5,), (9999,)], "doc_id long"))
    now = {r.doc_id: r for r in counts.collect()}
    totals = rollup.totals().agg(F.sum("documents"), F.sum("tokens")).first()
    assert totals[0] == len(now) - 1
    assert totals[1] == sum(r.tokens for r in now.values()) - sum(now[i].tokens for i in (3, 5, 20)) + 2000
    assert rollup.totals().where("source = 'new'").first().documents == 2


@pytest.mark.parametrize("table", ["documents", "odd"])
def test_quality_and_toxicity_on_held_out_rows(spark, data_root, sf_dir, table):
    folder = sf_dir if table == "documents" else os.path.join(data_root, "odd")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    good = quality.quality_scores(docs, labels.where(~held_out))
    toxic = toxicity.score_toxicity(docs, labels.where(~held_out))
    assert good.count() == toxic.count() == docs.count()
    assert good.where("score is null or score < 0 or score > 1").isEmpty()
    if table == "documents":
        unseen = labels.where(held_out)
        both = good.join(unseen, "doc_id").toPandas()
        assert (both.predicted == both.quality).mean() > 0.9
        wrong = toxic.withColumnRenamed("toxic", "p").join(unseen, "doc_id").where("is_toxic and toxic = 0").count()
        assert wrong == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (near_duplicates.near_duplicate_classes(none), exact_duplicates.duplicate_groups(none),
                   packing.pack_documents(none), mixing.mix_sources(none), secrets.find_secrets(none),
                   quality.quality_scores(none, labels), toxicity.score_toxicity(none, labels), count_tokens(none),
                   nearest_vectors.nearest_vectors(none.selectExpr("doc_id vec_id", "array(1D) embedding"), F.lit(True))):
        assert result.count() == 0
