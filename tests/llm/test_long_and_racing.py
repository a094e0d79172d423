"""Texts that once took forever or failed, batches committed twice at once, and clashing column names.

All texts and credentials are made up for the tests.
"""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailwatch.llm import mixing, secrets, token_rollups
from trailwatch.llm.tables import without_ids
from trailwatch.llm.tokens import default_vocabulary, encoding, read_ranks, token_ids
from trailwatch.session import scratch_path

SECRET = 'password: Map<K, List<T>> | None = "x7Gh29Lmq0"'


@pytest.mark.parametrize("line", ["x: " + "A<>|" * 25_000, "x: A<" * 25_000, "a:" * 50_000, "token = " * 20_000,
                                  "".join(f"token{k} = token{k + 1}\n" for k in range(20_000))])
def test_secret_scan_reads_long_texts_in_time(line):
    began = time.monotonic()
    spans = secrets.secret_spans(f"{line}\n{SECRET}", 0.5)
    assert time.monotonic() - began < 10
    assert (len(line) + 1 + SECRET.index("x7"), "named") in {(start, kind) for start, kind, _, _ in spans}


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b \n c", "\n" * 1_000_000, " \n　" * 400_000 + "\nword", "a  b"])
def test_token_ids_of_long_blank_runs(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = token_ids(encoding(read_ranks(default_vocabulary())), text)
    assert np.array_equal(found, tokenizer.encode(text, add_special_tokens=False).ids)


def test_a_batch_that_two_runs_commit_at_once_counts_once(spark, monkeypatch):
    folder = scratch_path(spark, "test-race")
    rollup, other = (token_rollups.TokenRollup(spark, folder) for _ in range(2))
    batch = spark.createDataFrame([(1, "web", "en", "v", 10)], "doc_id long, source string, lang string, tokenizer string, tokens long")
    monkeypatch.setattr(token_rollups.TokenRollup, "committed", lambda self, batch: False)
    assert rollup.commit("one", upserts=batch) and other.commit("one", upserts=batch.limit(1))
    assert [(r.documents, r.tokens) for r in rollup.totals().collect()] == [(1, 10)]
    rollup.commit("two", upserts=batch.withColumn("tokens", F.lit(7)))
    assert [(r.documents, r.tokens) for r in rollup.totals().collect()] == [(1, 7)]


def test_columns_named_like_working_ones_are_kept(spark):
    names = ["doc_id", "text", "source", "mix_source", "mix_tokens", "mix_at", "mix_part", "filter_block", "filter_mask", "dropped_id"]
    docs = spark.createDataFrame([(i, "some words " * (i % 5), f"s{i % 2}", *[str(i)] * 7) for i in range(40)], names)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == names + mixing.ADDED
    assert all(r.mix_source == r.mix_at == r.mix_part == str(r.doc_id) for r in mixed.collect())
    left = without_ids(docs, "doc_id", spark.range(10).withColumnRenamed("id", "doc_id"))
    assert left.columns == names and sorted(r.doc_id for r in left.collect()) == list(range(10, 40))
