"""Texts with their middle moved to the end: cuts against plain Python, and exact restoring."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from trailwatch.llm.fill_in_middle import fill_in_middle, parts, restored

TEXTS = [None, "", "\n", "one", "one\ntwo\n\nthree", "é\n𝄞𝄞\r\nß", "$1 \\2 %d\n{3}\n", "a <P> b\nc", "a <P\n> <S\n", "\n" * 7,
         "x\n" * 200_000, "y" * 300_000 + "\n" + "z" * 10] * 6


def expected(doc_id, text):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", text
    if h[3] % 100 < 50:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_restored_texts(spark):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, form string, n int")
    cut = fill_in_middle(docs.repartition(4))
    rows = cut.withColumn("back", restored(F.col("output"), F.col("form"))).withColumn(
        "middle", parts(F.col("output"), F.col("form"))[1]).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert (r.n, r.form, r.output) == expected(r.doc_id, text)
        assert r.back == text
        assert r.form == "plain" or r.output.endswith(f"<M>{r.middle}")


@pytest.mark.parametrize(("percent", "forms"), [(0, {"plain"}), (100, {"spm"})])
def test_settings_and_other_units(spark, percent, forms):
    docs = spark.createDataFrame([(i, "one two  three") for i in [1, 2, 2, None]], "id int, body string")
    rows = fill_in_middle(docs, "id", "body", unit=r"\s*\S+", percent=percent, suffix_first_percent=100).collect()
    assert {r.form for r in rows} == forms and [r.n for r in rows] == [3] * 4
    assert fill_in_middle(docs.limit(0), "id", "body").count() == 0
