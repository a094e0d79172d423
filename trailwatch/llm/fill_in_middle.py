"""Fill-in-the-middle training texts: a document's middle moved to its end.

A text is read as units, by default its lines.  Each row gets a pattern of its own
that takes the units of the prefix and of the middle by their counts, so one match gives all three parts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE)))


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers of 32 bits, drawn from the seed and a document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = LINES, seed: int = 7,
                   percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """(doc_id, n, form, output) for every row: its number of units and the text to train on.

    Two cuts are drawn between units, ends included.  ``form`` is psm (prefix, suffix,
    middle), spm (suffix, prefix, middle) or plain.  Plain texts are left as
    they are: empty ones, those that hold one of the marks, and all but ``percent`` of the rest.  A null
    text counts as empty.  Rows that repeat an id are cut by the same draws; those without an id share one draw.

    ``unit`` is a regular expression that must leave nothing of a text between its matches.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                          F.regexp_count(text, F.lit(unit)).cast("long").alias("n"))
    one, other, use, order = draws(F.col("doc_id"), seed)
    first, second = (pick(one % (F.col("n") + 1), other % (F.col("n") + 1)) for pick in (F.least, F.greatest))
    plain = (F.col("text") == "") | F.col("text").rlike(_MARK) | (use % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    # Possessive counts give nothing back, so the match neither recurses nor tries again on long texts.
    pattern = F.format_string(rf"(?s)\A((?:{unit.replace('%', '%%')}){{%d}}+)((?:{unit.replace('%', '%%')}){{%d}}+)(.*)\z",
                              first, second - first)
    moved = F.regexp_replace("text", pattern, F.when(form == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(
        f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2"))
    return counted.select("doc_id", "n", form.alias("form"), F.when(plain, F.col("text")).otherwise(moved).alias("output"))


def parts(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a text that is not plain."""
    pieces = F.split(output, _MARK)
    suffix_first = form == "spm"
    first, second, third = (F.get(pieces, F.lit(k)) for k in (1, 2, 3))
    return F.when(suffix_first, second).otherwise(first), third, F.when(suffix_first, first).otherwise(second)


def restored(output: Column, form: Column) -> Column:
    """The original text."""
    return F.when(form == "plain", output).otherwise(F.concat(*parts(output, form)))
