"""Mixing sources by temperature, as blocks that each hold every source in its share.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are), divided by the sum of these powers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trailwatch.llm.tables import stored

ADDED = ["mix_copy", "mix_block", "mix_order"]
CELL_ROWS = 2_000
BROADCAST_SOURCES = 50_000


def mixture_at(totals: DataFrame, exponents: list[float]) -> DataFrame:
    """(exponent, entropy, repeats) of the weights that each exponent gives.

    ``totals`` has one row per source with its share of all tokens.  Repeats is how
    often the most repeated source is read while each source is read at least once.
    """
    tried = totals.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("exponent")).withColumn(
        "power", F.pow("share", "exponent"))
    sums = tried.groupBy("exponent").agg(
        F.sum("power").alias("all"), F.sum(F.col("power") * F.log("power")).alias("plogp"),
        (F.max(F.col("power") / F.col("share")) / F.min(F.col("power") / F.col("share"))).alias("repeats"))
    return sums.select("exponent", (F.log("all") - F.col("plogp") / F.col("all")).alias("entropy"), "repeats")


def choose_exponent(totals: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None,
                    steps: int = 5, cuts: int = 8) -> float:
    """The largest exponent that reaches ``min_entropy``, or the smallest that keeps to ``max_repeats``.

    Both fall as the exponent grows.  Each step tries several exponents in one
    pass over the sources and keeps the interval that holds the target.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    low, high = 0.0, 1.0
    for _ in range(steps):
        tried = [low + (high - low) * k / cuts for k in range(cuts + 1)]
        for row in sorted(mixture_at(totals, tried).collect()):
            above = row.repeats > max_repeats if min_entropy is None else row.entropy >= min_entropy
            if above:
                low = row.exponent
            else:
                high = row.exponent
                break
        else:
            return high
    return high if min_entropy is None else low


def source_parts(powers: DataFrame, budget: int | None = None) -> DataFrame:
    """``powers`` with mix_part, the tokens that the mixture reads of each source, and mix_passes, the passes that takes.

    Parts are whole tokens.  What exceeds a whole number by a hundredth of a token
    is taken for rounding, so a full pass neither loses its last document nor starts another pass.
    """
    total, least = powers.agg(F.sum("power"), F.min(F.col("power") / F.col("held"))).first()
    tokens = budget if budget is not None else (total or 1) / (least or 1)
    part = F.col("power") * (tokens / (total or 1))
    return powers.withColumn("mix_part", F.ceil(part - F.least(F.lit(0.01), part / 2))).withColumn(
        "mix_passes", F.ceil(F.col("mix_part") / F.col("held")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_repeats: float | None = 2.0, min_entropy: float | None = None, budget: int | None = None,
                blocks: int = 64, seed: int = 0, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The rows of ``docs`` as the mixture reads them, with mix_copy (from 1), mix_block (from 0) and mix_order.

    Give ``max_repeats`` or ``min_entropy`` (in nats) to choose the exponent.  ``budget``
    is the mixture's size in tokens; by default it is the least that reads every
    document at least once.  Tokens are estimated as a quarter of a text's bytes, at least 1.

    A source is read in passes, each a permutation of its own, until its part of
    the budget is used up, so the last pass may be partial.  Its stream is then cut
    into ``blocks`` equal parts; a block of the mixture takes one part of every
    source, ordered by mix_order.  Rows with a null source are a source of their own;
    repeated rows count as often as they occur.  Columns of docs that are named like the new ones are replaced.
    """
    own = {name: f"c{k}" for k, name in enumerate(docs.columns)}  # names that meet none of the working columns
    id_col, text_col, source_col = own[id_col], own[text_col], own[source_col]
    rows = docs.toDF(*own.values()).withColumns({
        "mix_source": F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")),
        "mix_tokens": F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce(text_col, F.lit(""))) / 4)).cast("long")})
    sizes = stored(rows.groupBy("mix_source").agg(F.sum("mix_tokens").alias("held"), F.count("*").alias("rows")),
                   "source-sizes")
    shares = sizes.crossJoin(sizes.agg(F.sum("held").alias("whole"))).withColumn("share", F.col("held") / F.col("whole"))
    exponent = choose_exponent(shares, None if min_entropy is not None else max_repeats, min_entropy)
    plan = source_parts(shares.withColumn("power", F.pow("share", F.lit(exponent))), budget).select(
        "mix_source", "mix_part", "mix_passes", F.ceil(F.col("rows") / cell_rows).alias("mix_cells"))
    if sizes.count() <= BROADCAST_SOURCES:  # a large source then stays where it is read
        plan = F.broadcast(plan)

    # The order of a pass is that of a hash.  Cells are equal ranges of it, so tokens can be summed cell by cell.
    draw = F.shiftrightunsigned(F.xxhash64(id_col, "mix_copy", F.lit(seed), F.when(F.col(id_col).isNull(), F.col(text_col))), 12)
    read = (rows.join(plan, "mix_source")
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_passes").cast("int"))))
            .withColumn("mix_order", draw)
            .withColumn("mix_cell", F.floor(F.col("mix_order") / float(1 << 52) * F.col("mix_cells"))))
    cell = ["mix_source", "mix_copy", "mix_cell"]
    before = read.groupBy(*cell).agg(F.sum("mix_tokens").alias("mix_held")).withColumn(
        "mix_before", F.sum("mix_held").over(W.partitionBy("mix_source").orderBy("mix_copy", "mix_cell")) - F.col("mix_held"))
    within = W.partitionBy(*cell).orderBy("mix_order").rowsBetween(W.unboundedPreceding, 0)
    placed = (read.withColumn("mix_upto", F.sum("mix_tokens").over(within))
              .join(before.drop("mix_held"), cell)
              .withColumn("mix_at", F.col("mix_before") + F.col("mix_upto") - F.col("mix_tokens"))
              .where(F.col("mix_at") < F.col("mix_part")))
    return placed.withColumn("mix_block", F.floor(F.col("mix_at") / F.col("mix_part") * blocks).cast("int")).select(
        *[F.col(c).alias(name) for name, c in own.items() if name not in ADDED], *ADDED)
