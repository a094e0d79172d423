"""Token totals by source, language and tokeniser version, kept up to date by signed changes."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm.tables import stored
from trailwatch.llm.tokens import default_vocabulary, encoding, read_ranks, token_ids
from trailwatch.sources.snapshots import new_snapshot_path

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
LEDGER = f"doc_id long, {TOTALS}"


def count_tokens(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) for every row; a null text has no tokens.

    The tokeniser's version is the name of its vocabulary file.
    """
    path = vocabulary or default_vocabulary()
    version = os.path.splitext(os.path.basename(path))[0]
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for batch in batches:
            tokens = [len(token_ids(encoder, text.as_py() or "")) for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens, pa.int64())],
                                             ["doc_id", "source", "lang", "tokens"])

    return (docs.select(F.col(id_col).cast("long"), F.col(source_col).cast("string"), F.col(lang_col).cast("string"),
                        text_col)
            .mapInArrow(counted, "doc_id long, source string, lang string, tokens long")
            .withColumn("tokenizer", F.lit(version)))


class TokenRollup:
    """Totals in a folder on shared storage, changed in batches.

    Each batch has signed rows: +1 document and its tokens for an insert, -1 and
    the tokens once counted for a delete, and both for a revised text.  Their sums by source, language and
    tokeniser are stored beside them, and totals add up these sums only.  A batch is
    committed when its sums are complete; committing the same batch again changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _complete(self, batch: str = "*") -> list[str]:
        """The folder of each committed batch.

        An attempt that broke off has no success marker and is never read.  Where two runs
        have both finished a batch, the one that began first counts.
        """
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{batch}/*/totals/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        attempts = sorted((f.getPath().getParent().getParent().toString() for f in found or []), reverse=True)
        return sorted({attempt.rpartition("/")[0]: attempt for attempt in attempts}.values())

    def committed(self, batch: str) -> bool:
        return bool(self._complete(batch))

    def _read(self, part: str, columns: str) -> DataFrame:
        paths = [f"{path}/{part}" for path in self._complete()]
        return self.spark.read.schema(columns).parquet(*paths) if paths else self.spark.createDataFrame([], columns)

    def ledger(self) -> DataFrame:
        """All signed rows so far."""
        return self._read("rows", LEDGER)

    def commit(self, batch: str, upserts: DataFrame | None = None, deletes: DataFrame | None = None) -> bool:
        """Apply a batch; False when it was committed before.

        ``upserts`` has the columns of ``count_tokens``: new documents, and the
        new counts of known ones.  ``deletes`` has doc_id; an unknown id changes nothing.
        A known document's old counts are withdrawn under their old source and language.  Rows without an id only add.
        An id that an upsert repeats counts once, with its largest row.
        """
        if not re.fullmatch(r"[A-Za-z0-9_-]+", batch):
            raise ValueError("a batch is named by letters, digits, dashes and underscores")
        if self.committed(batch):
            return False
        rows = self.spark.createDataFrame([], LEDGER)
        changed = []
        if upserts is not None:
            new = stored(upserts.select("doc_id", "source", "lang", "tokenizer",
                                        F.lit(1).cast("long").alias("documents"),
                                        F.col("tokens").cast("long").alias("tokens")), "token-counts")
            single = new.where("doc_id is not null").groupBy("doc_id", "tokenizer").agg(
                F.max(F.struct("tokens", "source", "lang", "documents")).alias("row")).select(
                "doc_id", "row.source", "row.lang", "tokenizer", "row.documents", "row.tokens")
            rows = rows.unionByName(single).unionByName(new.where("doc_id is null"))
            changed.append(new.select("doc_id", "tokenizer"))
        if deletes is not None:
            changed.append(deletes.select(F.col("doc_id").cast("long").alias("doc_id"),
                                          F.lit(None).cast("string").alias("tokenizer")))
        if changed and self._complete():
            touched = changed[0] if len(changed) == 1 else changed[0].union(changed[1])
            touched = touched.where("doc_id is not null").distinct().select(
                F.col("doc_id").alias("touched_id"), F.col("tokenizer").alias("touched_tokenizer"))
            known = self.ledger().groupBy("doc_id", *KEYS).agg(
                F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")
            old = known.join(touched, (F.col("doc_id") == F.col("touched_id")) & (
                F.col("touched_tokenizer").isNull() | (F.col("tokenizer") == F.col("touched_tokenizer"))), "left_semi")
            rows = rows.unionByName(old.select("doc_id", *KEYS, (-F.col("documents")).alias("documents"),
                                               (-F.col("tokens")).alias("tokens")))
        attempt = new_snapshot_path(f"{self.folder}/{batch}")
        rows.write.parquet(f"{attempt}/rows")
        _summed(self.spark.read.schema(LEDGER).parquet(f"{attempt}/rows")).write.parquet(f"{attempt}/totals")
        return True

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) of all committed batches, without empty groups."""
        return _summed(self._read("totals", TOTALS)).where("documents != 0")


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
