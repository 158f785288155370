"""Removal of lines that many documents repeat, with an index of levelled sorted runs.

The index takes line hashes batch by batch.  A run is a table of line hashes,
bucketed and sorted by hash, with the number of documents that hold the line and
the largest of their ids.  A new batch is merged against the runs: what they have
settled is left out, and the rest becomes a run of its own.  As soon as a level
has enough runs, they are merged into one run of the next level.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.common import map_batches, saved
from shelfwise.session import new_work_dir


class LineRuns:
    """Counts documents per line over any number of batches.

    A batch has the columns ``line`` (a hash), ``docs`` and ``last`` (the largest
    document id).  Batches come in any order, and no document is in two of them.
    A line is settled once one run has seen it in ``min_docs`` documents.
    """

    def __init__(self, spark: SparkSession, min_docs: int, runs_per_level: int = 3):
        self.spark, self.min_docs, self.runs_per_level = spark, min_docs, runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[tuple[str, str]]] = [[]]  # each run's table and folder

    def _write(self, rows: DataFrame) -> tuple[str, str]:
        """``rows`` as a run: one sorted file for each bucket of line hashes, so that joins need no shuffle of it."""
        table, folder = f"line_run_{uuid.uuid4().hex}", new_work_dir(self.spark, "line-run")
        writer = rows.repartition(self.buckets, "line").write.format("parquet").bucketBy(self.buckets, "line").sortBy("line")
        writer.option("path", folder).saveAsTable(table)
        return table, folder

    def _merged(self, runs: list[tuple[str, str]]) -> DataFrame:
        """The rows of several runs, summed by line.

        They are read as plain files: Spark takes a union of bucketed tables for
        bucketed although it reads them side by side, and would not sum across them.
        """
        rows = self.spark.read.schema(self.spark.table(runs[0][0]).schema).parquet(*[folder for _, folder in runs])
        return rows.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def add(self, batch: DataFrame) -> None:
        """Adds a batch, without the lines to whose fate it adds nothing."""
        for table, _ in (run for level in self.levels for run in level):
            settled = self.spark.table(table).where(F.col("docs") >= self.min_docs).select("line", F.col("last").alias("known_last"))
            same = (batch["line"] == settled["line"]) & (settled["known_last"] >= batch["last"])
            batch = batch.join(settled.hint("merge"), same, "left_anti")
        self.levels[0].append(self._write(batch))
        for i, level in enumerate(self.levels):
            if len(level) >= self.runs_per_level:
                if i + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[i + 1].append(self._write(self._merged(level)))
                self.levels[i] = []

    def frequent(self) -> DataFrame:
        """``line`` and ``last`` of the lines found in ``min_docs`` documents or more."""
        rows = self._merged([run for level in self.levels for run in level])
        return rows.where(F.col("docs") >= self.min_docs).select("line", "last")


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """The hash of a line stripped of outer white space and with a-z for A-Z; None if it is shorter than ``min_chars``."""
    key = line.strip().lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _hashed_lines(docs: DataFrame, min_chars: int, batches: int) -> DataFrame:
    """``doc_id``, ``line`` and ``batch`` for each document and each different long line of it."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        places, found = [], []
        for place, text in enumerate(batch.column("text").cast(pa.binary())):
            own = {line_hash(line, min_chars) for line in (text.as_py() or b"").split(b"\n")} - {None}
            places += [place] * len(own)
            found += own
        columns = [batch.column("doc_id").take(pa.array(places, pa.int64())), pa.array(found, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "line"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("line", T.BinaryType())])
    lines = map_batches(docs.select("doc_id", "text").where("doc_id is not null"), work, schema)
    return lines.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without outer white space and with a-z for A-Z.  A line of
    at least ``min_chars`` characters that at least ``min_docs`` documents hold
    stays only in the one with the largest ``doc_id``, each time it stands there.
    The documents enter the index in ``batches`` parts.

    A NULL or empty text is one empty line and stays as it is.  Rows that repeat a
    ``doc_id`` count as one document.  A row without ``doc_id`` is never counted
    and keeps its lines.  Existing columns named ``n_lines`` or ``n_dropped`` are
    replaced.
    """
    spark = docs.sparkSession
    lines = saved(_hashed_lines(docs, min_chars, batches), "lines")
    runs = LineRuns(spark, min_docs)
    for batch in range(batches):
        own = lines.where(F.col("batch") == batch).select("line", "doc_id").distinct()
        runs.add(own.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last")))
    frequent = saved(runs.frequent(), "frequent-lines")
    doomed = lines.join(frequent, "line").where("doc_id < last").groupBy("doc_id").agg(F.collect_set("line").alias("_doomed"))

    kept = docs.drop("n_lines", "n_dropped", "_doomed")
    schema = T.StructType([*kept.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    place = kept.columns.index("text")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, counts, dropped = [], [], []
        for text, cut in zip(batch.column("text").cast(pa.binary()), batch.column("_doomed"), strict=True):
            text, cut = text.as_py(), cut.as_py()
            before = (text or b"").count(b"\n") + 1
            if cut:
                cut = set(cut)
                rest = [line for line in text.split(b"\n") if line_hash(line, min_chars) not in cut]
                text = b"\n".join(rest)
                dropped.append(before - len(rest))
            else:
                dropped.append(0)
            texts.append(text)
            counts.append(before)
        columns = batch.columns[:-1]
        columns[place] = pa.array(texts, pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())], names=schema.names)

    return map_batches(kept.join(doomed, "doc_id", "left").select(*kept.columns, "_doomed"), work, schema)
