"""The incremental warehouse load: one run per snapshot date.

A run reads the previous run's working tables, the dimension snapshots of
its date and the sales extracted by the end of that date, and writes:

* ``dims/<date>/<dimension>``: the next state of each of the seven
  dimensions, parents first (re-key existing rows, resolve the snapshot's
  parent ids, then a type 1 or type 2 sync);
* ``fact/<date>``: the sales that the run adds to the fact, partitioned by
  year and month of the sale;
* ``runs/<date>/sales_window``, ``sales_staged`` and ``held``: the sales
  first sent since the previous run, those the fact does not hold yet with
  keys resolved, together with the sales that the previous run held back,
  and everything the run had to hold back;
* ``runs/<date>/report``: rows inserted, closed, overwritten and held back
  per table;
* ``target/<date>/...``, ``target_fact/<date>`` and ``aggregate/<date>``: the
  published layer and the monthly sales aggregate;
* ``corrections/<number>``: corrected values of loaded sales, with the tables that
  took the place of those above (see :mod:`shelfwise.plans.corrections`).

Every table is written to a new location, never over a path the plan reads.
Facts are written after the dimensions, only for sales whose id no earlier run
loaded, and into the run's own folder.  Rerunning a run (after a failure at any
point, with the same snapshot and ``as_of``) therefore gives the same state.

A run depends on its inputs and on the runs before it.  Finished runs are filed
under a digest of both, so that any later load of the same history reuses them:
a new snapshot costs one run, a corrected one that run and those after it.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.scalars import load_timestamp
from shelfwise.model import (
    AGGREGATE_SCHEMA, DIMENSIONS, DIMENSIONS_BY_NAME, FACT_SCHEMA, SALES_SOURCE_SCHEMA,
    TYPE1, DimensionSpec,
)
from shelfwise.operators import quality
from shelfwise.operators.aggregates import (
    incremental_monthly_sales, monthly_sales, order_by_month, stamp_aggregate, star_join,
)
from shelfwise.operators.dimensions import HELD, resolve_snapshot, sync_type1, sync_type2
from shelfwise.operators.facts import REASON, correct_facts, fact_rows, resolve_sales, unmatched_rows
from shelfwise.operators.hierarchy import rekey_children
from shelfwise.operators.publish import publish_upsert
from shelfwise.operators.relational import update_where
from shelfwise.session import (
    create_text, empty_frame, finished_tables, new_work_dir, path_exists, read_text, state_root, write_and_read, write_text,
)
from shelfwise.sources.snapshots import (
    as_date, as_timestamp, dimension_snapshot, extracted_before, first_sent, read_table, sales_source,
)

#: Raised by hand when runs are computed or stored in another way, so that all loads start anew.
STORED_FORMAT = 1

SOURCE_NAMES = tuple(d.source for d in DIMENSIONS) + ("purchases",)

# Dimension hierarchies, parents first; no table belongs to two chains.
CHAINS = (
    (DIMENSIONS_BY_NAME["country"], DIMENSIONS_BY_NAME["region"], DIMENSIONS_BY_NAME["store"]),
    (DIMENSIONS_BY_NAME["category"], DIMENSIONS_BY_NAME["subcategory"], DIMENSIONS_BY_NAME["product"]),
    (DIMENSIONS_BY_NAME["customer"],),
)


def in_parallel(*tasks):
    """Run independent Spark jobs from concurrent driver threads; return their results.

    Each task submits its own jobs, so the scheduler can overlap them on idle
    executors.  The first failure is raised after all tasks end.
    """
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]

REPORT_SCHEMA = ("run_date date, table_name string, inserted bigint, closed bigint, "
                 "overwritten bigint, held_back bigint")
HELD_SCHEMA = "table_name string, id_value bigint, reason string"
# Staged sales: the source columns, first extract time, resolved keys and the
# reason a sale was held back (NULL when it loads).
STAGED_SCHEMA = T.StructType(SALES_SOURCE_SCHEMA.fields + [
    T.StructField("first_extracted_at", T.TimestampNTZType()), T.StructField("locn_ky", T.LongType()),
    T.StructField("pdt_ky", T.LongType()), T.StructField("customer_ky", T.LongType()),
    T.StructField(REASON, T.StringType())])


# Corrected values of loaded sales, and the number of the correction that gave them.
CORRECTION_SCHEMA = ("sls_id bigint, correction int, qty bigint, amt decimal(20,2), dscnt decimal(20,2), "
                     "row_updt_tms timestamp_ntz")


def write_sales(sales: DataFrame, path: str, by_month: bool = False) -> None:
    """Replace the fact rows at ``path``, with few files per year and month.

    ``by_month`` says that ``sales`` are read from files of one month each, as this function
    writes them; they are then copied without a shuffle.
    """
    dated = sales.withColumn("year", F.year("transaction_time")).withColumn("month", F.month("transaction_time"))
    if not by_month:
        dated = dated.hint("rebalance", F.col("year"), F.col("month"))
    dated.write.mode("overwrite").option("compression", "zstd").partitionBy("year", "month").parquet(path)


@dataclass
class Sources:
    """The operational extracts: dimension snapshots by source name, and purchases."""

    snapshots: dict[str, DataFrame]
    purchases: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "Sources":
        snaps = {d.source: read_table(spark, base_dir, d.source) for d in DIMENSIONS}
        return cls(snaps, read_table(spark, base_dir, "purchases"))

    def dimension(self, spec: DimensionSpec, date) -> DataFrame:
        return dimension_snapshot(self.snapshots[spec.source], spec, date)

    def sales(self, date) -> DataFrame:
        return sales_source(self.purchases, date)

    def sales_between(self, after, date) -> DataFrame:
        """First-sent rows of the sales whose rows were all extracted after the end
        of ``after`` and by the end of ``date`` (everything by ``date`` if
        ``after`` is None)."""
        rows = extracted_before(self.purchases, date)
        if after is not None:
            start = as_timestamp(as_date(after) + dt.timedelta(days=1))
            rows = rows.filter(F.col("extracted_at") >= load_timestamp(start))
        return first_sent(rows).drop("copies")

    def dates(self) -> list[dt.date]:
        """The snapshot dates that every dimension table holds, oldest first.

        A date that some table lacks is still arriving and not listed.
        """
        held = [rows.select("snapshot_date").distinct() for rows in self.snapshots.values()]
        complete = functools.reduce(DataFrame.union, held).groupBy("snapshot_date").count().filter(
            F.col("snapshot_date").isNotNull() & (F.col("count") == len(held)))
        return sorted(r["snapshot_date"] for r in complete.collect())

    def digests(self, dates: list[dt.date]) -> dict[dt.date, str]:
        """For each run date, a digest of the rows that only this run reads first.

        These are the date's snapshots and the sales extracted since the run
        before.  The sums are taken where the rows lie; one row per table and
        date reaches the driver.
        """
        ends = F.array(*[load_timestamp(as_timestamp(d + dt.timedelta(days=1))) for d in dates])
        arrived = F.date_sub(F.array_min(F.filter(ends, lambda end: end > F.col("extracted_at"))).cast("date"), 1)
        tables = [(n, rows, F.col("snapshot_date")) for n, rows in sorted(self.snapshots.items())]
        sums = []
        for name, rows, date in tables + [("purchases", self.purchases, arrived)]:
            # NULLs leave a hash as it is, so their places are hashed as well.
            row_hash = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
            sums.append(rows.select(date.alias("run_date"), row_hash.cast("decimal(38,0)").alias("hash"))
                        .groupBy("run_date").agg(F.count(F.lit(1)).alias("n"), F.sum("hash").alias("total"))
                        .select("run_date", F.lit(name).alias("name"), "n", "total"))
        found: dict[dt.date, list] = {d: [] for d in dates}
        for r in functools.reduce(DataFrame.union, sums).collect():
            if r["run_date"] in found:
                found[r["run_date"]].append(f"{r['name']}|{r['n']}|{r['total']}")
        return {d: hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest() for d, parts in found.items()}


class Warehouse:
    """Working, target and aggregate tables of one warehouse.

    New runs are stored under ``root``.  ``reused`` maps the dates of runs that
    other loads finished to the roots that hold them.
    """

    def __init__(self, spark: SparkSession, root: str, reused: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reused = {as_date(d): r for d, r in (reused or {}).items()}
        self.corrected: dict[tuple[str, dt.date], str] = {}
        self.corrected_after: dt.date | None = None
        for name in self.corrections():
            self.use_correction(name)

    # -- locations -------------------------------------------------------
    def _path(self, layer: str, run_date) -> str:
        d = as_date(run_date)
        return self.corrected.get((layer, d)) or f"{self.reused.get(d, self.root)}/{layer}/{d.isoformat()}"

    def dim_path(self, run_date, name: str) -> str:
        return f"{self._path('dims', run_date)}/{name}"

    def target_path(self, run_date, name: str) -> str:
        return f"{self._path('target', run_date)}/{name}"

    def run_path(self, run_date, what: str) -> str:
        return f"{self._path('runs', run_date)}/{what}"

    def aggregate_path(self, run_date) -> str:
        return self._path("aggregate", run_date)

    def runs(self, layer: str = "fact") -> list[dt.date]:
        """Dates of the runs whose sales ``layer`` holds in full, oldest first."""
        found = {as_date(name) for name in finished_tables(self.spark, f"{self.root}/{layer}")} | set(self.reused)
        for (of, d), path in self.corrected.items():
            if of == layer:
                (found.add if self._complete(path) else found.discard)(d)
        return sorted(found)

    @property
    def last_run(self) -> dt.date:
        return self.runs()[-1]

    def _complete(self, path: str) -> bool:
        return path_exists(self.spark, f"{path}/_SUCCESS")

    def _before(self, run_date) -> list[dt.date]:
        return [d for d in self.runs() if d < as_date(run_date)]

    def _finished(self, run_date, what: str) -> bool:
        """Whether ``what`` was finished on top of the very runs that now precede ``run_date``."""
        mark = self.run_path(run_date, what)
        return path_exists(self.spark, mark) and read_text(self.spark, mark).strip() == self._history(run_date)

    def _history(self, run_date) -> str:
        return ",".join(["after", *map(str, self._before(run_date))])

    # -- corrected sales -------------------------------------------------
    def corrections(self) -> list[str]:
        """Names of the finished corrections, oldest first."""
        return finished_tables(self.spark, f"{self.root}/corrections")

    def use_correction(self, name: str) -> None:
        """Read the tables that a finished correction wrote instead of those they replace."""
        folder = f"{self.root}/corrections/{name}"
        written = json.loads(read_text(self.spark, f"{folder}/_SUCCESS"))
        self.corrected_after = as_date(written["after"])
        for layer, dates in written["tables"].items():
            self.corrected.update({(layer, as_date(d)): f"{folder}/{layer}/{d}" for d in dates})

    def _with_corrections(self, sales: DataFrame) -> DataFrame:
        """Fact rows made from first-sent sales, with the values that later corrections gave them."""
        names = self.corrections()
        if not names:
            return sales
        stored = self.spark.read.schema(CORRECTION_SCHEMA).parquet(*[f"{self.root}/corrections/{n}/sales" for n in names])
        newest = F.max(F.struct("correction", "qty", "amt", "dscnt", "row_updt_tms"))
        return correct_facts(sales, stored.groupBy("sls_id").agg(newest.alias("_c")).select("sls_id", "_c.*"))

    # -- readers ---------------------------------------------------------
    def _empty_dim(self, spec: DimensionSpec) -> DataFrame:
        return empty_frame(self.spark, spec.schema())

    def dimension(self, run_date, name: str) -> DataFrame:
        """One dimension as a run left it (empty before the first run)."""
        spec = DIMENSIONS_BY_NAME[name]
        if run_date is None:
            return self._empty_dim(spec)
        return self.spark.read.schema(spec.schema()).parquet(self.dim_path(run_date, name))

    def dimensions(self, run_date) -> dict[str, DataFrame]:
        return {d.name: self.dimension(run_date, d.name) for d in DIMENSIONS}

    def fact(self, upto=None) -> DataFrame:
        """The sales fact, or the part of it loaded by runs up to ``upto``."""
        return self._sales("fact", [d for d in self.runs() if upto is None or d <= as_date(upto)])

    def target_fact(self) -> DataFrame:
        return self._sales("target_fact", self.runs("target_fact"))

    def appended(self, run_date) -> DataFrame:
        """The sales that one run added to the fact, read from its own folder only."""
        return self._sales("fact", [run_date])

    def _sales(self, layer: str, run_dates) -> DataFrame:
        if not run_dates:
            return empty_frame(self.spark, FACT_SCHEMA)
        return self.spark.read.schema(FACT_SCHEMA).option("recursiveFileLookup", "true").parquet(
            *[self._path(layer, d) for d in run_dates])

    def _write_sales(self, sales: DataFrame, layer: str, run_date) -> None:
        """Replace one run's part of ``layer``; published sales come from the fact's files."""
        write_sales(sales, self._path(layer, run_date), by_month=layer == "target_fact")

    def target(self, run_date, name: str) -> DataFrame:
        spec = DIMENSIONS_BY_NAME[name]
        return self.spark.read.schema(spec.schema()).parquet(self.target_path(run_date, name))

    def aggregate(self, run_date) -> DataFrame:
        return self.spark.read.schema(AGGREGATE_SCHEMA).parquet(self.aggregate_path(run_date))

    def report(self, run_dates) -> DataFrame:
        paths = [self.run_path(d, "report") for d in run_dates]
        return self.spark.read.schema(REPORT_SCHEMA).parquet(*paths)

    def held(self, run_date) -> DataFrame:
        return self.spark.read.schema(HELD_SCHEMA).parquet(self.run_path(run_date, "held"))

    # -- one run ---------------------------------------------------------
    def load(self, sources: Sources, run_date, previous=None, publish: bool = True,
             stop_after_dimensions: bool = False) -> None:
        """Run the load of ``run_date`` on top of the run ``previous`` (None: empty)."""
        spark = self.spark
        d = as_date(run_date)
        as_of = as_timestamp(d)
        snaps = {s.source: sources.dimension(s, d) for s in DIMENSIONS}
        prev = self.dimensions(previous)
        new: dict[str, DataFrame] = {}

        def load_chain(chain) -> list[DataFrame]:
            held = []
            for spec in chain:
                parent_spec = DIMENSIONS_BY_NAME[spec.parent] if spec.parent else None
                parent = new[spec.parent] if spec.parent else None
                resolved = resolve_snapshot(snaps[spec.source], spec, parent, parent_spec)
                path, mark = self.dim_path(d, spec.name), f"{spec.name}-DONE"
                if not self._finished(d, mark):
                    current = prev[spec.name]
                    if parent is not None:
                        current = rekey_children(current, spec, parent, parent_spec)
                    start = prev[spec.name].select(F.coalesce(F.max(spec.key), F.lit(0))).scalar()
                    sync = sync_type1 if spec.policy == TYPE1 else sync_type2
                    nxt = sync(current, resolved, spec, as_of, start, parent, parent_spec)
                    nxt.write.mode("overwrite").parquet(path)
                    write_text(spark, self.run_path(d, mark), self._history(d))
                new[spec.name] = self.dimension(d, spec.name)
                held.append(resolved.filter(F.col(HELD)).select(
                    F.lit(spec.name).alias("table_name"), F.col(spec.id).alias("id_value"),
                    F.lit("parent").alias("reason")))
            return held

        def stage_window() -> DataFrame:
            return write_and_read(self._window_sales(sources, d, previous), self.run_path(d, "sales_window"))

        # The run's new sales need no dimension and are staged from the start.
        # The snapshots are audited before any dimension of this run is
        # written; then the hierarchies, which share no table, load side by side.
        with ThreadPoolExecutor(max_workers=len(CHAINS) + 1) as pool:
            staging = pool.submit(stage_window)
            quality.gate(snaps)
            chains = [pool.submit(load_chain, c) for c in CHAINS]
            held_parts = [h for f in chains for h in f.result()]
            window = staging.result()
        if stop_after_dimensions:
            return

        staged_path = self.run_path(d, "sales_staged")
        earlier = self.fact(upto=previous) if previous is not None else empty_frame(spark, FACT_SCHEMA)
        sales = unmatched_rows(window, earlier)
        if previous is not None:
            sales = sales.unionByName(self._held_sales(previous).select(*sales.columns))
        staged = write_and_read(resolve_sales(sales, new["store"], new["product"], new["customer"]),
                                staged_path)
        # The sales are audited before anything is appended to the fact.
        quality.gate({"sales": staged})
        appended = self._with_corrections(fact_rows(staged, as_of))
        held_parts.append(staged.filter(F.col(REASON).isNotNull()).select(
            F.lit("sales").alias("table_name"), F.col("id").alias("id_value"), F.col(REASON).alias("reason")))
        held = held_parts[0]
        for h in held_parts[1:]:
            held = held.unionByName(h)
        in_parallel(
            lambda: self._write_sales(appended, "fact", d),
            lambda: held.write.mode("overwrite").parquet(self.run_path(d, "held")),
        )
        held = spark.read.schema(HELD_SCHEMA).parquet(self.run_path(d, "held"))

        tasks = [lambda: self._write_report(d, as_of, new, held)]
        if publish:
            tasks += self._publish_tasks(d, previous, new)
            tasks.append(lambda: self._refresh_aggregate(d, previous, new))
        in_parallel(*tasks)
        write_text(spark, self.run_path(d, "DONE"), self._history(d))

    def _held_sales(self, run_date) -> DataFrame:
        """The sales that a run held back, with their first-sent values."""
        staged = self.spark.read.schema(STAGED_SCHEMA).parquet(self.run_path(run_date, "sales_staged"))
        return staged.filter(F.col(REASON).isNotNull())

    def _window_sales(self, sources: Sources, d: dt.date, previous) -> DataFrame:
        """The sales that arrived for this run, before removing ids the fact holds.

        With the previous run's held-back sales, which are retried, these equal the
        whole sales source as of ``d``, but are read incrementally: every id sent by
        the end of the previous run is either in the fact or was held back by that
        run, so only rows extracted since then are de-duplicated.  The held-back
        sales are known not to be in the fact and are neither compared with it nor
        written here again.
        """
        fresh = sources.sales_between(previous, d)
        if previous is not None:
            fresh = fresh.join(self._held_sales(previous).select(F.col("id").alias("_rid")),
                               F.col("id") == F.col("_rid"), "left_anti")
        return fresh

    def _write_report(self, d: dt.date, as_of, new, held) -> None:
        t = load_timestamp(as_of)
        parts = []
        for spec in DIMENSIONS:
            parts.append(new[spec.name].agg(
                F.count_if(F.col("row_insrt_tms") == t).alias("inserted"),
                F.count_if((F.col("open_close_cd") == "N") & (F.col("row_updt_tms") == t)).alias("closed"),
                F.count_if((F.col("open_close_cd") == "Y") & (F.col("row_updt_tms") == t)
                           & (F.col("row_insrt_tms") < t)).alias("overwritten"),
            ).select(F.lit(spec.name).alias("table_name"), "*"))
        parts.append(self.appended(d).agg(
            F.count(F.lit(1)).alias("inserted")).select(
            F.lit("sales").alias("table_name"), "inserted", F.lit(0).cast("long").alias("closed"),
            F.lit(0).cast("long").alias("overwritten")))
        counts = parts[0]
        for p in parts[1:]:
            counts = counts.unionByName(p)
        held_counts = held.groupBy("table_name").agg(F.count(F.lit(1)).alias("held_back"))
        report = counts.join(held_counts, "table_name", "left").select(
            F.lit(d).alias("run_date"), "table_name",
            *[F.col(c).cast("long").alias(c) for c in ("inserted", "closed", "overwritten")],
            F.coalesce(F.col("held_back"), F.lit(0)).cast("long").alias("held_back"))
        report.coalesce(1).write.mode("overwrite").parquet(self.run_path(d, "report"))

    def _publish_tasks(self, d: dt.date, previous, new) -> list:
        """One task per target table: dimensions upserted by key, new sales appended."""
        def dimension_task(spec):
            def run():
                working = new[spec.name]
                if previous is None:
                    published = working
                else:
                    published = publish_upsert(self.target(previous, spec.name), working, spec.key)
                published.write.mode("overwrite").parquet(self.target_path(d, spec.name))
            return run

        def fact_task():
            # This run's sales, and those of earlier runs that were not published.
            published = set(self.runs("target_fact"))
            for run in self.runs():
                if run == d or (run < d and run not in published):
                    self._write_sales(self.appended(run), "target_fact", run)

        return [dimension_task(spec) for spec in DIMENSIONS] + [fact_task]

    def _refresh_aggregate(self, d: dt.date, previous, new) -> None:
        """Replace the monthly aggregate whole, stamped with the run's time.

        The first run sums the star join of the fact.  Later runs fold the
        run's new sales, and the regrouping of products whose category key
        changed, into the previous run's aggregate; the result equals a full
        rebuild, without re-reading every sale each night.  An aggregate from before the
        last correction of sales is not built upon.
        """
        outdated = previous is not None and self.corrected_after is not None and as_date(previous) < self.corrected_after
        if previous is None or outdated or not self._complete(self.aggregate_path(previous)):
            wide = star_join(self.fact(upto=d), new["store"], new["product"], new["subcategory"],
                             new["category"])
            totals = monthly_sales(wide, "month", in_order=True)
        else:
            totals = incremental_monthly_sales(
                self.aggregate(previous), self.fact(upto=previous),
                self.appended(d), self.dimensions(previous), new)
        agg = stamp_aggregate(totals, as_timestamp(d))
        order_by_month(agg).write.mode("overwrite").option("compression", "zstd").parquet(self.aggregate_path(d))

    # -- a sequence of runs ---------------------------------------------
    def replay(self, sources: Sources, run_dates=None, publish: bool = True) -> "Warehouse":
        """Run every snapshot date in ascending order, skipping runs already finished.

        A run builds on all runs before it.  If a snapshot arrives after a later one
        was loaded, its run is made first, and then all later ones anew: the sales
        that they hold may now belong to it.  Until the call ends, the later runs
        that it has not reached yet still show their former state.
        """
        self._run_missing(sources, run_dates, publish)
        return self

    def load_arrived(self, sources: Sources) -> DataFrame:
        """Run the snapshot dates not loaded yet, and later ones anew; what each of these runs did, per table."""
        made = self._run_missing(sources, None, True)
        return self.report(made) if made else self.spark.createDataFrame([], REPORT_SCHEMA)

    def _run_missing(self, sources: Sources, run_dates, publish: bool) -> list[dt.date]:
        made = []
        for d in sorted(as_date(x) for x in (sources.dates() if run_dates is None else run_dates)):
            if not self._finished(d, "DONE"):
                self.reused.pop(d, None)  # another load's run stays as it is
                self.load(sources, d, max(self._before(d), default=None), publish=publish)
                made.append(d)
        return made

    def reloaded_from(self, sources: Sources, first, root: str) -> "Warehouse":
        """This warehouse with the run of ``first`` and all later ones made anew under ``root``.

        Earlier runs are shared with this warehouse, and nothing of the replaced ones is read.
        Sales have their first-sent values again until they are corrected anew.
        """
        kept = {d: self.reused.get(d, self.root) for d in self.runs() if d < as_date(first)}
        return Warehouse(self.spark, root, kept).replay(sources)


def erase_details(wh: Warehouse, spec: DimensionSpec, members: DataFrame) -> list[str]:
    """Set all attributes of given members to NULL, on every version and in every stored table.

    ``members`` has their ids in its first column; unknown and repeated ids do no harm.
    Keys, ids, parents, audit columns and all other members stay, and no row is added or
    removed.  The working and the published table of each run are rewritten if they
    still hold such a value, also where other warehouses share the run, so that none of
    their files keeps it.  Each new table is complete in a folder of its own before it
    takes the old one's place.  Returns the paths of the rewritten tables.
    """
    spark = wh.spark
    ids = members.select(F.col(members.columns[0]).alias("_erased")).filter("_erased IS NOT NULL").distinct()
    ids = write_and_read(ids, new_work_dir(spark, "members"))
    nothing = {c: F.lit(None).cast("string") for c in spec.attribute_columns}

    def erase(path: str) -> str | None:
        if not wh._complete(path):
            return None
        table = spark.read.schema(spec.schema()).parquet(path)
        marked = table.join(ids, F.col(spec.id) == F.col("_erased"), "left")
        if marked.filter(F.col("_erased").isNotNull() & F.coalesce(*spec.attribute_columns).isNotNull()).isEmpty():
            return None
        cleaned = update_where(marked, F.col("_erased").isNotNull(), nothing).select(*spec.columns)
        write_and_read(cleaned, new_work_dir(spark, "erased")).write.mode("overwrite").parquet(path)
        return path

    paths = [at(run, spec.name) for run in wh.runs() for at in (wh.dim_path, wh.target_path)]
    rewritten = in_parallel(*[functools.partial(erase, path) for path in paths]) if paths else []
    return [path for path in rewritten if path]


def _files_digest(spark: SparkSession, base_dir: str) -> str:
    """Identity of the extracts' files: path, size and modification time of each."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    seen = []
    for name in SOURCE_NAMES:
        p = jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/{name}.parquet")
        files = p.getFileSystem(conf).listFiles(p, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()[:20]


def warehouse_for(spark: SparkSession, base_dir: str, upto=None, root: str | None = None) -> Warehouse:
    """The warehouse loaded from every snapshot of ``base_dir``, or those up to ``upto``.

    With ``root`` the runs are loaded (or resumed) there.  Without it, all loads
    of the state folder share their finished runs.  Extracts whose files are
    unchanged are recognised at once.  Otherwise the inputs of each run are
    compared, and only runs that no load has finished with these inputs are
    made, in a build folder of this call, so that concurrent callers never write
    the same files.
    """
    sources = Sources.read(spark, base_dir)
    if root is not None:
        return Warehouse(spark, root).replay(sources, [d for d in sources.dates() if upto is None or d <= as_date(upto)])
    home = f"{state_root(spark)}/warehouse-{STORED_FORMAT}"
    build = f"{home}/build-{uuid.uuid4().hex[:12]}"
    known = f"{home}/extracts/{_files_digest(spark, base_dir)}-{upto or 'all'}"
    if path_exists(spark, known):
        return Warehouse(spark, build, json.loads(read_text(spark, known)))
    dates = [d for d in sources.dates() if upto is None or d <= as_date(upto)]
    inputs = sources.digests(dates) if dates else {}
    wh, previous, history = Warehouse(spark, build), None, ""
    for d in dates:
        history = hashlib.sha256(f"{history}|{d}|{inputs[d]}".encode()).hexdigest()
        filed = f"{home}/finished/{history}"
        if not path_exists(spark, filed):
            wh.load(sources, d, previous)
            create_text(spark, filed, build)
        wh.reused[d] = read_text(spark, filed).strip()
        previous = d
    create_text(spark, known, json.dumps({d.isoformat(): r for d, r in wh.reused.items()}))
    return wh
