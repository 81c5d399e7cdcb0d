"""The warehouse: loads of raw feeds into dimensions and facts.

Each load is staged, validated and reported, and cleaned; failed checks do not stop
it, errors raise. What a load delivered is kept beside what was derived from it, so
that a load can also be run again, added late or taken back: dimensions and facts of
all loads from its date on are then derived anew, going on from what stood before.

Every table only has rows added, each under the load that caused them. A dimension
version has a row under the load that opened it and one under the load that closed it,
so a load stores no more than it changes. One entry in the commit log, written last,
publishes everything; a failed run leaves the previous state visible and can be repeated.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rental_warehouse.config import DEFAULT_CONFIG, WarehouseConfig
from rental_warehouse.operators import cleaning, dimensions, facts, quality, scd2
from rental_warehouse.sources.store import Run, TableStore

LISTING_STAGING_COLUMNS = (
    "load_date", "row_num", "id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood",
    "latitude", "longitude", "room_type", "price", "minimum_nights", "number_of_reviews", "last_review",
    "reviews_per_month", "calculated_host_listings_count", "availability_365", "number_of_reviews_ltm", "license",
)

DIM_SCHEMAS = {
    "dim_date": T.StructType([
        T.StructField("date_sk", T.IntegerType()), T.StructField("full_date", T.DateType()),
        T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()), T.StructField("quarter", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()), T.StructField("is_weekend", T.BooleanType()),
    ]),
    "dim_room_type": T.StructType([T.StructField("room_type", T.StringType()), T.StructField("first_load_date", T.DateType())]),
    "dim_host": T.StructType([
        T.StructField("host_id", T.LongType()), T.StructField("version", T.IntegerType()),
        T.StructField("host_name", T.StringType()), T.StructField("effective_from", T.TimestampNTZType()),
        T.StructField("effective_to", T.TimestampNTZType()), T.StructField("is_current", T.BooleanType()),
    ]),
    "dim_neighbourhood": T.StructType([
        T.StructField("neighbourhood", T.StringType()), T.StructField("neighbourhood_group", T.StringType()),
        T.StructField("version", T.IntegerType()), T.StructField("effective_from", T.TimestampNTZType()),
        T.StructField("effective_to", T.TimestampNTZType()), T.StructField("is_current", T.BooleanType()),
    ]),
    "dim_listing": T.StructType([
        T.StructField("listing_id", T.LongType()), T.StructField("version", T.IntegerType()),
        T.StructField("name", T.StringType()), T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()), T.StructField("license", T.StringType()),
        T.StructField("effective_from", T.TimestampNTZType()), T.StructField("effective_to", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
    ]),
}
#: Keys of the dimensions whose rows are never closed; a load adds those it is first to hold.
INSERT_ONLY = {"dim_date": ["full_date"], "dim_room_type": ["room_type"], "dim_neighbourhood": dimensions.NEIGHBOURHOOD_KEY}
VERSIONED = {"dim_host": dimensions.HOST_KEY, "dim_listing": dimensions.LISTING_KEY}

#: What loads delivered, cleaned: one row per listing and load, and reviews as counts.
DELIVERED = {
    "delivered_listings": T.StructType([
        T.StructField("load_date", T.DateType()), T.StructField("id", T.LongType()), T.StructField("row_num", T.LongType()),
        T.StructField("name", T.StringType()), T.StructField("host_id", T.LongType()), T.StructField("host_name", T.StringType()),
        T.StructField("neighbourhood", T.StringType()), T.StructField("neighbourhood_group", T.StringType()),
        T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
        T.StructField("room_type", T.StringType()), T.StructField("license", T.StringType()),
        T.StructField("price_clean", T.DecimalType(12, 2)), T.StructField("minimum_nights", T.IntegerType()),
        T.StructField("number_of_reviews", T.IntegerType()), T.StructField("last_review_date", T.DateType()),
        T.StructField("reviews_per_month", T.DoubleType()), T.StructField("calculated_host_listings_count", T.IntegerType()),
        T.StructField("availability_365", T.IntegerType()), T.StructField("number_of_reviews_ltm", T.IntegerType()),
        T.StructField("estimated_revenue_365", T.DecimalType(12, 2)), T.StructField("occupancy_rate", T.DecimalType(5, 4)),
        T.StructField("price_tier", T.StringType()),
    ]),
    "delivered_reviews": T.StructType([
        T.StructField("load_date", T.DateType()), T.StructField("listing_id", T.LongType()),
        T.StructField("review_date", T.DateType()), T.StructField("rows", T.LongType()),
    ]),
    "delivered_dates": T.StructType([
        T.StructField("load_date", T.DateType()), T.StructField("min_date", T.DateType()), T.StructField("max_date", T.DateType()),
    ]),
}

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()), T.StructField("listing_version", T.IntegerType()),
    T.StructField("host_id", T.LongType()), T.StructField("host_version", T.IntegerType()),
    T.StructField("neighbourhood", T.StringType()), T.StructField("neighbourhood_group", T.StringType()),
    T.StructField("room_type", T.StringType()), T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("minimum_nights", T.IntegerType()), T.StructField("number_of_reviews", T.IntegerType()),
    T.StructField("last_review_date", T.DateType()), T.StructField("reviews_per_month", T.DoubleType()),
    T.StructField("calculated_host_listings_count", T.IntegerType()), T.StructField("availability_365", T.IntegerType()),
    T.StructField("number_of_reviews_ltm", T.IntegerType()), T.StructField("estimated_revenue_365", T.DecimalType(12, 2)),
    T.StructField("occupancy_rate", T.DecimalType(5, 4)), T.StructField("price_tier", T.StringType()),
    T.StructField("load_date", T.DateType()),
])

REVIEW_FACT_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()), T.StructField("review_date", T.DateType()),
    T.StructField("date_sk", T.IntegerType()), T.StructField("load_date", T.DateType()),
])
# Review facts are stored by load date and clustered by review month within
# each day, so a daily load looking up earlier copies of its reviews reads only
# the row groups of the months it touches instead of the whole history.
REVIEW_STORAGE_SCHEMA = T.StructType([*REVIEW_FACT_SCHEMA.fields, T.StructField("review_month", T.StringType())])
REVIEW_CLUSTER = ("review_month", "listing_id")
SNAPSHOT_CLUSTER = ("listing_id",)
#: So many listing ids at most are sent to every task; they take some 50 MB.
LISTINGS_SENT = 2_000_000


def review_month(col: str = "review_date"):
    return F.date_format(col, "yyyy-MM")

log = logging.getLogger(__name__)


@contextmanager
def _step(name: str, load_date):
    start = time.perf_counter()
    yield
    log.info("load %s: %s took %.2fs", load_date, name, time.perf_counter() - start)


TABLES = ("staging_listings", "staging_reviews", "dim_date", "dim_room_type", "dim_host",
          "dim_neighbourhood", "dim_listing", "fact_listing_snapshots", "fact_reviews")


def _run_together(actions) -> None:
    """Run independent Spark actions from concurrent threads; re-raise the first error."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        for f in [pool.submit(a) for a in actions]:
            f.result()


#: Without names, a change of name cannot be seen. For erased hosts the version that held at the time stands in for it.
ERASED_VERSION = scd2.TrackedAttribute("erased_version")


def _version_rows(versions: DataFrame, first: dt.date) -> DataFrame:
    """What loads from ``first`` on store of these versions: a row where one opens, and one where it closes."""
    def state(load_time, end) -> Column:
        return F.struct(F.to_date(load_time).alias("load_date"), end.alias("effective_to"))

    opening = F.when(F.col("effective_from") >= F.lit(first), state("effective_from", F.lit(None).cast("timestamp_ntz")))
    closing = F.when(F.col("effective_to").isNotNull(), state("effective_to", F.col("effective_to")))
    return versions.withColumn("_state", F.explode(F.array_compact(F.array(opening, closing)))).withColumns({
        "load_date": F.col("_state.load_date"), "effective_to": F.col("_state.effective_to"), "is_current": F.col("_state.effective_to").isNull()})


def _with_load(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("load_date", T.DateType())])


def _generations(runs: dict[dt.date, Run], since: dt.date | None = None, until: dt.date | None = None) -> dict[dt.date, str]:
    """The generations of derived rows, of loads from ``since`` on and before ``until``."""
    return {d: run.generation for d, run in runs.items() if (since is None or d >= since) and (until is None or d < until)}


class Warehouse:
    """A star schema under one root folder."""

    def __init__(self, spark: SparkSession, root: str, config: WarehouseConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.config = config
        self.store = TableStore(spark, root)

    # -------------------------------------------------------------- reading

    def dimension(self, name: str, generation: str | None = None) -> DataFrame:
        """A dimension as of the last commit (or that of ``generation``)."""
        return self._dimension(name, _generations(self.store.runs(generation)))

    def opened_versions(self, name: str, generation: str | None = None) -> DataFrame:
        """The versions of a dimension as they were opened, as of a commit. Ends are left out, so nothing is shuffled."""
        return self._opened(name, _generations(self.store.runs(generation)))

    def _dimension(self, name: str, generations: dict[dt.date, str]) -> DataFrame:
        schema = DIM_SCHEMAS[name]
        rows = self.store.read_loads(name, _with_load(schema), generations)
        if name not in VERSIONED:
            return rows.select(*schema.fieldNames())
        # A version that was closed has two rows; the later one holds its end.
        key = [*VERSIONED[name], "version"]
        values = [c for c in schema.fieldNames() if c not in key]
        return rows.groupBy(*key).agg(F.max_by(F.struct(*values), "load_date").alias("last")).select(
            *[F.col(c if c in key else f"last.{c}").alias(c) for c in schema.fieldNames()])

    def _opened(self, name: str, generations: dict[dt.date, str]) -> DataFrame:
        """Every version as it was opened, whether or not it has ended since. Needs no shuffle."""
        return self.store.read_loads(name, _with_load(DIM_SCHEMAS[name]), generations).where("effective_to IS NULL").select(
            *DIM_SCHEMAS[name].fieldNames())

    def snapshots(self, generation: str | None = None) -> DataFrame:
        return self._snapshots(_generations(self.store.runs(generation)))

    def _snapshots(self, generations: dict[dt.date, str]) -> DataFrame:
        return self.store.read_loads("fact_listing_snapshots", SNAPSHOT_SCHEMA, generations)

    def review_facts(self, generation: str | None = None) -> DataFrame:
        return self._stored_reviews(_generations(self.store.runs(generation))).drop("review_month")

    def _stored_reviews(self, generations: dict[dt.date, str]) -> DataFrame:
        return self.store.read_loads("fact_reviews", REVIEW_STORAGE_SCHEMA, generations)

    def table(self, name: str, generation: str | None = None) -> DataFrame:
        if name in DIM_SCHEMAS:
            return self.dimension(name, generation)
        if name == "fact_listing_snapshots":
            return self.snapshots(generation)
        if name == "fact_reviews":
            return self.review_facts(generation)
        return self.store.read(name)

    def row_counts(self) -> DataFrame:
        """Rows of every warehouse table, one row per table (one job over all tables)."""
        parts = [self.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -------------------------------------------------------------- loading

    def load(self, listings: DataFrame, reviews: DataFrame, load_date: dt.date,
             staged_listings: DataFrame | None = None, lacking: dict[str, list[str]] | None = None) -> str:
        """Load one day. ``listings`` and ``reviews`` are that day's feed rows.

        ``staged_listings`` (optional) replaces the snapshots of some listings, for
        reruns with corrected measures; dimensions follow the whole day's feed.
        ``lacking`` names, for ``listings`` and ``reviews``, required columns that
        the delivered files did not have. Returns the generation committed. The newest
        load can be run again; an older one is an error (see ``add_missed_load``).
        """
        runs = self.store.runs()
        if runs and load_date < max(runs):
            raise ValueError(f"load {load_date} is older than the newest committed load {max(runs)}")
        load_id = f"{load_date:%Y%m%d}_000000"

        # Stage: replace the staging tables with this load, stamped with its id.
        with _step("stage", load_date):
            _run_together([
                lambda: self.store.overwrite("staging_listings", self._without_erased_names(listings).select(
                    F.lit(load_id).alias("load_id"), *LISTING_STAGING_COLUMNS)),
                lambda: self.store.overwrite(
                    "staging_reviews", reviews.select(F.lit(load_id).alias("load_id"), "load_date", "listing_id", "date")),
            ])
        return self._run(self.store.read("staging_listings").drop("load_id"), self.store.read("staging_reviews").drop("load_id"),
                         load_date, runs, staged_listings, lacking)

    def add_missed_load(self, listings: DataFrame, reviews: DataFrame, load_date: dt.date) -> str:
        """Add a load at its place in the history, whatever has been loaded since.

        Afterwards all dimensions and facts are as if the loads had come in the order of
        their dates. The work grows with the loads from that date on, not with the whole
        history. The staging tables keep the newest load. Adding a load again changes nothing.
        """
        runs = self.store.runs()
        if not runs or load_date >= max(runs):
            return self.load(listings, reviews, load_date)
        return self._run(self._without_erased_names(listings).select(*LISTING_STAGING_COLUMNS), reviews, load_date, runs)

    def withdraw_load(self, load_date: dt.date) -> None:
        """Take a load back: afterwards all dimensions and facts are as if it had never come.

        What it was first to bring belongs to the next load that brought it too. A date
        that was never loaded, or is withdrawn already, changes nothing.
        """
        runs = self.store.runs()
        if load_date not in runs:
            return
        gen = self.store.new_generation(load_date)
        kept = {d: run for d, run in runs.items() if d != load_date}
        later = {d: Run(run.delivery, gen) for d, run in kept.items() if d > load_date}
        if later:
            self._derive(load_date, runs, kept, self._snapshots(_generations(kept, since=load_date)), gen)
        self.store.commit(later, gen, withdrawn=(load_date,))

    def _run(self, listings, reviews, load_date, runs, corrected=None, lacking=None) -> str:
        """Check, report and clean one load, then store it."""
        def report(counted: DataFrame) -> None:
            # Failed checks are reported, not fatal.
            quality.dq_reports(listings, counted, self.config, *[(lacking or {}).get(kind, ()) for kind in ("listings", "reviews")]).drop(
                "load_date").coalesce(1).write.mode("overwrite").json(f"{self.store.path('dq_report')}/load_date={load_date}")

        gen = self.store.new_generation(load_date)
        batch = self._deliver(listings, reviews, [load_date], gen, report)
        measures = facts.snapshot_measures(batch if corrected is None else corrected)
        if corrected is not None:  # the day's other listings keep their rows
            day = {d: run.generation for d, run in runs.items() if d == load_date}
            measures = measures.unionByName(self._snapshots(day).join(measures, "listing_id", "left_anti").select(measures.columns))
        return self._store_loads(measures, [load_date], runs, gen)

    def load_all(self, listing_feed: DataFrame, review_feed: DataFrame) -> str | None:
        """Load every date of the feeds into an empty warehouse at once.

        Gives the same tables as loading each day in order. Quality reports and staging
        tables are left to the daily load. Returns the generation committed, None if the feeds are empty.
        """
        runs = self.store.runs()
        if runs:
            raise ValueError("the warehouse already holds loads")
        # One small row for each load.
        dates = [r[0] for r in listing_feed.select("load_date").union(review_feed.select("load_date")).distinct().collect()]
        if not dates:
            return None
        gen = self.store.new_generation(max(dates))
        batch = self._deliver(self._without_erased_names(listing_feed), review_feed, dates, gen)
        return self._store_loads(facts.snapshot_measures(batch), dates, runs, gen)

    # -------------------------------------------------------------- erasing names

    def erase_host_names(self, hosts: DataFrame) -> None:
        """Remove the display names of hosts (``host_id``) for good.

        The names go from every version of the host dimension, from what loads delivered
        and from staging, in the rows that earlier commits show too. Versions, their dates
        and the snapshots stay. The ids are stored first, so that later loads leave the names
        out and an interrupted run can be repeated. Unknown and repeated ids do no harm.
        An interrupted load can have left a folder under ``_stage``; that is not searched.
        """
        hosts = hosts.select(F.col("host_id").cast("bigint")).where("host_id IS NOT NULL").distinct()
        known = self._erased_hosts()
        new = hosts if known is None else hosts.join(known, "host_id", "left_anti")
        new.write.mode("append").parquet(self.store.path("erased_hosts"))
        erased = self._erased_hosts()
        for table in ("dim_host", "delivered_listings"):
            self.store.clear_values(table, "host_name", erased)
        if self.store.exists("staging_listings"):
            staged = self.store.read("staging_listings")
            with self.store.scratch() as work:
                self._without_erased_names(staged).write.parquet(work)
                self.store.overwrite("staging_listings", self.spark.read.schema(staged.schema).parquet(work))

    def _erased_hosts(self) -> DataFrame | None:
        if not self.store.exists("erased_hosts"):
            return None
        return self.spark.read.schema("host_id bigint").parquet(self.store.path("erased_hosts")).distinct()

    def _without_erased_names(self, listings: DataFrame) -> DataFrame:
        erased = self._erased_hosts()
        if erased is None:
            return listings
        name = F.when(F.col("_erased").isNull(), F.col("host_name")).alias("host_name")
        return listings.join(erased.withColumn("_erased", F.lit(True)), "host_id", "left").select(
            *[name if c == "host_name" else F.col(c) for c in listings.columns])

    def _marked(self, hosts: DataFrame, version) -> DataFrame:
        """Host rows with the mark that stands in for the name of an erased host."""
        erased = self._erased_hosts()
        if erased is None:
            return hosts.withColumn(ERASED_VERSION.name, F.lit(None).cast("string"))
        return hosts.join(erased.withColumn("_erased", F.lit(True)), "host_id", "left").withColumn(
            ERASED_VERSION.name, F.when(F.col("_erased"), version.cast("string"))).drop("_erased")

    def _known_versions(self, rows: DataFrame, current: dict[dt.date, str]) -> DataFrame:
        """Hosts as loads name them; erased ones with the version that the stored history gives them then."""
        erased = self._erased_hosts()
        if erased is None:
            return self._marked(rows, F.lit(None))
        known = self._dimension("dim_host", current).join(erased, "host_id", "left_semi").select(
            "host_id", "version", F.col("effective_from").alias("since"))
        versions = rows.join(known, "host_id").groupBy("host_id", "effective_at").agg(
            F.coalesce(F.max(F.when(F.col("since") <= F.col("effective_at"), F.col("version"))), F.lit(1)).alias("in_force"))
        return self._marked(rows.join(versions, ["host_id", "effective_at"], "left"), F.col("in_force")).drop("in_force")

    # -------------------------------------------------------------- deriving tables

    def _deliver(self, listings, reviews, dates, gen, report=None) -> DataFrame:
        """Clean and keep what the loads of ``dates`` delivered; returns the stored listings.

        Reviews are the larger part. They are parsed and counted once, and their counts
        serve the bounds of the calendar and the quality ``report`` too.
        """
        stored = {d: gen for d in dates}

        def add(name: str, rows: DataFrame, *cluster: str) -> None:
            self.store.add_loads(name, rows.select(*DELIVERED[name].fieldNames()), gen, cluster, dealt=bool(cluster))

        def add_reviews() -> None:
            add("delivered_reviews", facts.review_counts(
                cleaning.clean_reviews(reviews), by_load=True, tasks=facts.review_tasks(reviews)), "review_date", "listing_id")
            counted = self.store.read_loads("delivered_reviews", DELIVERED["delivered_reviews"], stored)
            add("delivered_dates", dimensions.date_bounds(cleaning.clean_listings(listings, self.config), counted))
            if report is not None:
                report(counted.withColumn("date", F.col("review_date")))

        with _step("deliveries", min(dates)):
            _run_together([lambda: add("delivered_listings", cleaning.dealt_batches(listings, self.config), "id"), add_reviews])
        return self.store.read_loads("delivered_listings", DELIVERED["delivered_listings"], stored)

    def _store_loads(self, measures, dates, runs, gen) -> str:
        """Derive all loads from the first of ``dates`` on, whose deliveries are kept under ``gen``."""
        first = min(dates)
        later = {d: Run(run.delivery, gen) for d, run in runs.items() if d > first and d not in dates}
        new = {**{d: Run(gen, gen) for d in dates}, **later}
        if later:
            measures = measures.unionByName(self._snapshots(_generations({d: runs[d] for d in later})).select(measures.columns))
        self._derive(first, runs, {**runs, **new}, measures, gen)
        self.store.commit(new, gen)
        return gen

    def _derive(self, first: dt.date, old: dict[dt.date, Run], runs: dict[dt.date, Run], measures: DataFrame, gen: str) -> None:
        """Write, under ``gen``, what the loads of ``runs`` from ``first`` on add to dimensions and facts.

        Nothing shows before the commit. ``measures`` has the rows of their snapshots,
        ``old`` the loads as they stand.
        """
        before = _generations(old, until=first)
        measures = measures.drop("listing_version", "host_version")
        deliveries = {d: run.delivery for d, run in runs.items() if d >= first}
        listings, reviews, dates = [self.store.read_loads(name, schema, deliveries) for name, schema in DELIVERED.items()]

        appearances = {"dim_host": self._known_versions(dimensions.host_appearances(listings), _generations(old)), "dim_listing": dimensions.listing_appearances(listings)}
        days = dates.select(F.explode(F.sequence("min_date", "max_date")).alias("full_date"), "load_date")
        with self.store.scratch() as work:
            # Each history is written once and read by both its dimension and the snapshots.
            with _step("histories", first):
                _run_together([
                    (lambda n=name: self._history(n, appearances[n], before).write.parquet(f"{work}/{n}")) for name in VERSIONED])
            history = {name: self.spark.read.parquet(f"{work}/{name}") for name in VERSIONED}
            versions = {name: self._versions(name, history[name]) for name in VERSIONED}
            new = {**{name: _version_rows(df, first) for name, df in versions.items()},
                   "dim_date": dimensions.calendar_rows(self._first_loads("dim_date", days, before), "full_date", "load_date"),
                   "dim_room_type": self._first_loads("dim_room_type", listings, before).withColumn("first_load_date", F.col("load_date")),
                   "dim_neighbourhood": scd2.insert_only(self._first_loads("dim_neighbourhood", listings, before).withColumn(
                       "effective_at", dimensions.load_time()), dimensions.NEIGHBOURHOOD_KEY).withColumn("load_date", F.to_date("effective_from"))}
            # Dimensions before facts. The writes are independent Spark jobs; submitting them
            # together lets the scheduler overlap them instead of idling between small jobs.
            with _step("dimensions", first):
                _run_together([(lambda n=name, d=df: self._add_dimension(n, d, gen)) for name, df in new.items()])
            with _step("facts", first):
                snapshots = facts.dealt_snapshots(measures, *[scd2.versions_in_force(history[n], VERSIONED[n]) for n in ("dim_listing", "dim_host")])
                known = self._opened("dim_listing", before).unionByName(versions["dim_listing"].where(F.col("effective_from") >= F.lit(first)))
                first_loads = known.where("version = 1").select("listing_id", F.to_date("effective_from").alias("first_load"))
                _run_together([
                    lambda: self.store.add_loads("fact_listing_snapshots", snapshots, gen, SNAPSHOT_CLUSTER, dealt=True),
                    lambda: self._add_reviews(facts.usable_reviews(reviews), first_loads, before, gen),
                ])

    def _tracked(self, name: str) -> tuple[scd2.TrackedAttribute, ...]:
        return (*dimensions.HOST_TRACKED, ERASED_VERSION) if name == "dim_host" else dimensions.listing_tracked(self.config)

    def _versions(self, name: str, history: DataFrame) -> DataFrame:
        return scd2.versions_table(history, VERSIONED[name], self._tracked(name)).select(*DIM_SCHEMAS[name].fieldNames())

    def _add_dimension(self, name: str, rows: DataFrame, gen: str) -> None:
        self.store.add_loads(name, rows.select(*_with_load(DIM_SCHEMAS[name]).fieldNames()), gen)

    def _history(self, name: str, appearances: DataFrame, before: dict[dt.date, str]) -> DataFrame:
        """The versions of all keys that appear, going on from those in force before."""
        tracked = self._tracked(name)
        key, names = VERSIONED[name], [a.name for a in tracked]
        rows = appearances.select(*key, "effective_at", *names, F.lit(None).cast("int").alias("version"))
        if before:
            opened = self._opened(name, before)
            if name == "dim_host":
                opened = self._marked(opened, F.col("version"))
            rows = rows.unionByName(opened.select(*key, F.col("effective_from").alias("effective_at"), *names, "version"))
        return scd2.fold_history(rows, key, tracked)

    def _first_loads(self, name: str, rows: DataFrame, before: dict[dt.date, str]) -> DataFrame:
        """The keys that no load before had, each with the first load that holds it."""
        key = INSERT_ONLY[name]
        firsts = rows.groupBy(*key).agg(F.min("load_date").alias("load_date"))
        if not before:
            return firsts
        known = self._dimension(name, before).select(*[F.col(k).alias(f"_{k}") for k in key])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
        return firsts.join(known, same, "left_anti")

    def load_hosts(self, appearances: DataFrame, load_date: dt.date) -> None:
        """Load only the host dimension of one day, the newest so far, from the hosts that the day's listings name."""
        runs, gen = self.store.runs(), self.store.new_generation(load_date)
        history = self._history("dim_host", self._known_versions(appearances, _generations(runs)), _generations(runs, until=load_date))
        self._add_dimension("dim_host", _version_rows(self._versions("dim_host", history), load_date), gen)
        self.store.commit({load_date: Run(gen, gen)}, gen)

    def load_reviews(self, reviews: DataFrame, first_loads: DataFrame) -> None:
        """Load only the review facts of the dates in ``reviews``, the newest ones so far.

        ``first_loads`` names the listings known and since which load (``listing_id``, ``first_load``).
        """
        runs = self.store.runs()
        dates = [r[0] for r in reviews.select("load_date").distinct().collect()]  # one small row for each load
        gen = self.store.new_generation(max(dates))
        self._add_reviews(facts.review_counts(facts.usable_reviews(cleaning.clean_reviews(reviews))), first_loads, _generations(runs, until=min(dates)), gen)
        self.store.commit({d: Run(gen, gen) for d in dates}, gen)

    def _add_reviews(self, counts: DataFrame, first_loads: DataFrame, before: dict[dt.date, str], gen: str) -> None:
        stored, tasks = None, facts.review_tasks(counts)
        if tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions")):
            counts = counts.repartition(tasks, "listing_id")
        if before:
            # The months that these loads touch: at most one per calendar month, a small list.
            months = [r[0] for r in counts.select(review_month()).distinct().collect()]
            # Usually few listings have new reviews. Their ids go to where the history is read, so that only their part is shuffled.
            reviewed = counts.select("listing_id").distinct()
            few = reviewed.count() <= LISTINGS_SENT
            key, wanted = (["listing_id"], F.broadcast(reviewed)) if few else (["listing_id", "review_date"], counts)
            stored = (self._stored_reviews(before).where(F.col("review_month").isin(months)).join(wanted, key, "left_semi")
                      .groupBy("listing_id", "review_date").agg(F.count(F.lit(1)).alias("rows")))
        # Repeated reviews are dealt out as one row with their number.
        added = facts.added_review_counts(counts, first_loads, stored).hint("rebalance", "load_date", "review_date", "listing_id")
        self.store.add_loads("fact_reviews", facts.review_rows(added).withColumn("review_month", review_month()), gen, REVIEW_CLUSTER, dealt=True)


def load_summary(warehouse: Warehouse, generation: str | None = None) -> DataFrame:
    """Per load: snapshot rows, review rows added, versions and neighbourhoods opened, now or as of a commit."""
    snaps = warehouse.snapshots(generation).groupBy("load_date").agg(F.count(F.lit(1)).alias("snapshot_rows"))
    revs = warehouse.review_facts(generation).groupBy("load_date").agg(F.count(F.lit(1)).alias("review_rows_added"))

    def opened(name: str, alias: str) -> DataFrame:
        return warehouse.opened_versions(name, generation).groupBy(F.to_date("effective_from").alias("load_date")).agg(
            F.count(F.lit(1)).alias(alias))

    loads = warehouse.spark.createDataFrame([(d,) for d in warehouse.store.runs(generation)], "load_date date")
    out = (loads.join(snaps, "load_date", "left").join(revs, "load_date", "left")
           .join(opened("dim_listing", "listing_versions_opened"), "load_date", "left")
           .join(opened("dim_host", "host_versions_opened"), "load_date", "left")
           .join(opened("dim_neighbourhood", "neighbourhoods_added"), "load_date", "left"))
    z = F.lit(0).cast("bigint")
    return out.select("load_date", *[F.coalesce(c, z).alias(c) for c in (
        "snapshot_rows", "review_rows_added", "listing_versions_opened", "host_versions_opened", "neighbourhoods_added")])
