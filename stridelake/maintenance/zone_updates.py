"""Incremental updates of all five zone tables, at a cost proportional to the changed data.

The result matches a full build: late-arriving readings are joined to earlier ones, late consent backfills
historical readings, and a changed serial number or holder count corrects existing rows. An update writes only new
and corrected rows; superseded rows are logically deleted, then physically removed by compaction. Landed readings
are scanned only for the affected days. Every update has a load name that each table commits at most once, so an
interrupted update can be completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stridelake.consent.reconcile import apply_consent_changes, detect_consent_changes
from stridelake.functions.instants import DAY
from stridelake.maintenance.periods import (
    PeriodIndex,
    Periods,
    build_period_filter,
    collect_periods,
    period_of,
    read_periods,
)
from stridelake.maintenance.upsert import merge_customers
from stridelake.operators.joins import join_customers, join_on_time_and_sender
from stridelake.operators.rows import (
    count_row_occurrences,
    present,
    repeat_rows,
    union_all,
)
from stridelake.operators.sieve import split_by_bloom_filter
from stridelake.plans import zones
from stridelake.plans.build import LANDING_TABLES
from stridelake.schemas import (
    BIGINT,
    READING_TIMES,
    TRAINING,
    ZONE_SCHEMAS,
    extend_schema,
    find_owner_column,
)
from stridelake.session import run_concurrently
from stridelake.sources import catalog
from stridelake.sources.journal import Journal
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialized, working_tables
from stridelake.sources.tables import SHARDS, StoredTable

CHANGE_TABLE = "machine_learning_curated_changes"

_CUSTOMERS, _MOTION, _TRAINER = LANDING_TABLES
_PHONE_READING_KEYS = ["accelerometer_timestamp", "accelerometer_user"]

# The watermark of each landing table that has received rows. Rows that landed before it count as processed.
_Watermarks = dict[str, int]


def _is_before_watermark(marks: _Watermarks | None, table: str) -> Column:
    return col("landedat") < marks[table] if marks and table in marks else lit(False)


def _open_zone_table(lake: Lake, name: str) -> StoredTable:
    return lake.growing(name, ZONE_SCHEMAS[name], SHARDS)


def _open_progress_journal(lake: Lake) -> Journal:
    return Journal(lake.spark, lake.path("_zone_updates"))


@dataclass
class _IncrementalUpdate:
    """State of one update. Rows before the `start` watermark are already processed; those from there to `end` are new."""

    lake: Lake
    load: str
    start: _Watermarks | None
    end: _Watermarks

    def __post_init__(self) -> None:
        self.zones = {name: _open_zone_table(self.lake, name) for name in ZONE_SCHEMAS}
        self.landing = {name: self.lake.table(name) for name in LANDING_TABLES}
        self.days = {
            name: PeriodIndex(
                self.lake,
                f"{name}_days",
                find_owner_column(self.landing[name].schema),
                time_column,
                DAY,
            )
            for name, time_column in READING_TIMES.items()
        }

    def is_old(self, table: str) -> Column:
        return _is_before_watermark(self.start, table)

    def new_rows(self, table: str) -> DataFrame:
        if self.start == self.end:
            return self.landing[table].filter(lit(False))
        return self.landing[table].filter(
            ~self.is_old(table) & _is_before_watermark(self.end, table)
        )

    def readings_on(self, table: str, days: Periods) -> DataFrame:
        """Read a landing table's processed and new readings for `days`. The result may include other days."""
        stored_table = self.lake.find(table)
        time_column = READING_TIMES[table]
        if (
            stored_table
            and catalog.get_table_type(self.lake.spark, self.lake.database, table)
            == "VIEW"
        ):
            readings = read_periods(stored_table, time_column, DAY, days)
        else:
            readings = self.landing[table].filter(
                build_period_filter(time_column, DAY, days)
            )
        return readings.filter(_is_before_watermark(self.end, table))

    def note_days(self, table: str) -> None:
        index = self.days[table]
        landed = self.landing[table].filter(_is_before_watermark(self.end, table))
        index.note(
            self.new_rows(table) if index.table.version().number else landed, self.load
        )

    @contextmanager
    def recorded(self) -> Iterator[None]:
        """Record the start of the update in the journal, and mark it done only if the block succeeds."""
        journal = _open_progress_journal(self.lake)
        last_entry = journal.latest()
        if last_entry and not last_entry["done"] and last_entry["load"] != self.load:
            raise RuntimeError(
                f"the update '{last_entry['load']}' was stopped and has to be run again first"
            )
        entry = {"load": self.load, "start": self.start, "end": self.end}
        journal.append({**entry, "done": False})
        run_concurrently(self.lake.spark, self.note_days, self.days)
        yield
        journal.append({**entry, "done": True})


def _create_zones(update: _IncrementalUpdate) -> None:
    def append_and_read(name: str, df: DataFrame) -> DataFrame:
        update.zones[name].append(df, update.load)
        return update.zones[name].read()

    customers, motion, trainer = map(update.new_rows, LANDING_TABLES)
    trusted = append_and_read("customer_trusted", zones.trusted_customers(customers))
    curated = append_and_read(
        "customers_curated", zones.curated_customers(trusted, motion)
    )
    with materialized(zones.with_holder_counts(curated)) as owners:
        readings = {
            "accelerometer_trusted": zones.trusted_motion(motion, trusted),
            "step_trainer_trusted": zones.trusted_trainer_readings(trainer, curated),
            "machine_learning_curated": zones.matches_per_holder(
                trainer, motion, owners
            ),
        }
        run_concurrently(
            update.lake.spark,
            lambda name: append_and_read(name, readings[name]),
            readings,
        )


def _update_motion(update: _IncrementalUpdate) -> None:
    customers = update.zones["customer_trusted"]
    table = update.zones["accelerometer_trusted"]
    previous = customers.read(before=update.load)
    current = customers.read()
    new_trusted_motion = zones.trusted_motion(update.new_rows(_MOTION), current)
    with materialized(
        detect_consent_changes(
            zones.consenting_users(previous), zones.consenting_users(current)
        )
    ) as changes:
        days = collect_periods(update.days[_MOTION].of(changes.filter("granted")))
        history = update.readings_on(_MOTION, days).filter(update.is_old(_MOTION))
        apply_consent_changes(
            table, changes, history, new_trusted_motion, update.load, purge=False
        )


def _update_curated(update: _IncrementalUpdate) -> None:
    """Update the customers whose trusted record changed, and insert those who now have their first trusted reading."""
    trusted = update.zones["customer_trusted"]
    curated = update.zones["customers_curated"]
    existing_emails = curated.read(before=update.load).select("email")
    motion_emails = zones.distinct_motion_emails(
        update.zones["accelerometer_trusted"].written_by(update.load)
    )
    with materialized(
        existing_emails.join(trusted.written_by(update.load), "email", "left_semi")
    ) as updated_emails:
        affected_users = updated_emails.union(
            motion_emails.join(existing_emails, "email", "left_anti")
        ).toDF("user_")
        curated.supersede(
            updated_emails,
            zones.curated_customers(trusted.read(), affected_users),
            update.load,
        )


def _replace_curated(update: _IncrementalUpdate) -> None:
    curated = update.zones["customers_curated"]
    existing_users = curated.read(before=update.load).select(
        col("email").alias("user_")
    )
    motion_users = union_all(
        [existing_users, update.zones["accelerometer_trusted"].written_by(update.load)]
    )
    curated.replace(
        zones.curated_customers(update.zones["customer_trusted"].read(), motion_users),
        update.load,
    )


def _get_owner_changes(update: _IncrementalUpdate) -> DataFrame:
    """Return each (email, serial, holder count) from before or after the update, with `current` and `changed` flags."""
    curated = update.zones["customers_curated"]
    previous, current = (
        zones.with_holder_counts(df)
        for df in (curated.read(before=update.load), curated.read())
    )
    counts = count_row_occurrences(was=previous, now=current)
    return counts.withColumns(
        {"current": col("now") > 0, "changed": col("was") != col("now")}
    )


def _update_trainer(update: _IncrementalUpdate, owners: DataFrame) -> None:
    changed_owners = owners.filter("changed")
    history = update.readings_on(
        _TRAINER, collect_periods(update.days[_TRAINER].of(changed_owners))
    ).filter(update.is_old(_TRAINER))
    to_reprocess = join_customers(
        history, changed_owners.select("serialnumber"), "serialnumber", "left_semi"
    )
    trusted_readings = zones.trusted_trainer_readings(
        to_reprocess.unionByName(update.new_rows(_TRAINER)), owners.filter("current")
    )
    update.zones["step_trainer_trusted"].supersede(
        changed_owners.filter("was > 0").select("serialnumber"),
        trusted_readings,
        update.load,
    )


def _update_training(update: _IncrementalUpdate, owners: DataFrame) -> None:
    current_owners = owners.filter("current").select(
        "email", "serialnumber", "holders", "changed"
    )
    trainer_day = period_of("sensorreadingtime", DAY)
    serial_day_keys = ["serialnumber", "period"]

    # Recompute the join for each serial on the days with new readings, or on all its days if an owner changed. Bloom
    # filter false positives only produce already processed pairs of unchanged owners, which are filtered out.
    phone_day = period_of("timestamp_", DAY)
    new_phone_days = (
        update.new_rows(_MOTION)
        .select(col("user_").alias("email"), phone_day)
        .distinct()
    )
    affected_key_dfs = [
        update.new_rows(_TRAINER).select("serialnumber", trainer_day),
        new_phone_days.join(current_owners, "email").select(*serial_day_keys),
        update.days[_TRAINER].of(current_owners.filter("changed")),
    ]
    with working_tables() as store:
        affected_keys = store(
            union_all(affected_key_dfs).filter(present(*serial_day_keys)).distinct()
        )
        days = collect_periods(affected_keys)
        motion = update.readings_on(_MOTION, days).withColumn(
            "old_phone", update.is_old(_MOTION)
        )
        trainer = update.readings_on(_TRAINER, days).withColumn(
            "old_trainer", update.is_old(_TRAINER)
        )
        user_days = affected_keys.join(
            current_owners, "serialnumber"
        ).withColumnRenamed("email", "user_")
        motion_candidates, _ = split_by_bloom_filter(
            motion.select("*", phone_day), user_days, ["user_", "period"], store
        )
        trainer_candidates, _ = split_by_bloom_filter(
            trainer.select("*", trainer_day), affected_keys, serial_day_keys, store
        )
        keyed_motion = zones.add_match_keys(
            motion_candidates.drop("period"), current_owners, like=motion
        )
        pairs = join_on_time_and_sender(
            trainer_candidates, keyed_motion, *zones.MATCH_KEYS
        ).filter("changed OR NOT (old_phone AND old_trainer)")
        stale_users = owners.filter("changed AND was > 0").select(
            col("email").alias("accelerometer_user")
        )
        training_rows = repeat_rows(zones.to_training_rows(pairs, "holders"), "holders")
        update.zones["machine_learning_curated"].supersede(
            stale_users, training_rows, update.load
        )


def _propagate_owner_changes(update: _IncrementalUpdate) -> None:
    """Apply new readings and changes in customers_curated to step_trainer_trusted and machine_learning_curated."""
    with materialized(_get_owner_changes(update)) as owners:
        run_concurrently(
            update.lake.spark,
            lambda step: step(update, owners),
            [_update_trainer, _update_training],
        )


def _apply_incremental_update(
    lake: Lake, start: _Watermarks | None, end: _Watermarks
) -> str:
    update = _IncrementalUpdate(
        lake,
        f"landed before {'/'.join(str(end.get(name, '-')) for name in LANDING_TABLES)}",
        start,
        end,
    )
    with update.recorded():
        if start is None:
            _create_zones(update)
        else:
            merge_customers(
                update.zones["customer_trusted"],
                update.new_rows(_CUSTOMERS),
                update.load,
            )
            _update_motion(update)
            _update_curated(update)
            _propagate_owner_changes(update)
    return update.load


def _advance_watermarks(lake: Lake, start: _Watermarks) -> _Watermarks:
    """Return each table's watermark, advanced just past its latest landing time. Files before `start` are skipped."""
    arrivals = union_all(
        lake.table(name)
        .filter(~_is_before_watermark(start, name))
        .select(lit(name).alias("name"), "landedat")
        for name in LANDING_TABLES
    )
    return start | dict(arrivals.groupBy("name").agg(F.max("landedat") + 1).collect())


def update_zones(lake: Lake, landed_before: int | None = None) -> str | None:
    """Incrementally load the landing rows that arrived since the last update and before `landed_before`.

    The first call creates the zone tables. Each feed has its own watermark, so one may lag behind the others. Rows
    count as processed only once all five tables have committed. Returns the load name, or None if nothing has arrived.
    While files are still landing, pass a `landed_before` up to which all feeds are complete.
    """
    last_entry = _open_progress_journal(lake).latest()
    if last_entry is None and lake.find("customer_trusted"):
        raise RuntimeError(
            "these zones come from a full build, which does not record the arrivals it covered"
        )
    load = (
        _apply_incremental_update(lake, last_entry["start"], last_entry["end"])
        if last_entry and not last_entry["done"]
        else None
    )
    watermarks = last_entry["end"] if last_entry else {}
    if landed_before is None:
        end = _advance_watermarks(lake, watermarks)
    else:
        end = {
            name: max(watermarks.get(name, landed_before), landed_before)
            for name in LANDING_TABLES
        }
    return (
        load
        if end == watermarks
        else _apply_incremental_update(lake, watermarks if last_entry else None, end)
    )


def _get_training_count_deltas(
    training_table: StoredTable, users: DataFrame, load: str
) -> DataFrame:
    """Return the training rows of `users` whose counts changed in `load`, with the difference as `copies_delta`."""
    previous, current = (
        join_customers(df, users, "accelerometer_user", "left_semi")
        for df in (training_table.read(before=load), training_table.read())
    )
    delta = (col("now") - col("was")).alias("copies_delta")
    return (
        count_row_occurrences(*_PHONE_READING_KEYS, was=previous, now=current)
        .filter("was != now")
        .select(*TRAINING.names, delta)
    )


def refresh_zones(lake: Lake, export: DataFrame, export_name: str) -> DataFrame:
    """Replace all customer records with a full `export`, and refresh the zones for the readings processed so far.

    Returns the training rows whose counts changed, with `copies_delta`. They are also written to `CHANGE_TABLE`
    for the owners of models that were trained on the old rows. An export can withdraw consent, so the rows that
    it supersedes are purged and vacuumed immediately.
    """
    change_table = lake.snapshot(
        CHANGE_TABLE, extend_schema(TRAINING, copies_delta=BIGINT)
    )
    load = f"export {export_name}"
    if change_table.has_load(load):
        change_table.register()
        return change_table.read()
    last_entry = _open_progress_journal(lake).latest()
    watermarks = last_entry["end"] if last_entry else _advance_watermarks(lake, {})
    update = _IncrementalUpdate(lake, load, watermarks, watermarks)
    with update.recorded():
        update.zones["customer_trusted"].replace(zones.trusted_customers(export), load)
        _update_motion(update)
        _replace_curated(update)
        _propagate_owner_changes(update)
        run_concurrently(lake.spark, lambda table: table.purge(), update.zones.values())
    changed_users = (
        _get_owner_changes(update)
        .filter("changed")
        .select(col("email").alias("accelerometer_user"))
    )
    with materialized(changed_users) as users:
        change_table.replace(
            _get_training_count_deltas(
                update.zones["machine_learning_curated"], users, load
            ),
            load,
        )
    for table in update.zones.values():
        table.vacuum()
    return change_table.read()


def compare_training_row_counts(lake: Lake, load: str | None) -> DataFrame:
    """Count each distinct training row before (`copies_before`) and after (`copies_after`) the latest update, `load`."""
    training_table = _open_zone_table(lake, "machine_learning_curated")
    return count_row_occurrences(
        *_PHONE_READING_KEYS,
        copies_before=training_table.read(before=load),
        copies_after=training_table.read(),
    )
