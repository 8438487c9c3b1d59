"""A stored daily panel, updated incrementally from new, late-arriving, corrected and deleted extract files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode
from pyspark.sql.types import StructType

from shelfcast.defaults import CUTOFF
from shelfcast.functions.dates import within_dates
from shelfcast.operators import continuation
from shelfcast.operators.cleaning import (
    gather_series,
    filter_valid_keys,
    get_missing_key_rows,
)
from shelfcast.operators.lookback import Lookback
from shelfcast.plans.run import JobRun, StaleOutputError
from shelfcast.schemas import ID, RAW_SALES, SERIES, SERIES_DAY, TEXT, build_schema
from shelfcast.session import limit_task_size, scoped_settings
from shelfcast.sources.deliveries import (
    Delivery,
    Manifest,
    file_name,
    list_files,
    scanned_file,
)
from shelfcast.sources.extracts import parse_lines, read_extract_files
from shelfcast.sources.folders import Folder
from shelfcast.sources.keyed_table import (
    INFREQUENT_INTERVAL,
    KeyedTable,
    compute_changes,
)
from shelfcast.sources.layouts import MONTH_COLUMN, to_month_key
from shelfcast.sources.outputs import (
    publish,
    read_attached,
    read_numbered_partitions,
    read_publish_metadata,
    materialize,
    materialize_all,
)
from shelfcast.sources.tables import read_files, split_location

# Schema of the stored raw rows. An unparseable line has its text and a ``rejection`` reason instead of values.
_RAW_ROW_SCHEMA = StructType(
    [
        *RAW_SALES.schema,
        *build_schema(file_name=TEXT, line_number=ID, line_text=TEXT, rejection=TEXT),
    ]
)
# The resolved store key of a raw row, used as the sort key within each month partition.
_STORE_KEY_COLUMN = "filed_store"
# Let joins reuse the existing partitioning by series instead of shuffling again by series and date.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}


class PanelStore:
    """An incrementally maintained panel that, after every load, equals the daily panel of the active file versions.

    Each series resumes from its stored state, so appending later dates reads no historical rows. A late-arriving or
    deleted row causes only its own series to be recomputed, from the start of that row's month. Rows are partitioned
    by month and sorted by store, so older data is skipped, and a long lookback for a few stores doesn't widen the scan
    for the others; see `Lookback`. Only changed rows are written. See `shelfcast.operators.continuation`.

    A load consists of two atomic writes: the changed files' rows with the new manifest, then the panel changes with
    the new states. The second is derived from the first, so an interrupted load can always be completed on restart.
    """

    def __init__(self, spark: SparkSession, path: str, cutoff: date = CUTOFF):
        self.cutoff = cutoff
        self._raw = Folder(spark, path) / "raw"
        self._days = KeyedTable(
            Folder(spark, path) / "panel",
            SERIES_DAY,
            snapshot_every=INFREQUENT_INTERVAL,
        )
        if self._load(1).exists() and read_publish_metadata(self._load(1))[
            "cutoff"
        ] != str(cutoff):
            raise StaleOutputError(
                f"{self._raw.path} was loaded with another cutoff than {cutoff}."
            )

    def apply(self, name: str, raw_df: DataFrame) -> "PanelStore":
        """Load raw rows as a single file called ``name``."""
        return self.deliver(name, Delivery.of_file(name, raw_df))

    def deliver(self, name: str, delivery: Delivery) -> "PanelStore":
        """Upsert a delivery's new and changed files by file name. Nothing is written if there are none."""
        previous_manifest = self.catch_up().manifest()
        raw_df = delivery.rows.to(_RAW_ROW_SCHEMA)
        manifest = Manifest.after(
            previous_manifest, Delivery(delivery.files, raw_df), raw_df.columns
        )
        if previous_manifest:
            if manifest.changed().isEmpty():
                return self
            raw_df = raw_df.join(manifest.changed(), "file_name", "left_semi")
        month_key = to_month_key(coalesce("formatted_date", "sale_date"))
        store_key = coalesce("store_key", "store_id")
        sorted_df = raw_df.withColumns(
            {_STORE_KEY_COLUMN: store_key, MONTH_COLUMN: month_key}
        ).sortWithinPartitions(MONTH_COLUMN, _STORE_KEY_COLUMN)
        metadata = {"name": name, "cutoff": str(self.cutoff)}
        attached_tables = {"files": manifest.files}
        with limit_task_size(self._raw.spark):
            publish(
                sorted_df,
                self._load(manifest.number),
                partition_by=[MONTH_COLUMN],
                attached=attached_tables,
                **metadata,
            )
        return self.catch_up()

    def catch_up(self) -> "PanelStore":
        """Apply any pending loads whose raw rows are stored but not yet merged into the panel."""
        for load_number in sorted(
            set(self._raw.numbers("load")) - set(self._days.versions())
        ):
            with limit_task_size(
                self._raw.spark,
                read_publish_metadata(self._load(load_number))["rows"]
                + self.stored_days(),
            ):
                self._advance(self._manifest(load_number))
        return self

    def panel(
        self,
        load: int | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Return the panel as of the given load number (1-based), or the latest load by default.

        The inclusive ``start`` to ``end`` range is pushed down to the scan; a filter on the result would not be.
        Values match those of the full panel, because the states hold everything needed from dates outside the range.
        """
        load = self.applied_load(load)
        stored_df = self._days.read(version=load, by=SERIES).filter(
            within_dates(start, end)
        )
        return continuation.finish_panel(stored_df, self._states(load), self.cutoff)

    def revisions(self, first_load: int | None = None) -> DataFrame:
        """Return the panel's `revised_days` for the latest load, or for all loads from ``first_load`` onward.

        Unlike `restatement`, this doesn't diff two full panels. The loads' change sets identify the affected series
        and their start dates, so the cost scales with the delivered data rather than with the history.
        """
        first_version = self.applied_load(first_load)
        last_version = self.applied_load()
        states_after_df = continuation.active_states(
            self._states(last_version), self.cutoff
        )
        states_before_df = (
            continuation.active_states(self._states(first_version - 1), self.cutoff)
            if first_version > 1
            else states_after_df.limit(0)
        )
        changes_df = read_numbered_partitions(
            self._days.folder, "version", range(first_version, last_version + 1)
        )
        revised_series_df = materialize(
            continuation.revised_series(changes_df, states_before_df, states_after_df),
            "revised-series",
        )
        lookback = Lookback.of(revised_series_df)

        def read_affected_days(version: int, active_states_df: DataFrame) -> DataFrame:
            stored_df = self._days.read(version=version or last_version, by=SERIES)
            if not (version and lookback):
                return stored_df.limit(0)
            recent_df = lookback.select(
                stored_df, "store_id", lambda since: col("sale_date") >= since
            )
            return continuation.from_since(
                recent_df, revised_series_df.join(active_states_df, SERIES, "left_semi")
            )

        with limit_task_size(self._raw.spark, self.stored_days()), scoped_settings(
            self._raw.spark, _COPARTITIONED_JOIN_SETTINGS
        ):
            return materialize(
                continuation.revised_days(
                    read_affected_days(first_version - 1, states_before_df),
                    read_affected_days(last_version, states_after_df),
                ),
                "revised-days",
            )

    def restatement(self) -> DataFrame:
        """Compare every panel row before and after the latest load that changed a file; see `compare_panels`."""
        current_df = self.panel()
        latest_version = self._days.versions()[-1]
        return continuation.compare_panels(
            (
                self.panel(latest_version - 1)
                if latest_version > 1
                else current_df.limit(0)
            ),
            current_df,
        )

    def closings(self) -> DataFrame:
        """Return the closing position of every series, reading only the stored states; see `closing_report`."""
        return continuation.closing_report(
            self._states(self._days.versions()[-1]), self.cutoff
        )

    def manifest(self) -> Manifest | None:
        """Return the manifest of the file versions applied to the panel, or None before the first load."""
        versions = self._days.versions()
        return self._manifest(versions[-1]) if versions else None

    def applied_loads(self) -> list[str]:
        """Return the names of the loads applied to the panel, in order."""
        return [
            read_publish_metadata(self._load(load_number))["name"]
            for load_number in self._days.versions()
        ]

    def applied_load(self, load_number: int | None = None) -> int:
        """Return the given load number after checking that it was applied, or the latest one by default."""
        versions = self._days.versions()
        if not versions or load_number not in (None, *versions):
            raise FileNotFoundError(
                f"{self._days.folder.path} has no such load: {len(versions)} were applied."
            )
        return load_number or versions[-1]

    def written_by(self, load: int) -> Folder:
        """Return the panel folder written by a load. It is immutable, so jobs can use it to fingerprint their input."""
        return self._days.at(load)

    def stored_days(self, load: int | None = None) -> int:
        """Return the number of stored panel rows as of the given or latest load, including superseded rows."""
        return self._days.stored_rows(load)

    def quarantine(self) -> DataFrame:
        """Return the active files' rejected lines and rows with missing keys, with their ``load`` and ``reason``."""
        invalid_df = get_missing_key_rows(
            _select_file_versions(
                self._rows(self._days.versions()), self.manifest().files
            )
        )
        return invalid_df.withColumn("reason", coalesce("rejection", "reason")).drop(
            "rejection", _STORE_KEY_COLUMN, MONTH_COLUMN
        )

    def _advance(self, manifest: Manifest) -> None:
        """Write the panel changes and new series states for the stored load that the manifest belongs to."""
        load_number = manifest.number
        raw_df = affected_df = filter_valid_keys(
            self._rows([load_number]).select(RAW_SALES.columns)
        )
        if superseded_loads := manifest.superseded_deliveries():
            superseded_df = _select_file_versions(
                self._rows(superseded_loads), manifest.changed(), "supersedes"
            )
            affected_df = raw_df.union(
                filter_valid_keys(superseded_df).select(raw_df.columns)
            )
        states_df = (
            self._states(load_number - 1)
            if load_number > 1
            else continuation.no_states(raw_df)
        )
        start_states_df = materialize(
            continuation.touched_states(states_df, affected_df), "touched-series"
        )
        rolled_back_df = None
        unchanged_states_df = states_df.join(start_states_df, SERIES, "left_anti")

        if lookback := Lookback.of(start_states_df):
            historical_df = lookback.select(
                self._rows(range(1, load_number)),
                _STORE_KEY_COLUMN,
                lambda since: col(MONTH_COLUMN) >= to_month_key(since),
            )
            active_df = filter_valid_keys(
                _select_file_versions(historical_df, manifest.files)
            )
            raw_df = raw_df.union(
                continuation.from_since(active_df, start_states_df).select(
                    raw_df.columns
                )
            )
            stored_df = lookback.select(
                self._days.read(by=SERIES),
                "store_id",
                lambda since: col("sale_date") >= since - 1,
            )
            rewound_states_df, rolled_back_df = continuation.rewind(
                start_states_df, stored_df
            )
            merged_df = continuation.merged_days(gather_series(raw_df))
            # Materialize the rewound states: three steps read them, and each would otherwise rescan the stored panel.
            daily_df, start_states_df = materialize_all(
                {"merged-days": merged_df, "rewound-series": rewound_states_df}
            )
        else:
            daily_df = materialize(
                continuation.merged_days(gather_series(raw_df)), "merged-days"
            )

        new_days_df = continuation.continued_days(start_states_df, daily_df)
        new_states_df = unchanged_states_df.unionByName(
            continuation.continued_states(start_states_df, daily_df)
        )
        changes_df = (
            new_days_df
            if rolled_back_df is None
            else compute_changes(rolled_back_df, new_days_df, SERIES_DAY)
        )
        # Sort by month and store so that later loads can skip data using Parquet min/max statistics.
        changes_df = changes_df.sortWithinPartitions(
            to_month_key(col("sale_date")), *SERIES_DAY
        )
        with scoped_settings(self._raw.spark, _COPARTITIONED_JOIN_SETTINGS):
            self._days.merge(changes_df, load_number, states=new_states_df)

    def _load(self, load_number: int) -> Folder:
        return self._raw / f"load={load_number}"

    def _manifest(self, load_number: int) -> Manifest:
        return Manifest(read_attached(self._load(load_number), "files"), load_number)

    def _states(self, load_number: int) -> DataFrame:
        return read_attached(self._days.at(load_number), "states")

    def _rows(self, load_numbers: Sequence[int]) -> DataFrame:
        return read_numbered_partitions(self._raw, "load", load_numbers)


def refresh_panel(
    spark: SparkSession,
    raw_path: str,
    store_dir: str,
    cutoff: date = CUTOFF,
    mirror: bool = False,
) -> PanelStore:
    """Merge the new and changed extract files in a folder into a stored panel as one incremental load.

    A changed file replaces its previous rows, and files unmodified since they were loaded are not read. A file
    deleted from the folder stays active in the store unless ``mirror`` is set.
    """
    file_format, path = split_location(raw_path)
    store = PanelStore(spark, store_dir, cutoff).catch_up()
    source_folder = Folder(spark, path)
    files_df, manifest = list_files(source_folder), store.manifest()
    files_df = materialize(
        manifest.unseen(files_df, mirror) if manifest else files_df, "listing"
    )
    raw_df = spark.createDataFrame([], _RAW_ROW_SCHEMA)
    if paths := [path for (path,) in files_df.select(explode("paths")).collect()]:
        raw_df = read_files(spark, paths, file_format, RAW_SALES).select(
            "*", file_name(scanned_file(), source_folder)
        )
    return store.deliver(raw_path, Delivery(files_df.drop("paths"), raw_df))


def restate_panel(
    spark: SparkSession,
    delivery_dir: str,
    store_dir: str,
    layout: str = "current",
    cutoff: date = CUTOFF,
    report_dir: str | None = None,
) -> PanelStore:
    """Apply a delivery of new, late-arriving, corrected or emptied extract files to a stored panel.

    Each file supersedes the earlier file with the same name, including its quarantined lines. If ``report_dir`` is
    given, a ``restatement`` table is written there with each day's values before and after the load.
    """
    delivery = read_extract_files(spark, delivery_dir, layout)
    parsed_df = parse_lines(
        delivery.rows.filter(col("line_text") != "")
    ).withColumnRenamed("reason", "rejection")
    store = PanelStore(spark, store_dir, cutoff)
    store.deliver(
        delivery_dir, Delivery(delivery.files, materialize(parsed_df, "parsed-lines"))
    )
    if report_dir:
        report_run = JobRun(
            spark, report_dir, [], store=store_dir, load=store.manifest().number
        )
        report_run.stage("restatement", store.restatement())
    return store


def report_revisions(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    first_load: int | None = None,
    cutoff: date = CUTOFF,
) -> JobRun:
    """Write ``revisions``: the panel rows that the latest load inserted, deleted or updated in any measure.

    A consumer that has missed several loads can pass the earliest as ``first_load`` to get their net changes.
    """
    store = PanelStore(spark, store_dir, cutoff)
    latest_folder = store.written_by(store.applied_load())
    run = JobRun(
        spark,
        output_dir,
        [latest_folder.path],
        first_load=store.applied_load(first_load),
    )
    run.stage("revisions", store.revisions(first_load))
    return run


def _select_file_versions(
    raw_df: DataFrame, files_df: DataFrame, version_column: str = "delivered_in"
) -> DataFrame:
    """Filter raw rows to the given manifest files, each at the load number in its ``version_column``."""
    return raw_df.join(
        files_df.withColumnRenamed(version_column, "load"),
        ["file_name", "load"],
        "left_semi",
    )
