"""Access to a data folder's tables at each processing stage: raw, typed, cleaned and analysis-ready."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.cleaning.billing import clean_billing, is_ledger_line
from rackledger.cleaning.convert import normalized, prepare_table
from rackledger.cleaning.inventory import pool_records
from rackledger.cleaning.usage import apply_revisions, clean_usage_parts
from rackledger.errors import DataError
from rackledger.functions.dates import hour_number, month_label
from rackledger.functions.text import empty_to_null, is_blank
from rackledger.operators.reshape import Parts, empty_like, union_by_name
from rackledger.schema import (
    BILLING,
    EVENTS,
    INVENTORY,
    SLA,
    TABLES,
    USAGE,
    ColumnKind,
    Table,
)
from rackledger.session import configure
from rackledger.sources.tables import (
    has_cleaned_layer,
    read_cleaned,
    read_raw,
    require_raw_folder,
)
from rackledger.sources.workspace import run_concurrently, materialize


def prepare_for_analysis(prepared_df: DataFrame, table: Table) -> DataFrame:
    """Use normalized IDs for join keys such as ``pool_id`` and ``team_id``. Row IDs stay raw for traceability."""
    join_keys = [
        column
        for column in table.columns_of(ColumnKind.ID)
        if column != table.key or table is INVENTORY
    ]
    return prepared_df.drop(*join_keys).withColumnsRenamed(
        {normalized(column): column.removeprefix("resource_") for column in join_keys}
    )


def prepare_usage_for_analysis(prepared_df: DataFrame) -> DataFrame:
    """Apply ``prepare_for_analysis`` and add the UTC ``hour`` (since the epoch), ``day`` and ``usage_month``."""
    timestamp = F.col("timestamp_utc")
    time_columns = {
        "hour": hour_number(timestamp),
        "day": F.to_date(timestamp),
        "usage_month": month_label(timestamp),
    }
    return prepare_for_analysis(prepared_df, USAGE).withColumns(time_columns)


def prepare_billing_for_analysis(cleaned_df: DataFrame) -> DataFrame:
    """Apply ``prepare_for_analysis`` and replace ``team_id`` with the attributed team."""
    return (
        prepare_for_analysis(cleaned_df, BILLING)
        .drop("team_id")
        .withColumnRenamed("attributed_team_id", "team_id")
    )


class Fleet:
    """Lazily loaded views of a fleet's tables.

    CSV tables are parsed on first access, and duplicates are detected on first access to a cleaned usage view. These
    results are cached, so reuse one ``Fleet`` across analyses and open a new one when the files change.
    """

    def __init__(self, read: Callable[[Table], DataFrame]):
        """``read`` returns a source table with every column as a string. Its session time zone is set to UTC."""

        def read_and_configure(table: Table) -> DataFrame:
            df = read(table)
            configure(df.sparkSession)
            return df

        self._read = cache(read_and_configure)

    @staticmethod
    def open(spark: SparkSession, data_dir: str) -> "Fleet":
        """Open raw CSV or Parquet tables, which are cleaned on the fly, or a cleaned layer, which is read as is."""
        configure(spark)
        if has_cleaned_layer(spark, data_dir):
            return CleanedFleet(partial(read_cleaned, spark, data_dir))
        require_raw_folder(spark, data_dir)
        return Fleet(partial(read_raw, spark, data_dir))

    def raw(self, table: Table) -> DataFrame:
        """Return all source rows as strings, with empty strings converted to null."""
        source_df = self._read(table)
        return source_df.withColumns(
            {column: empty_to_null(column) for column in source_df.columns}
        )

    def raw_tables(self, *tables: Table) -> dict[Table, DataFrame]:
        """Load the ``raw`` views of the given tables concurrently. Defaults to all five tables."""
        tables = tables or TABLES
        return dict(
            zip(tables, run_concurrently(SparkSession.active(), self.raw, tables))
        )

    def typed(self, table: Table) -> DataFrame:
        """Return all source rows cast to their declared types, with normalized IDs."""
        return prepare_table(self._read(table), table)

    def cleaned_once(
        self, columns: Mapping[Table, Sequence[str]] | None = None
    ) -> "Fleet":
        """Materialize the cleaned tables in scratch space for reuse across analyses.

        For tables listed in ``columns``, only the specified columns are stored.
        """
        cleaned = {
            USAGE: self.clean_usage,
            BILLING: self.clean_billing,
            EVENTS: self.clean_events,
        }
        cleaned |= {
            table: self.typed(table) for table in TABLES if table not in cleaned
        }
        cleaned |= {
            table: cleaned[table].select(*projection)
            for table, projection in (columns or {}).items()
        }
        return CleanedFleet(
            dict(
                zip(
                    cleaned,
                    run_concurrently(
                        SparkSession.active(), materialize, cleaned.values()
                    ),
                )
            ).get
        )

    def create_views(self) -> None:
        """Register the analysis-ready DataFrames as temporary views named after their properties."""
        for name in ("usage", "billing", "ledger", "pools", "rules", "events"):
            getattr(self, name).createOrReplaceTempView(name)

    def create_raw_views(self) -> None:
        """Register the raw tables as temporary views under their table names."""
        for table, df in self.raw_tables().items():
            df.createOrReplaceTempView(table.name)

    @cached_property
    def clean_usage_parts(self) -> Parts:
        return clean_usage_parts(self.typed(USAGE))

    @cached_property
    def clean_usage(self) -> DataFrame:
        return union_by_name(self.clean_usage_parts)

    @cached_property
    def clean_billing(self) -> DataFrame:
        return clean_billing(self.typed(BILLING), self.pool_records)

    @cached_property
    def clean_events(self) -> DataFrame:
        """Cleaned events. ``open_ended`` is true for a blank end timestamp, but not for an unparseable one."""
        return prepare_table(
            self._read(EVENTS).withColumn("open_ended", is_blank("end_timestamp_utc")),
            EVENTS,
        )

    @cached_property
    def pool_records(self) -> DataFrame:
        return pool_records(self.typed(INVENTORY))

    @cached_property
    def usage(self) -> DataFrame:
        """Cleaned usage, prepared for analysis."""
        return prepare_usage_for_analysis(self.clean_usage)

    @cached_property
    def usage_with_repeats(self) -> DataFrame:
        """Like ``usage``, but may contain exact duplicates. Avoids a shuffle for min, max or distinct queries."""
        return prepare_usage_for_analysis(apply_revisions(self.typed(USAGE)))

    @cached_property
    def reported_instants(self) -> DataFrame:
        """Reporting timestamps per pool, including duplicates. Skips cleaning, which never drops a business key."""
        return prepare_usage_for_analysis(self.typed(USAGE)).select(
            "pool_id", "timestamp_utc", "hour"
        )

    @cached_property
    def usage_span(self) -> DataFrame:
        """A single row with the first and last hour and day of the telemetry."""
        min_timestamp = F.min("timestamp_utc")
        max_timestamp = F.max("timestamp_utc")
        return self.reported_instants.agg(
            hour_number(min_timestamp).alias("first_hour"),
            hour_number(max_timestamp).alias("last_hour"),
            F.to_date(min_timestamp).alias("first_day"),
            F.to_date(max_timestamp).alias("last_day"),
        )

    @cached_property
    def charges(self) -> DataFrame:
        """All billing lines with ``team_id`` dropped, for analyses that don't need the inventory."""
        return prepare_for_analysis(self.typed(BILLING), BILLING).drop("team_id")

    @cached_property
    def ledger_charges(self) -> DataFrame:
        """The ``charges`` that count as cost."""
        return self.charges.filter(is_ledger_line())

    @cached_property
    def billing(self) -> DataFrame:
        """All billing lines with their attributed team."""
        return prepare_billing_for_analysis(self.clean_billing)

    @cached_property
    def ledger(self) -> DataFrame:
        """The billing lines that count as cost."""
        return self.billing.filter(is_ledger_line())

    @cached_property
    def pools(self) -> DataFrame:
        """One record per pool."""
        return prepare_for_analysis(self.pool_records, INVENTORY)

    @cached_property
    def rules(self) -> DataFrame:
        """All versions of each SLA rule."""
        return prepare_for_analysis(self.typed(SLA), SLA)

    @cached_property
    def events(self) -> DataFrame:
        """All events, prepared for analysis."""
        return prepare_for_analysis(self.clean_events, EVENTS)


class CleanedFleet(Fleet):
    """A persisted cleaned layer. Analyses read only the columns they need, with no parsing or deduplication."""

    def raw(self, table: Table) -> DataFrame:
        raise DataError(
            f"a cleaned layer doesn't keep the source text of {table.name}; open the raw folder"
        )

    def typed(self, table: Table) -> DataFrame:
        return self._read(table)

    def cleaned_once(
        self, columns: Mapping[Table, Sequence[str]] | None = None
    ) -> Fleet:
        return self

    @cached_property
    def clean_usage_parts(self) -> Parts:
        return Parts(self.clean_usage, empty_like(self.clean_usage))

    @cached_property
    def clean_usage(self) -> DataFrame:
        return self._read(USAGE)

    @cached_property
    def clean_billing(self) -> DataFrame:
        return self._read(BILLING)

    @cached_property
    def usage_with_repeats(self) -> DataFrame:
        return self.usage

    @cached_property
    def clean_events(self) -> DataFrame:
        """Cleaned events. ``open_ended`` defaults to false for CSV layers, which don't record why an end is null."""
        events = self._read(EVENTS)
        return (
            events
            if "open_ended" in events.columns
            else events.withColumn("open_ended", F.lit(False))
        )
