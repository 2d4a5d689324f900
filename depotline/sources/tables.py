"""Access to the source tables of one data folder, and size-checked lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.session import use_utc
from depotline.sources.schemas import SOURCE_SCHEMAS

# A lookup is broadcast only when its row count is at or below this bound; larger
# lookups are joined by shuffle, where adaptive execution may still pick a broadcast.
MAX_BROADCAST_ROWS = 500_000

# Row counts of lookup tables, keyed by application and the exact files counted. A
# rewritten table has new file names, so it is counted again.
_COUNTS: dict[tuple, object] = {}


def _counted(spark: SparkSession, df: DataFrame, compute):
    files = tuple(sorted(df.inputFiles()))
    if not files:
        return compute()
    key = (spark.sparkContext.applicationId, files)
    if key not in _COUNTS:
        _COUNTS[key] = compute()
    return _COUNTS[key]


class SourceTables:
    """The replicated tables of one folder, read with declared schemas.

    Each table is the Parquet file or folder ``<data_dir>/<name>.parquet``, or the
    DataFrame given for it in ``overrides``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict[str, DataFrame] | None = None):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._list_sizes: dict[str, int] | None = None
        self._time_box_rows: int | None = None

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
                f"{self.data_dir}/{name}.parquet"
            )
        return self._frames[name]

    # Named accessors for readability at call sites.
    @property
    def orders(self) -> DataFrame:
        return self.table("fulfillment_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("fulfillment_order_items")

    @property
    def customers(self) -> DataFrame:
        return self.table("fulfillment_customers")

    @property
    def addresses(self) -> DataFrame:
        return self.table("addresses")

    @property
    def appointments(self) -> DataFrame:
        return self.table("appointments")

    @property
    def shipments(self) -> DataFrame:
        return self.table("logistics_shipments")

    @property
    def carrier_shipments(self) -> DataFrame:
        return self.table("carrier_shipments")

    @property
    def shipment_items(self) -> DataFrame:
        return self.table("shipment_items")

    @property
    def packages(self) -> DataFrame:
        return self.table("shipment_packages")

    @property
    def tickets(self) -> DataFrame:
        return self.table("tickets")

    # Lookups -----------------------------------------------------------------

    def _sizes(self) -> dict[str, int]:
        if self._list_sizes is None:
            codes = self.table("reference_codes")

            def count_lists() -> dict[str, int]:
                # One small aggregate; its result has one row per list name.
                return {r["list_name"]: r["count"] for r in codes.groupBy("list_name").count().collect()}

            self._list_sizes = _counted(self.spark, codes, count_lists)
        return self._list_sizes

    def codes(self, list_name: str) -> DataFrame:
        """One list of ``reference_codes`` as (id, name, parent_id).

        Broadcast when its checked row count is within ``MAX_BROADCAST_ROWS``.
        """
        df = (
            self.table("reference_codes")
            .where(F.col("list_name") == F.lit(list_name))
            .select("id", "name", "parent_id")
        )
        if self._sizes().get(list_name, 0) <= MAX_BROADCAST_ROWS:
            return F.broadcast(df)
        return df

    def time_boxes(self) -> DataFrame:
        """Delivery windows, broadcast when their checked row count allows it."""
        df = self.table("time_boxes")
        if self._time_box_rows is None:
            self._time_box_rows = _counted(self.spark, df, df.count)
        if self._time_box_rows <= MAX_BROADCAST_ROWS:
            return F.broadcast(df)
        return df


def open_sources(spark: SparkSession, data_dir: str) -> SourceTables:
    """Source tables of the folder ``data_dir``."""
    return SourceTables(spark, data_dir)
