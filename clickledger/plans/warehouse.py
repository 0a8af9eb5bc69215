"""Jobs that build, publish, validate and document the warehouse's 21 models."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.functions.keys import numeric_id
from clickledger.operators import (
    attribution,
    campaigns,
    channels,
    dimensions,
    facts,
    staging,
)
from clickledger.operators.frames import union_by_name
from clickledger.operators.quality import Check, run_checks
from clickledger.plans.inputs import Inputs
from clickledger.plans.loading import load_delivery, get_raw_folder, restore_delivery
from clickledger.session import run_concurrently, clone_session
from clickledger.sources import filesystem, metastore
from clickledger.sources.delivery import find_files
from clickledger.sources.schemas import MODELLED_SOURCES, RAW_SCHEMAS, SOURCES
from clickledger.sources.tables import (
    create_inline_table,
    get_raw_path,
    read_raw,
    replace_table,
)
from clickledger.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

STAGING_MODELS = {
    "stage_ad_events": staging.build_ad_events_model(),
    "stage_qualified_leads": staging.QUALIFIED_LEADS,
    "stage_closed_leads": staging.CLOSED_LEADS,
    "stage_orders": staging.ORDERS,
    "stage_order_payments": staging.ORDER_PAYMENTS,
    "stage_order_items": staging.ORDER_ITEMS,
}
MODEL_MARTS = {f"attribution_{model}": model for model in attribution.MODELS}
LAYERS = {
    "staging": tuple(STAGING_MODELS),
    "dimensions": ("dim_date", "dim_channel"),
    "facts": ("fact_touchpoints", "fact_conversions", "fact_orders", "fact_leads"),
    "marts": (
        *MODEL_MARTS,
        "attribution_comparison",
        "campaign_cpa",
        "channel_funnel",
        "channel_value",
    ),
}
LAYER_BY_TABLE = {name: layer for layer, names in LAYERS.items() for name in names}

# Key columns must be unique and non-null; NOT_NULL_COLUMNS only have to be non-null.
KEY_COLUMNS = (
    ("dim_date", "date_id"),
    ("dim_channel", "channel_id"),
    ("dim_channel", "channel_key"),
    ("fact_touchpoints", "touchpoint_id"),
    ("fact_conversions", "conversion_id"),
    ("fact_orders", "order_id"),
    ("fact_leads", "mql_id"),
    *((mart, "campaign_id") for mart in (*MODEL_MARTS, "campaign_cpa")),
    ("channel_funnel", "acquisition_channel"),
    ("channel_value", "acquisition_channel"),
)
NOT_NULL_COLUMNS = (
    ("fact_touchpoints", "user_id"),
    ("fact_touchpoints", "click_cost"),
    ("attribution_last_click", "attribution_model"),
)
CHECKS = (
    *(Check(table, column, "unique") for table, column in KEY_COLUMNS),
    *(
        Check(table, column, "not_null")
        for table, column in KEY_COLUMNS + NOT_NULL_COLUMNS
    ),
)

_SPEND_COLUMNS = ("click_cost", "total_journey_cost", "total_spend")


class UnfinishedTableError(RuntimeError):
    """Raised when a requested table has not been completed and published by any refresh."""


class MissingSourceError(FileNotFoundError):
    """Raised when a delivery has no file for a source that the models depend on."""


class WarehouseVersion:
    """The output of one refresh, stored in its own folder and immutable once published.

    A marker file (a "note") is written as each table completes, so an interrupted refresh never exposes a
    partially written table and can be resumed.
    """

    def __init__(self, spark: SparkSession, root: str, number: int) -> None:
        self.spark = spark
        self.number = number
        self.folder = f"{root}/versions/{number:08d}"
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the storage path of a dimension, fact or mart."""
        return f"{self.folder}/{LAYER_BY_TABLE[name]}/{name}"

    def has_note(self, name: str) -> bool:
        """Return whether a marker exists: a completed table, ``inputs`` (refresh started) or ``published`` (finished)."""
        return filesystem.exists(self.spark, f"{self.folder}/notes/{name}")

    def note(self, name: str) -> dict:
        """Read the JSON content of a marker file."""
        if not self.has_note(name):
            raise UnfinishedTableError(
                f"{self.folder} has no finished {name}: build or resume the warehouse"
            )
        return json.loads(
            filesystem.read_text(self.spark, f"{self.folder}/notes/{name}")
        )

    def add_note(self, name: str, content: dict) -> None:
        """Write ``content`` as JSON to a write-once marker file."""
        filesystem.publish_note(
            self.spark, f"{self.folder}/notes/{name}", json.dumps(content)
        )

    def table(self, name: str) -> DataFrame:
        """Return a completed table, or a staging model over the raw tables that the refresh read."""
        if name not in self._tables:
            self._tables[name] = (
                self._staged(STAGING_MODELS[name])
                if name in STAGING_MODELS
                else self._stored(name)
            )
        return self._tables[name]

    def finish(self, on_written: Callable[[str], None] | None = None) -> None:
        """Write every table that isn't complete yet, in dependency order."""

        def write_model(model: tuple[str, Callable[[], DataFrame]]) -> None:
            name, df = model[0], model[1]()
            stored_df = replace_table(df, self.path(name))
            if on_written:
                on_written(name)
            self.add_note(name, df.schema.jsonValue())
            self._tables[name] = stored_df
            log.info("finished %s", name)

        def write_pending_models(**models: Callable[[], DataFrame]) -> None:
            run_concurrently(
                self.spark,
                write_model,
                [model for model in models.items() if not self.has_note(model[0])],
            )

        (
            events_df,
            qualified_leads_df,
            closed_leads_df,
            orders_df,
            payments_df,
            items_df,
        ) = map(self.table, STAGING_MODELS)
        write_pending_models(
            fact_touchpoints=lambda: facts.fact_touchpoints(events_df),
            fact_orders=lambda: facts.fact_orders(orders_df, payments_df, items_df),
            fact_leads=lambda: facts.fact_leads(qualified_leads_df, closed_leads_df),
            dim_date=lambda: dimensions.dim_date(self.spark),
            dim_channel=lambda: dimensions.dim_channel(qualified_leads_df),
        )
        # The fact table stores its IDs as strings, but they group and shuffle faster as numbers.
        numeric_ids = {
            name: numeric_id(name)
            for name in ("user_id", "campaign_id", "conversion_id")
        }
        clicks_df = self.table("fact_touchpoints").withColumns(numeric_ids)
        leads_df = self.table("fact_leads")
        write_pending_models(
            attribution_comparison=lambda: attribution.attribution_comparison(
                clicks_df
            ),
            campaign_cpa=lambda: campaigns.campaign_cpa(clicks_df),
            fact_conversions=lambda: facts.fact_conversions(clicks_df),
            channel_funnel=lambda: channels.channel_funnel(leads_df),
            channel_value=lambda: channels.channel_value(
                leads_df, self.table("fact_orders")
            ),
        )
        # The comparison computes all five attribution models in one scan of the clicks, so derive their marts from it.
        comparison_df = self.table("attribution_comparison")
        write_pending_models(
            **{
                mart: partial(attribution.one_model, comparison_df, model)
                for mart, model in MODEL_MARTS.items()
            }
        )

    def _stored(self, name: str) -> DataFrame:
        schema = StructType.fromJson(self.note(name))
        return self.spark.read.schema(schema).parquet(
            filesystem.literal_path(self.path(name))
        )

    def _staged(self, model: staging.StagingModel) -> DataFrame:
        inputs = self.note("inputs")
        raw_df = read_raw(self.spark, inputs["data_dir"], model.source)
        before_day = inputs["before_day"]
        return model.apply(
            raw_df
            if before_day is None or "load_day" not in raw_df.columns
            else raw_df.filter(F.col("load_day") < before_day)
        )


class Warehouse:
    """The warehouse under ``root``, pinned to the latest published ``version`` at the time it was opened.

    A refresh writes a new :class:`WarehouseVersion` and publishes it with a single marker file. Until then, or if
    the refresh fails, readers see all tables of the previous version. Readers that already opened it stay on it.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        published_versions = (
            version for version in self._versions() if version.has_note("published")
        )
        self.version = next(published_versions, WarehouseVersion(spark, self.root, 0))

    def latest_refresh(self) -> WarehouseVersion:
        """Return the most recently started version, whether or not it is published."""
        return next(self._versions(), self.version)

    def obsolete_folders(self) -> list[str]:
        """List the version folders older than the published one. A retention job may remove them once unused."""
        return [
            version.folder
            for version in self._versions()
            if version.number < self.version.number
        ]

    def table(self, name: str) -> DataFrame:
        """Return a published table or staging model."""
        return self.version.table(name)

    def build(
        self,
        data_dir: str,
        resume: bool = False,
        on_written: Callable[[str], None] | None = None,
        before_day: int | None = None,
    ) -> None:
        """Build every model from the raw tables in ``data_dir``, and publish them together.

        The staging models are registered as temporary views. With ``resume``, the tables that the latest
        refresh completed are reused, provided that it read the same raw files. ``on_written`` is called with
        each table's name before it is marked complete; an exception from the callback aborts the refresh.
        ``before_day`` excludes ad events delivered on or after that day.
        """
        files = filesystem.list_files(
            self.spark,
            [get_raw_path(data_dir, source.name) for source in MODELLED_SOURCES],
        )
        inputs = {
            "data_dir": filesystem.qualify_path(self.spark, data_dir),
            "files": hashlib.sha256(json.dumps(files).encode()).hexdigest(),
            "before_day": before_day,
        }
        version = self.latest_refresh()
        if not (
            resume and version.has_note("inputs") and version.note("inputs") == inputs
        ):
            version = WarehouseVersion(self.spark, self.root, version.number + 1)
            version.add_note("inputs", inputs)
        version.finish(on_written)
        if not version.has_note("published"):
            version.add_note("published", {})
        self.version = version
        for name in STAGING_MODELS:
            version.table(name).createOrReplaceTempView(name)

    def register(self, prefix: str = "") -> None:
        """Register all five layers in the catalog as ``PREFIXlayer.name``, for every session of the application.

        Staging models are views over the registered raw tables. Existing entries are repointed one at a time.
        """
        inputs = Inputs(self.spark, self.version.note("inputs")["data_dir"])
        for layer in ("raw", *LAYERS):
            metastore.create_namespace(self.spark, prefix + layer)
        for name in (source.name for source in SOURCES):
            if inputs.has(name):
                path_and_schema = get_raw_path(inputs.data_dir, name), RAW_SCHEMAS[name]
                metastore.register_table(
                    self.spark, f"{prefix}raw.{name}", *path_and_schema
                )
            else:
                metastore.unregister(self.spark, f"{prefix}raw.{name}")
        for name, layer in LAYER_BY_TABLE.items():
            if name in STAGING_MODELS:
                query = STAGING_MODELS[name].query(
                    f"{prefix}raw.{STAGING_MODELS[name].source}"
                )
                metastore.register_view(self.spark, f"{prefix}{layer}.{name}", query)
            else:
                path_and_schema = self.version.path(name), self.table(name).schema
                metastore.register_table(
                    self.spark, f"{prefix}{layer}.{name}", *path_and_schema
                )

    def check(self) -> DataFrame:
        """Run every uniqueness and not-null check on the published tables and return the results."""
        tables = {check.table_name: self.table(check.table_name) for check in CHECKS}
        # touchpoint_id is by far the largest key to shuffle; converting it from hex to binary halves its size.
        tables["fact_touchpoints"] = tables["fact_touchpoints"].withColumn(
            "touchpoint_id", F.unhex("touchpoint_id")
        )
        return run_checks(tables, CHECKS)

    def summary(self, names: Iterable[str] = tuple(LAYER_BY_TABLE)) -> DataFrame:
        """Return each model's row count and total ad spend."""
        return union_by_name(
            _summarize_table(self.table(name), LAYER_BY_TABLE[name], name)
            for name in names
        )

    def _versions(self) -> Iterator[WarehouseVersion]:
        """Iterate over all versions, newest first."""
        folders = filesystem.list_folder(self.spark, f"{self.root}/versions")
        return (
            WarehouseVersion(self.spark, self.root, int(folder.name))
            for folder in reversed(folders)
        )


def _summarize_table(df: DataFrame, layer: str, name: str) -> DataFrame:
    spend_expr = next(
        (f"sum({column})" for column in _SPEND_COLUMNS if column in df.columns), "NULL"
    )
    return df.selectExpr(
        f"'{layer}' AS layer",
        f"'{name}' AS table_name",
        "count(*) AS row_count",
        f"CAST({spend_expr} AS DECIMAL(38, 18)) AS spend_total",
    )


def refresh(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load the delivery in ``folder``, build the warehouse in ``target``, run its checks and summarize every table.

    Failed checks do not trigger a rollback. A delivery missing a modelled source is rejected before any writes.
    """
    missing_sources = [
        source.name
        for source in MODELLED_SOURCES
        if not find_files(spark, folder, source)
    ]
    if missing_sources:
        raise MissingSourceError(
            f"the delivery in {folder} has no file for {', '.join(missing_sources)}"
        )
    loaded_sources = [
        result.source.name for result in load_delivery(spark, folder, target)
    ]
    warehouse = Warehouse(spark, target)
    warehouse.build(get_raw_folder(target))

    raw_summaries = [
        _summarize_table(read_raw(spark, get_raw_folder(target), name), "raw", name)
        for name in loaded_sources
    ]
    check_counts_df = (
        warehouse.check()
        .groupBy("table_name")
        .agg(
            F.count("*").alias("checks_run"),
            F.count_if(~F.col("passed")).alias("checks_failed"),
        )
    )
    return (
        union_by_name([*raw_summaries, warehouse.summary()])
        .join(check_counts_df, "table_name", "left")
        .select("layer", "table_name", "row_count", "checks_run", "checks_failed")
        .fillna(0)
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the whole warehouse from raw tables, and return each model's row count and ad spend."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, target))
    warehouse.build(data_dir)
    return warehouse.summary()


def run_warehouse_checks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build any models still missing for these raw tables, and return the results of all 33 checks."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, target))
    warehouse.build(data_dir, resume=True)
    return warehouse.check()


def refresh_from_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the archived delivery, build the warehouse from it, run its checks and summarize every table."""
    return refresh(
        spark, restore_delivery(spark, data_dir), resolve_output_folder(spark, target)
    )


def resume_stopped_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stop_at: str = "campaign_cpa",
) -> DataFrame:
    """Test failure recovery: interrupt a refresh while it writes ``stop_at``, resume it, and return the summary.

    The resumed run shares only storage with the first, and its summary must match that of an uninterrupted run.
    """
    target = resolve_output_folder(spark, target)
    _refresh_and_stop(Warehouse(spark, target), data_dir, stop_at)
    resumed_warehouse = Warehouse(spark, target)
    resumed_warehouse.build(data_dir, resume=True)
    return resumed_warehouse.summary()


def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stop_at: str = "campaign_cpa",
    earlier_day: int = 15,
) -> DataFrame:
    """Test availability: report what readers see before a refresh, after it fails, and after it succeeds.

    The initial version contains the ad events delivered before ``earlier_day``; the refresh includes all of them.
    """
    target, report_rows = resolve_output_folder(spark, target), []

    def record_summary(phase: str) -> None:
        summary_df = Warehouse(spark, target).summary(
            name for name in LAYER_BY_TABLE if name not in STAGING_MODELS
        )
        report_rows.extend((phase, *row) for row in summary_df.collect())

    Warehouse(spark, target).build(data_dir, before_day=earlier_day)
    record_summary("before")
    _refresh_and_stop(Warehouse(spark, target), data_dir, stop_at)
    record_summary("stopped")
    Warehouse(spark, target).build(data_dir, resume=True)
    record_summary("after")
    schema = "phase string, layer string, table_name string, row_count long, spend_total decimal(38, 18)"
    return create_inline_table(spark, report_rows, schema)


def _refresh_and_stop(warehouse: Warehouse, data_dir: str, stop_at: str) -> None:
    def inject_failure(name: str) -> None:
        if name == stop_at:
            # Simulate a killed write by leaving the table with no committed rows.
            replace_table(
                warehouse.spark.range(0), warehouse.latest_refresh().path(name)
            )
            raise InterruptedError(f"stopped before finishing {name}")

    with suppress(InterruptedError):
        warehouse.build(data_dir, on_written=inject_failure)


def data_dictionary(spark: SparkSession, prefix: str = "") -> DataFrame:
    """List every column in the catalog's five layers, with its data type, null count and table row count."""

    def describe_relation(relation: tuple[str, str, str]) -> DataFrame:
        layer, name, table_type = relation
        df = spark.table(f"{prefix}{layer}.{name}")
        column_exprs = [
            f"struct('{column}' AS column_name, '{table_type}' AS table_type, '{data_type}' AS data_type,"
            f" count(*) AS row_count, count(*) - count(`{column}`) AS null_count)"
            for column, data_type in df.dtypes
        ]
        stats_df = df.selectExpr(f"array({', '.join(column_exprs)}) AS columns")
        return stats_df.selectExpr(
            f"'{layer}' AS layer", f"'{name}' AS table_name", "inline(columns)"
        )

    layers = ("raw", *LAYERS)
    relations = [
        (layer, *name_and_type)
        for layer in layers
        for name_and_type in metastore.list_relation_types(
            spark, prefix + layer
        ).items()
    ]
    return union_by_name(run_concurrently(spark, describe_relation, relations))


def warehouse_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None, prefix: str = ""
) -> DataFrame:
    """Build and register the warehouse, and return its data dictionary as read from the catalog by another session."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, target))
    warehouse.build(data_dir, resume=True)
    warehouse.register(prefix)
    dictionary_df = data_dictionary(clone_session(spark, {}), prefix)
    return create_inline_table(spark, dictionary_df.collect(), dictionary_df.schema)
