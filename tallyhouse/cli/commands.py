"""CLI command implementations."""

import inspect
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli.catalogue import discover_standalone_jobs
from tallyhouse.loads.offer_history import OFFER_HISTORY
from tallyhouse.loads.offers import load_offers
from tallyhouse.loads.order_items import backfill_order_items, load_order_items
from tallyhouse.loads.snapshot import ORDER_HISTORY
from tallyhouse.metrics.exports import export_saved_query
from tallyhouse.metrics.query import query_metrics
from tallyhouse.metrics.slicing import one_of, since, until
from tallyhouse.models.intermediate import OFFER_VERSIONS
from tallyhouse.models.star import MODELS, TABLES, Star, warn_if_deprecated
from tallyhouse.operators.paging import pages
from tallyhouse.plans.build import summarize_models, refresh_warehouse
from tallyhouse.plans.catalog import publish_marts
from tallyhouse.plans.checked_build import CheckedBuild, downgrade_to_warnings
from tallyhouse.plans.outcomes import blocks
from tallyhouse.quality.checks import Check
from tallyhouse.quality.failures import record_failures
from tallyhouse.quality.freshness import build_freshness_report
from tallyhouse.quality.gate import publish_if_passing, build_staging_gates
from tallyhouse.quality.reconciliation import MART_RECONCILIATIONS
from tallyhouse.quality.report import (
    QualityError,
    build_quality_report,
    raise_on_errors,
)
from tallyhouse.quality.shipping_rules import SHIPPING_RULES
from tallyhouse.quality.suites import ALL_CHECKS, SUITES
from tallyhouse.quality.text_limits import build_contract_report
from tallyhouse.sources.reader import Sources
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.warehouse import Warehouse, publish_view
from tallyhouse.streaming.runner import TriggerConfig

SNAPSHOTS_BY_SOURCE = {"raw_orders": ORDER_HISTORY, "raw_partsupp": OFFER_HISTORY}
CHECK_SUITES = SUITES | {
    "shipping": SHIPPING_RULES,
    "reconciliation": MART_RECONCILIATIONS,
}


class Commands:
    """CLI handlers. Each public method is a command, and its docstring is the help text."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args
        self.sources = Sources(spark, args.source, args.load)
        self.warehouse = Warehouse(spark, args.target)
        self.as_of = args.as_of or datetime.now().replace(microsecond=0)
        self.star = Star(self.sources, self.as_of.date())
        self.run_name = f"{self.as_of.isoformat()}/{self.sources.state_name}"

    def _built_star(self) -> Star:
        """Return the star schema, using tables in the target and falling back to the sources."""
        self.star.pin_stored(self.warehouse, TABLES)
        if not self.args.as_of:
            self.star.use_stored_calendar()
        return self.star

    def _output(self, df: DataFrame) -> None:
        if self.args.into:
            df = self.warehouse.replace(self.args.into, df)
        df.show(self.args.show, truncate=False)

    def _enforce(self, report: DataFrame) -> None:
        with Scratch(self.spark) as scratch:
            report = scratch.save(report)
            self._output(report)
            raise_on_errors(report)

    def _configured(self, checks: Sequence[Check]) -> list[Check]:
        if self.args.store_failures:
            checks = [replace(check, store_failures=True) for check in checks]
        return downgrade_to_warnings(checks, self.args.warn)

    def _refresh(self, run: str | None, full_refresh: bool) -> None:
        as_of = self.as_of.date()
        schema = self.args.schema
        star = refresh_warehouse(
            self.sources, self.warehouse, as_of, run, full_refresh, schema
        )
        self._output(summarize_models(star))

    def build(self) -> None:
        """Build all models from scratch."""
        self._refresh(run=None, full_refresh=True)

    def refresh(self) -> None:
        """Update the incremental tables and rebuild the other models from them."""
        self._refresh(self.run_name, self.args.full_refresh)

    def catalog(self) -> None:
        """Rebuild the marts as catalog tables, and show their data dictionary."""
        self._output(publish_marts(self.star, self.warehouse, self.args.schema))

    def checked_build(self) -> None:
        """Build with checks between steps. Rerun with the same --as-of to retry incomplete ones."""
        outcomes = CheckedBuild(
            self.sources,
            self.warehouse,
            self.as_of,
            self._configured(ALL_CHECKS),
            self.args.full_refresh,
            self.args.target_name,
            self.args.schema,
        ).attempt()
        for outcome in outcomes:
            print(
                f"{outcome.status:8} {outcome.name} {outcome.detail or outcome.failures or ''}"
            )
        if blocks(outcomes):
            raise QualityError(
                f"steps are open; retry with --as-of {self.as_of.isoformat()}"
            )

    def load_order_items(self) -> None:
        """Upsert priced line items for orders at or after the stored high-water mark."""
        load_order_items(
            self.star, self.warehouse, self.run_name, self.args.full_refresh
        )

    def load_offers(self) -> None:
        """Insert offers that are not already in the offer table."""
        name = OFFER_VERSIONS[self.args.version]
        warn_if_deprecated(name)
        load_offers(
            self.warehouse.table(name), self.star[name], None, self.args.full_refresh
        )

    def backfill(self) -> None:
        """Backfill priced line items for a range of order dates."""
        backfill_order_items(self.star, self.warehouse, self.args.first, self.args.last)

    def snapshot(self) -> None:
        """Update a source's snapshot history, and count the rejected rows by reason."""
        args = self.args
        defaults = SNAPSHOTS_BY_SOURCE[self.args.of]
        updated_at = args.updated_at or defaults.updated_at
        history = replace(
            defaults, updated_at=updated_at, close_deleted=not args.keep_deleted
        )
        history.take(self.sources[args.of], self.warehouse, self.as_of)
        current_run_filter = f"run_at = TIMESTAMP_NTZ '{self.as_of}'"
        rejects = self.warehouse.table(history.rejects).read().where(current_run_filter)
        self._output(rejects.groupBy("reason").count())

    def compact(self) -> None:
        """Compact a table into one directory, and list its unreferenced directories."""
        table = self.warehouse.table(self.args.table)
        table.compact()
        print(*table.unused_folders(), sep="\n")

    def check(self) -> None:
        """Run data quality suites, and fail if any check fails with error severity."""
        selected_checks = [
            check for name in self.args.suites for check in CHECK_SUITES[name]
        ]
        checks = self._configured(selected_checks)
        star = self._built_star()
        if self.args.target:
            record_failures(
                star, checks, self.warehouse, self.as_of, self.args.target_name
            )
        self._enforce(build_quality_report(star, checks))

    def contracts(self) -> None:
        """Validate columns, types and string lengths against the table contracts."""
        self._enforce(build_contract_report(self._built_star()))

    def freshness(self) -> None:
        """Check source freshness, and fail if any source exceeds its error threshold."""
        self._enforce(build_freshness_report(self.sources, [self.as_of]))

    def gate(self) -> None:
        """Publish a staging model if it passes its quality gate."""
        model, checks = build_staging_gates(self.as_of)[self.args.name]
        publish_if_passing(self.star, checks, model, self.warehouse)

    def metrics(self) -> None:
        """Run a metric query."""
        args = self.args
        filters = [one_of(dimension, *values) for dimension, *values in args.where]
        filters += [since("metric_time__day", args.since)] if args.since else []
        filters += [until("metric_time__day", args.until)] if args.until else []
        star = self._built_star()
        self._output(
            query_metrics(star, args.metrics, args.group_by, args.grain, filters)
        )

    def export(self) -> None:
        """Export saved metric queries, overwriting their tables."""
        star = self._built_star()
        for name in self.args.only:
            export_saved_query(star, self.warehouse, name)

    def page(self) -> None:
        """Show one page of a model in deterministic order."""
        warn_if_deprecated(self.args.model)
        self._output(
            pages(
                self._built_star()[self.args.model], self.args.size, [self.args.offset]
            )
        )

    def sql(self) -> None:
        """Run a SQL statement with every model registered as a view."""
        star = self._built_star()
        for name in MODELS:
            publish_view(name, star[name])
        try:
            self._output(self.spark.sql(self.args.statement))
        finally:
            # Drop these temp views so that they do not shadow tables published by later builds.
            for name in TABLES:
                self.spark.catalog.dropTempView(name)

    def run(self) -> None:
        """Run a report, audit, stream or single model. Use --help to list the available jobs."""
        args = self.args
        job = discover_standalone_jobs()[args.job]
        trigger = TriggerConfig(args.every, args.max_files)
        params = inspect.signature(job).parameters
        options = {
            "target": args.target,
            "built": args.built,
            "as_of": args.day,
            "pace": trigger,
        }
        kwargs = {
            name: value for name, value in options.items() if value and name in params
        }
        self._output(job(self.spark, args.source, **kwargs))
