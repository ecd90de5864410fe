"""Resumable end-to-end audit pipeline, from raw feeds to reports and charts."""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pinwatch import filesystem
from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.functions.columns import typed_literal
from pinwatch.plans.charts import DENSITY_CURVES, OPERATIONAL_CHARTS, build_charts
from pinwatch.plans.common import Metrics, log_metrics
from pinwatch.plans.consolidate import build_panel
from pinwatch.plans.detect import DETECTION_CHARTS, detect_ghosts
from pinwatch.plans.profile import summarize_pincodes
from pinwatch.schemas import to_ddl
from pinwatch.sources.feeds import (
    FeedLocations,
    resolve_feed_paths,
    resolve_feed_sources,
)
from pinwatch.sources.reports import AUDIT_TARGETS, CRITICAL_MONTHS, PANEL, PIN_SUMMARY


@dataclass(frozen=True)
class AuditFolder:
    """Output directory layout of an audit."""

    root: str

    @property
    def panel(self) -> str:
        """Path of the panel CSV."""
        return PANEL.path_in(self.root)

    @property
    def reports(self) -> str:
        """Directory of the three CSV reports."""
        return f"{self.root}/reports"

    @property
    def summary(self) -> str:
        """Path of the pincode summary report."""
        return PIN_SUMMARY.path_in(self.reports)

    @property
    def charts(self) -> str:
        """Directory of the eight chart tables."""
        return f"{self.root}/charts"


@dataclass(frozen=True)
class _Stage:
    name: str
    run: Callable[[], Metrics]
    settings: Any
    outputs: Sequence[str]


def run_audit(
    spark: SparkSession,
    feeds: FeedLocations,
    out_dir: str,
    config: AuditConfig = DEFAULTS,
    strict: bool = False,
    resume: bool = True,
) -> DataFrame:
    """Run the consolidate, detect, profile and chart stages, and return one row of key results.

    Each stage reads upstream outputs, and a failure stops all downstream stages. A stage writes a
    manifest on completion. A resumed run skips a stage only if its outputs are complete, its
    inputs and thresholds are unchanged, and no upstream stage has been rerun since.
    """
    out = AuditFolder(out_dir)
    upstream_run_id, stage_metrics = None, {}
    for stage in _build_stages(spark, feeds, out, config, strict):
        path = f"{out.root}/receipts/{stage.name}.json"
        cache_key = {"settings": stage.settings, "after": upstream_run_id}
        manifest = _read_stage_manifest(spark, path) if resume else {}
        is_up_to_date = manifest.get("basis") == cache_key and all(
            filesystem.is_complete(spark, output) for output in stage.outputs
        )
        if is_up_to_date:
            log_metrics("run_audit", already_finished=stage.name)
        else:
            # Invalidate the old manifest first, as the outputs it describes are about to change.
            filesystem.write_text(spark, path, "{}")
            manifest = {
                "run": uuid.uuid4().hex,
                "basis": cache_key,
                "figures": stage.run(),
            }
            filesystem.write_text(
                spark, path, json.dumps(manifest, indent=2, default=str)
            )
        upstream_run_id, stage_metrics[stage.name] = (
            manifest["run"],
            manifest["figures"],
        )
    return key_results(spark, stage_metrics)


def _build_stages(
    spark: SparkSession,
    feeds: FeedLocations,
    out: AuditFolder,
    config: AuditConfig,
    strict: bool,
) -> list[_Stage]:
    paths = resolve_feed_paths(feeds)
    for name, path in paths.items():
        filesystem.require_path(spark, path, f"{name} feed")
    inputs = {
        "feeds": {
            name: str(source) for name, source in resolve_feed_sources(feeds).items()
        },
        "files": filesystem.fingerprint_files(spark, list(paths.values())),
    }
    report_paths = [
        table.path_in(out.reports) for table in (CRITICAL_MONTHS, AUDIT_TARGETS)
    ]
    return [
        _Stage(
            "consolidate",
            lambda: build_panel(spark, feeds, out.panel, strict),
            {**inputs, "strict": strict},
            [out.panel],
        ),
        _Stage(
            "detect",
            lambda: detect_ghosts(spark, out.panel, out.reports, out.charts, config),
            asdict(config),
            [*report_paths, *(f"{out.charts}/{name}" for name in DETECTION_CHARTS)],
        ),
        _Stage(
            "profile",
            lambda: summarize_pincodes(spark, out.panel, out.summary, config),
            asdict(config),
            [out.summary],
        ),
        _Stage(
            "chart",
            lambda: build_charts(spark, out.panel, out.summary, out.charts, config),
            asdict(config),
            [f"{out.charts}/{name}" for name in (*OPERATIONAL_CHARTS, *DENSITY_CURVES)],
        ),
    ]


def _read_stage_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a stage's manifest, returning an empty dict if it is missing or truncated."""
    try:
        return json.loads(filesystem.read_text(spark, path) or "{}")
    except json.JSONDecodeError:
        return {}


def key_results(spark: SparkSession, figures: Mapping[str, Metrics]) -> DataFrame:
    """Build a one-row summary of a completed audit from the metrics in its stage manifests."""
    panel = figures["consolidate"]["panel"]
    alerts = figures["detect"]["summary"]
    flag_counts = figures["profile"]
    [peak] = [row for row in figures["chart"]["extremes"] if row["extreme"] == "peak"]
    alert_metric_names = (
        "critical_months",
        "watchlist_months",
        "audit_targets",
        "max_ghost_months",
    )
    results = {
        "panel_rows": panel["row_count"],
        "pincodes": panel["pincodes"],
        "first_month": panel["months"][0],
        "last_month": panel["months"][-1],
        **{name: alerts[name] for name in alert_metric_names},
        "danger_pincodes": flag_counts["relative_danger"],
        "low_compliance": flag_counts["low_cbcr"],
        "saturated": flag_counts["is_saturated"],
        "peak_month": peak["month"],
        "peak_child_bio": peak["child_bio_updates"],
    }
    schema = {
        name: "string" if name.endswith("_month") else "bigint" for name in results
    }
    return spark.tvf.inline(
        typed_literal([results], f"array<struct<{to_ddl(schema)}>>")
    )
