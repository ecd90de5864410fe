"""Definitions of the three feeds, and schemas for all input and output tables.

Each schema is an ordered mapping from column names to Spark SQL types.
"""

from collections.abc import Mapping
from dataclasses import dataclass

ColumnTypes = Mapping[str, str]


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema mapping to a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


@dataclass(frozen=True)
class Feed:
    """A source of daily counts. `bands` maps each age band to its source column name."""

    name: str
    prefix: str
    bands: Mapping[str, str]

    @property
    def table(self) -> str:
        """Name of the raw table."""
        return f"{self.name}_feed"

    @property
    def layout(self) -> ColumnTypes:
        """Schema of the raw table."""
        return {
            "date_text": "string",
            "pincode": "bigint",
            **dict.fromkeys(self.bands.values(), "bigint"),
            "remark": "string",
            "received_at": "timestamp_ntz",
        }

    @property
    def measures(self) -> dict[str, str]:
        """Mapping from this feed's panel columns to the count columns that they sum."""
        return {f"{self.prefix}_{band}": f"{band}_count" for band in self.bands}

    @property
    def total(self) -> str:
        """Name of the panel column that holds the sum of this feed's measures."""
        return f"{self.prefix}_total"


# Source column names, by age band.
BIOMETRIC = Feed("biometric", "bio", {"child": "bio_age_5_17", "adult": "bio_age_17_"})
DEMOGRAPHIC = Feed(
    "demographic", "demo", {"child": "demo_age_5_17", "adult": "demo_age_17_"}
)
ENROLMENT = Feed(
    "enrolment",
    "enrol",
    {"infant": "age_0_5", "child": "age_5_17", "adult": "age_18_greater"},
)
FEEDS = {feed.name: feed for feed in (BIOMETRIC, DEMOGRAPHIC, ENROLMENT)}
UPDATE_FEEDS = (BIOMETRIC.name, DEMOGRAPHIC.name)

AGE_BANDS = ("infant", "child", "adult")
COUNT_COLUMNS = tuple(f"{band}_count" for band in AGE_BANDS)
MEASURES = tuple(measure for feed in FEEDS.values() for measure in feed.measures)

PANEL_KEY = ("pincode", "month")
PANEL_COUNT_COLUMNS = tuple(
    name for feed in FEEDS.values() for name in (*feed.measures, feed.total)
)
PANEL: ColumnTypes = {
    "pincode": "bigint",
    "month": "string",
    **dict.fromkeys(PANEL_COUNT_COLUMNS, "bigint"),
}

ALERT_MONTHS: ColumnTypes = {
    **PANEL,
    "total_txn": "bigint",
    "sgi_score": "double",
    "identity_churn": "double",
    "bio_distress": "double",
    "enrol_saturation": "double",
}

AUDIT_TARGETS: ColumnTypes = {
    "pincode": "bigint",
    "ghost_months": "bigint",
    "category": "string",
}

TARGET_REGISTER: ColumnTypes = {
    "pincode": "bigint",
    "valid_from": "string",
    "valid_to": "string",
    "ghost_months": "bigint",
    "outcome": "string",
}

PIN_SUMMARY: ColumnTypes = {
    "pincode": "bigint",
    "months_total": "bigint",
    "top10_count": "bigint",
    "top25_count": "bigint",
    "top10_frac": "double",
    "top25_frac": "double",
    "biometric_only_count": "bigint",
    "biometric_only_frac": "double",
    "median_bdr": "double",
    "mean_bdr": "double",
    "high_bdr": "boolean",
    "high_bio_only": "boolean",
    "mean_cbcr": "double",
    "median_cbcr": "double",
    "low_cbcr": "boolean",
    "mean_enrol_sat": "double",
    "median_enrol_sat": "double",
    "is_saturated": "boolean",
}

INPUT_TABLES: Mapping[str, ColumnTypes] = {
    **{feed.table: feed.layout for feed in FEEDS.values()},
    "feed_files": {
        "file_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "export_lines": {"line_id": "bigint", "feed": "string", "line_text": "string"},
    "feed_corrections": {
        "correction_id": "bigint",
        "feed": "string",
        "pincode": "bigint",
        "activity_day": "date",
        "change_kind": "string",
        **dict.fromkeys(COUNT_COLUMNS, "bigint"),
        "issued_at": "timestamp_ntz",
    },
    "pincode_directory": {
        "pincode": "bigint",
        "district_id": "bigint",
        "locality": "string",
    },
    "districts": {
        "district_id": "bigint",
        "district_name": "string",
        "state_name": "string",
    },
}
