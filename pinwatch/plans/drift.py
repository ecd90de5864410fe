"""Save a segmentation model and apply it to later months without refitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.operators.features import SCORE_COLUMNS, pin_features
from pinwatch.operators.segment_checks import compare_periods
from pinwatch.operators.segments import SegmentModel, segment_pincodes
from pinwatch.operators.side_table import LookupTable
from pinwatch.sources.tables import write_table
from pinwatch.workspace import checkpoint

_MODEL_COLUMNS = ("means", "deviations", "centres", "categories")


def save_model(model: SegmentModel, path: str) -> None:
    """Write the scaling parameters, centroids and cluster labels to a single Parquet table."""
    write_table(model.table.frame.select(*model.by, *_MODEL_COLUMNS), path)


def load_model(spark: SparkSession, path: str) -> SegmentModel:
    """Load a saved model for assigning pincodes to segments."""
    table = LookupTable(spark.read.parquet(path))
    group_cols = [name for name in table.frame.columns if name not in _MODEL_COLUMNS]
    return SegmentModel(table, len(table.frame.first()["categories"]), group_cols)


def track_drift(
    scored_df: DataFrame,
    split_month: str,
    model_path: str,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Fit and save a model on months before `split_month`, apply it to the rest, and compare."""
    is_early = (col("month") < split_month).alias("is_early")
    monthly_df = checkpoint(scored_df.select("pincode", is_early, *SCORE_COLUMNS))
    baseline = segment_pincodes(monthly_df.where("is_early"), config)
    save_model(baseline.model, model_path)
    model = load_model(scored_df.sparkSession, model_path)
    predictions = model.assign(pin_features(monthly_df.where("not is_early"), config))
    return compare_periods(baseline.members, predictions)
