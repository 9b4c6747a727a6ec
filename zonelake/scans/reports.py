"""Storage, data quality and cohort reports for landed scans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import paths
from zonelake.functions.text import empty_as_null
from zonelake.operators.joins import skew_safe_lookup
from zonelake.operators.ranking import keep_first, keep_greatest
from zonelake.scans.inventories import SUBJECT_KEY
from zonelake.storage.scratch import materialize

_DATASET_KEY_COLUMNS = ["folder", "dataset"]
_DETERMINANT_SQL = """
      affine[0][0] * (affine[1][1] * affine[2][2] - affine[1][2] * affine[2][1])
    - affine[0][1] * (affine[1][0] * affine[2][2] - affine[1][2] * affine[2][0])
    + affine[0][2] * (affine[1][0] * affine[2][1] - affine[1][1] * affine[2][0])"""


def summarize_stored_objects(scan_files: DataFrame) -> DataFrame:
    """Count files, bytes and subjects by folder, dataset and extension without reading payloads."""
    extension = F.regexp_extract(
        paths.file_name("file_path"), r"\.(nii\.gz|[^.]*)\z", 1
    )
    return (
        scan_files.filter(paths.in_dataset_folder("file_path"))
        .groupBy(*_dataset_columns_from_path(), extension.alias("extension"))
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count_distinct(empty_as_null(paths.subject_of("file_path"))).alias(
                "subject_count"
            ),
            F.max("modified_at").alias("last_modified_at"),
        )
    )


def summarize_dataset_quality(
    eeg_files: DataFrame, mri_files: DataFrame, records: DataFrame
) -> DataFrame:
    """Count usable files and subjects per dataset and flag whether it has metadata."""
    columns = ["file_path", "subject_id", "is_valid"]
    usable_subject = F.when(F.col("is_valid"), empty_as_null("subject_id"))
    count_exprs = {
        "file_count": F.count("*"),
        "valid_count": F.count_if("is_valid"),
        "usable_subjects": F.count_distinct(usable_subject),
    }
    dataset_counts = (
        eeg_files.select(columns)
        .union(mri_files.select(columns))
        .groupBy(*_dataset_columns_from_path())
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    datasets_with_metadata = (
        records.filter(paths.in_dataset_folder("file_path"))
        .select(*_dataset_columns_from_path(), F.lit(True).alias("has_metadata"))
        .filter("folder IN ('eeg', 'nii')")
        .distinct()
    )
    return (
        dataset_counts.join(datasets_with_metadata, _DATASET_KEY_COLUMNS, "full")
        .fillna({"has_metadata": False, **dict.fromkeys(count_exprs, 0)})
        .withColumn("valid_share", F.try_divide("valid_count", "file_count"))
        .select(
            *_DATASET_KEY_COLUMNS,
            "has_metadata",
            "file_count",
            "valid_count",
            "valid_share",
            "usable_subjects",
        )
    )


def build_multimodal_cohort(
    scans: DataFrame, eeg_files: DataFrame, tagged_records: DataFrame
) -> DataFrame:
    """Return subjects with a valid MRI scan and EEG recording, plus their study's disorder."""
    eeg_totals = (
        eeg_files.filter("is_valid")
        .groupBy(*SUBJECT_KEY)
        .agg(
            F.count("*").alias("eeg_file_count"),
            F.sum("duration_sec").alias("eeg_seconds"),
        )
    )
    cohort = (
        scans.filter("subject_id <> ''")
        .select(*SUBJECT_KEY, F.col("file_path").alias("mri_path"))
        .join(eeg_totals, SUBJECT_KEY)
    )
    tags = keep_greatest(tagged_records, ["dataset_id"], [F.col("folder") == "nii"])
    return skew_safe_lookup(
        cohort, tags.selectExpr("dataset_id AS dataset", "disorder"), ["dataset"]
    )


def check_scan_geometry(scans: DataFrame) -> DataFrame:
    """Compute voxel sizes and handedness, and flag shapes that differ from the dataset's mode."""
    voxel_sizes = [
        f"hypot(hypot(affine[0][{i}], affine[1][{i}]), affine[2][{i}]) AS voxel_{axis}"
        for i, axis in enumerate("xyz")
    ]
    # Used twice below, so materialize it to avoid reading every volume twice.
    geometry = materialize(
        scans.selectExpr(
            *SUBJECT_KEY,
            *voxel_sizes,
            f"{_DETERMINANT_SQL} < 0 AS is_mirrored",
            "array_join(CAST(shape AS ARRAY<STRING>), 'x') AS shape_text",
        )
    )
    shape_counts = geometry.groupBy(
        "dataset", F.col("shape_text").alias("usual_shape")
    ).count()
    most_common_shapes = keep_first(
        shape_counts, ["dataset"], [F.desc("count"), "usual_shape"]
    ).drop("count")
    joined = skew_safe_lookup(geometry, most_common_shapes, ["dataset"])
    return joined.withColumn("is_unusual", F.expr("shape_text <> usual_shape"))


def _dataset_columns_from_path() -> list[Column]:
    return [
        paths.extract_folder("file_path").alias("folder"),
        paths.extract_dataset("file_path").alias("dataset"),
    ]
