"""Explicit schemas for the input tables and the clean table. Schemas are never inferred from input data."""

IMAGE_FILES_SCHEMA = (
    "file_name STRING, modified_at TIMESTAMP, removed_at TIMESTAMP, content BINARY"
)
TEXT_FILES_SCHEMA = "file_name STRING, modified_at TIMESTAMP, content STRING"
RUN_FILES_SCHEMA = "path STRING, modified_at TIMESTAMP, content STRING"

TABLES = {
    "image_files": IMAGE_FILES_SCHEMA,
    "label_files": TEXT_FILES_SCHEMA,
    "calib_files": TEXT_FILES_SCHEMA,
    "label_revisions": (
        "revision_id BIGINT, file_name STRING, edited_at TIMESTAMP, received_at TIMESTAMP, content STRING"
    ),
    "saved_splits": "file_name STRING, split STRING, listed_at TIMESTAMP",
    "predictions": (
        "pred_id BIGINT, run STRING, image_id STRING, category_id INT, bbox ARRAY<DOUBLE>, score DOUBLE, "
        "scored_at TIMESTAMP"
    ),
    "run_files": RUN_FILES_SCHEMA,
    "validation_folders": (
        "path STRING, project STRING, dir_name STRING, modified_at TIMESTAMP, predictions_text STRING"
    ),
    "validator_results": "result_id BIGINT, project STRING, model_path STRING, finished_at TIMESTAMP, payload STRING",
    "experiment_runs": "experiment_id BIGINT, kind STRING, run STRING, arm STRING, model STRING",
    "model_specs": "model STRING, family STRING, params BIGINT, gflops DOUBLE",
    "dataset_configs": "config_name STRING, content STRING",
}

CLEAN_TYPES = {
    "record_id": "STRING",
    "image_id": "STRING",
    "file_name": "STRING",
    "image_width": "BIGINT",
    "image_height": "BIGINT",
    "class": "STRING",
    "bbox_left": "DOUBLE",
    "bbox_top": "DOUBLE",
    "bbox_width": "DOUBLE",
    "bbox_height": "DOUBLE",
    "bbox_cx": "DOUBLE",
    "bbox_cy": "DOUBLE",
    "bbox_w_norm": "DOUBLE",
    "bbox_h_norm": "DOUBLE",
    "aspect_ratio": "DOUBLE",
    "bbox_area": "DOUBLE",
    "true_depth_m": "DOUBLE",
    "true_distance_m": "DOUBLE",
    "fallback_distance_m": "DOUBLE",
    "fx": "DOUBLE",
    "fy": "DOUBLE",
    "cx": "DOUBLE",
    "cy": "DOUBLE",
}
CLEAN_COLUMNS = list(CLEAN_TYPES)
CLEAN_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in CLEAN_TYPES.items())
