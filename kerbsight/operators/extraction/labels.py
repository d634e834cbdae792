"""Parse label files, which hold one object per line as whitespace-separated tokens.

Each file is parsed within a single row, so indexing its objects and validating the whole file require no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from kerbsight.classes import CLASS_IDS
from kerbsight.functions import text
from kerbsight.functions.columns import lookup, named_exprs, eval_once, is_in
from kerbsight.operators.extraction.names import filter_text_files

# Line format: the class, three unvalidated tokens, then these numeric fields. Extra trailing tokens are allowed.
MIN_TOKENS = 15
FIRST_NUMBER_TOKEN = 4
CORNERS = ("bbox_left", "bbox_top", "bbox_right", "bbox_bottom")
DIMENSIONS = ("height_m", "width_m", "length_m")
LOCATION = ("loc_x", "loc_y", "loc_z")
NUMERIC_FIELDS = (*CORNERS, *DIMENSIONS, *LOCATION, "rotation_y")
ALL_FIELDS = ("object_idx", "line_no", "class", "class_id", *NUMERIC_FIELDS)

# SQL expressions that tokenize whitespace-normalized ``content`` and inspect a single tokenized ``line``.
TOKENIZED_LINES = f"transform({text.split_lines('content')}, (raw, at) -> named_struct('line_no', at, 'tokens', {text.tokens('raw')}))"
IS_FULL_LINE = f"size(line.tokens) >= {MIN_TOKENS}"
NUMBER_TOKENS = f"slice(line.tokens, {FIRST_NUMBER_TOKEN + 1}, {len(NUMERIC_FIELDS)})"

_OBJECT_FIELDS = {
    "object_idx": "position",
    "line_no": "line.line_no",
    "class": "line.words[0]",
    "truncation_token": "line.words[1]",
    "occlusion_token": "line.words[2]",
    **{name: f"line.numbers[{index}]" for index, name in enumerate(NUMERIC_FIELDS)},
}


def with_plain_spaces(files: DataFrame) -> DataFrame:
    """Normalize whitespace in ``content``, as required by :data:`TOKENIZED_LINES`."""
    return files.withColumns(named_exprs(content=text.normalize_whitespace("content")))


def is_target_class(classes: Iterable[str] = CLASS_IDS) -> str:
    return is_in("get(line.tokens, 0)", classes)


def _transform_target_lines(classes: Iterable[str], **fields: str) -> str:
    struct_fields = ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
    target_lines = f"filter({TOKENIZED_LINES}, line -> {IS_FULL_LINE} AND {is_target_class(classes)})"
    return f"transform({target_lines}, line -> named_struct('line_no', line.line_no, {struct_fields}))"


def repartition_labels_by_image(label_files: DataFrame) -> DataFrame:
    """Repartition on the downstream join key first, so small inputs are parsed in parallel with no extra shuffle."""
    return filter_text_files(label_files).repartition("image_id")


def parse_labels(
    label_files: DataFrame,
    fields: Sequence[str] = ALL_FIELDS,
    class_ids: Mapping[str, int] = CLASS_IDS,
) -> DataFrame:
    """Parse ``*.txt`` files, replacing ``content`` with ``image_id``, ``objects``, ``malformed`` and ``faults``.

    ``objects`` holds ``fields`` for each complete line of a class in ``class_ids``. An invalid number in any such line
    marks the file ``malformed``, and ``faults`` then lists each ``line_no`` and ``bad_token``. Other lines are dropped
    without validation.
    """
    files = with_plain_spaces(filter_text_files(label_files))
    parsed = _transform_target_lines(
        class_ids,
        words="slice(line.tokens, 1, 3)",
        numbers=text.to_numbers(NUMBER_TOKENS),
    )
    validated = _transform_target_lines(
        class_ids, bad_token=text.first_non_number(NUMBER_TOKENS)
    )
    field_exprs = _OBJECT_FIELDS | {
        "class_id": f"int({lookup(class_ids, 'line.words[0]')})"
    }
    struct_fields = ", ".join(f"'{name}', {field_exprs[name]}" for name in fields)
    return files.selectExpr("*", f"{eval_once(parsed)} AS kept").selectExpr(
        "* EXCEPT (content, kept)",
        f"transform(kept, (line, position) -> named_struct({struct_fields})) AS objects",
        f"NOT forall(kept, line -> {text.all_numbers('line.numbers')}) AS malformed",
        f"if(malformed, filter({validated}, line -> line.bad_token IS NOT NULL), NULL) AS faults",
    )


def objects_by_image(
    label_files: DataFrame,
    fields: Sequence[str],
    images: DataFrame | None = None,
    class_ids: Mapping[str, int] = CLASS_IDS,
) -> DataFrame:
    """Return ``image_id`` and ``objects`` for every valid label file, including empty ones, partitioned for a join.

    If ``images`` is given, only files matching its ``image_id`` column are parsed.
    """
    files = repartition_labels_by_image(label_files)
    if images is not None:
        files = files.join(
            images.select("image_id").distinct(), "image_id", "left_semi"
        )
    return (
        parse_labels(files, fields, class_ids)
        .filter("NOT malformed")
        .select("image_id", "objects")
    )


def valid_objects(parsed_labels: DataFrame) -> DataFrame:
    """Return one typed row per object, excluding malformed files."""
    return parsed_labels.filter("NOT malformed").selectExpr(
        "image_id", "inline(objects)"
    )


def malformed_files(parsed_labels: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``faults`` for the files rejected because of an invalid number."""
    return parsed_labels.filter("malformed").select("file_name", "faults")
