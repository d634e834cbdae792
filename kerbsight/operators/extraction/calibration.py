"""Parse camera intrinsics (focal lengths and principal point) from calibration files."""

from pyspark.sql import DataFrame

from kerbsight.functions import text
from kerbsight.functions.columns import named_exprs, eval_once
from kerbsight.operators.extraction.names import filter_text_files

# The camera's 3x4 projection matrix is stored in row-major order. INTRINSICS holds indices into it.
PROJECTION_PREFIX = "P2:"
PROJECTION_SIZE = 12
INTRINSICS = {"fx": 0, "fy": 5, "cx": 2, "cy": 6}


def _extract_projection_lines(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its first projection ``line``, if any, and that line's ``line_no``.

    Uses byte offsets, because seeking to a character offset requires decoding all preceding characters.
    """
    line = r"substring_index(string(substring(binary(content), octet_length(above) + 2)), '\n', 1)"
    return (
        files.withColumns(
            named_exprs(
                content=rf"concat('\n', {text.normalize_line_endings('content')})"
            )
        )
        .selectExpr(
            "*", rf"substring_index(content, '\n{PROJECTION_PREFIX}', 1) AS above"
        )
        .selectExpr(
            "* EXCEPT (content, above)",
            f"{line} AS line",
            r"size(split(above, '\n')) - 1 AS line_no",
        )
    )


def parse_calibration(
    calib_files: DataFrame, repartition_by_image: bool = False
) -> DataFrame:
    """Parse ``*.txt`` files, replacing ``content`` with ``image_id``, ``status``, the intrinsics and ``fault``.

    Only the first projection line is used. ``status`` is ``absent`` without one, ``ok`` if it holds exactly twelve
    numbers, and otherwise ``malformed``, in which case ``fault`` has its ``line_no``, ``reason`` and ``bad_token``.
    ``repartition_by_image`` shuffles for a downstream join right after line extraction, to parallelize the parsing.
    """
    lines = _extract_projection_lines(filter_text_files(calib_files))
    tokens = f"slice({text.tokens(text.normalize_whitespace('line'))}, 2, {PROJECTION_SIZE + 1})"
    has_expected_size = f"size(tokens) = {PROJECTION_SIZE}"
    status = f"""CASE WHEN line = '' THEN 'absent'
                      WHEN {has_expected_size} AND {text.all_numbers("matrix")} THEN 'ok'
                      ELSE 'malformed' END"""
    error_struct = f"""named_struct(
        'line_no', line_no,
        'reason', if({has_expected_size}, 'bad_number', 'wrong_count'),
        'bad_token', if({has_expected_size}, {text.first_non_number("tokens")}, NULL))"""
    return (
        (lines.repartition("image_id") if repartition_by_image else lines)
        .selectExpr("*", f"{eval_once(tokens)} AS tokens")
        .selectExpr("*", f"{eval_once(text.to_numbers('tokens'))} AS matrix")
        .selectExpr(
            "* EXCEPT (line, line_no, tokens, matrix)",
            f"{status} AS status",
            *(
                f"if(status = 'ok', matrix[{index}], NULL) AS {name}"
                for name, index in INTRINSICS.items()
            ),
            f"if(status = 'malformed', {error_struct}, NULL) AS fault",
        )
    )


def camera_intrinsics(calib_files: DataFrame) -> DataFrame:
    """Return ``image_id``, ``status`` and intrinsics per calibration file. Intrinsics are null unless status is ok."""
    return parse_calibration(calib_files).select("image_id", "status", *INTRINSICS)
