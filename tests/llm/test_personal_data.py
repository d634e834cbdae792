"""Tests for PII span detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from kerbsight.llm import queries
from kerbsight.llm.personal_data import (
    BootstrapConfig,
    _extract_mentions,
    find_personal_data,
    redact_spans,
)
from tests.llm.corpus import (
    documents,
    create_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import rows

REFERENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_terms = (
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_pii_spans(text: str) -> list[str]:
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern) in enumerate(REFERENCE_PII_PATTERNS.items())
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return [span for *_, span in sorted(matches)]


def learned(pii_df) -> set[tuple[str, str]]:
    return {
        (row.text[s.start : s.end], s.kind)
        for row in pii_df.collect()
        for s in row.spans
        if s.learned
    }


def test_builtin_formats_match_reference_regexes(spark, tmp_path):
    parts = [
        "a@b.c",
        "_d@e.f",
        "x.y+z@mail.example.org",
        "10.0.0.255",
        "1.2.3.256",
        "0001.2.3.4",
        "9" * 25,
        "+1",
        "😀",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 555-0100",
        "+378282246310005",
        "é",
    ]
    parts += [*" .-@7\n"] * 3
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(400)]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.personal_data_spans(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    for row, text in zip(result_df.orderBy("doc_id").collect(), texts, strict=True):
        expected = find_pii_spans(text)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        ), text
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PII_PATTERNS
        ]
        assert [span for span in row.spans.split(",") if span in expected] == expected


def test_bootstrapping_finds_unseen_identifiers_from_seeds(spark):
    local_numbers = [f"555-01{n:02}" for n in range(6)]
    texts = [f"Please call: +1 (202) 555-01{n:02}" for n in range(20)]
    texts += [f"Please call {number}" for number in local_numbers] + [
        f"our fax {number}" for number in [*local_numbers, "555-0199"]
    ]
    # No pattern should be learned from a single repeated seed or from a low-precision context.
    texts += ["order +1 (202) 555-0100"] * 30 + ["order 123456"]
    texts += [f"see +1 (202) 555-01{n:02}" for n in range(6)] + [
        f"see ISBN-{n:06}" for n in range(40)
    ]
    docs_df = create_documents_df(spark, texts)
    assert learned(
        find_personal_data(docs_df, settings=BootstrapConfig(iterations=1))
    ) == {(n, "phone") for n in local_numbers}
    assert learned(find_personal_data(docs_df)) == {
        (number, "phone") for number in [*local_numbers, "555-0199"]
    }


def test_custom_seeds_and_credentials_add_new_pii_kinds(spark):
    staff_ids = [f"EMP-{n:04}" for n in range(9)]
    texts = [f"badge {staff_id}" for staff_id in staff_ids] + [
        'TOKEN = "0a1b2c3d4e"',
        "leaked 0a1b2c3d4e, not 0a1b2c3d4f",
    ]
    seeds_df = spark.createDataFrame(
        [(staff_id, "staff") for staff_id in staff_ids[:7]], "value STRING, kind STRING"
    )
    pii_df = find_personal_data(
        create_documents_df(spark, texts), seeds_df, BootstrapConfig(iterations=1)
    )
    assert learned(pii_df) == {
        *((staff_id, "staff") for staff_id in staff_ids),
        ("0a1b2c3d4e", "secret"),
    }


def test_learned_contexts_detect_variants_of_known_formats(spark):
    texts = [f"please write to user{n}@example.org" for n in range(8)]
    texts += [f"ring us on +44 20 7946 010{n}" for n in range(8)]
    texts += [
        "please write to ana [at] example [dot] org",
        "please write to bo(AT)example.org.",
    ]
    texts += [
        "ring us on (020) 7946-0999",
        "in volume (12) 3456-78",
        "we met (at) noon.Then left",
    ]
    assert learned(
        find_personal_data(
            create_documents_df(spark, texts), settings=BootstrapConfig(iterations=1)
        )
    ) == {
        ("ana [at] example [dot] org", "email"),
        ("bo(AT)example.org", "email"),
        ("(020) 7946-0999", "phone"),
    }


def test_redaction_handles_edge_case_rows(spark):
    long_text = "x" * 200_000 + " " + "7 " * 50_000 + "a." * 50_000 + " a@b.c" * 3000
    texts = [
        (1, None),
        (2, ""),
        (None, "😀 a@b.c é"),
        (3, "+378282246310005!"),
        (3, "none"),
        (4, long_text),
        (4, long_text),
    ]
    pii_df = find_personal_data(
        with_conflicting_columns(
            documents(spark, texts), "spans", "key", "value", "kind", "start"
        )
    )
    redacted_row = (4, long_text.replace("a@b.c", "[EMAIL]"), "extra")
    assert rows(
        pii_df.select("doc_id", redact_spans(col("text"), col("spans")), "key")
    ) == [
        (None, "😀 [EMAIL] é", "extra"),
        (1, None, "extra"),
        (2, "", "extra"),
        (3, "[PHONE]!", "extra"),
        (3, "none", "extra"),
        redacted_row,
        redacted_row,
    ]


def test_mentions_from_duplicate_rows_are_deduplicated(spark):
    duplicates_df = spark.range(3000, numPartitions=4).selectExpr(
        "1 AS key", "'ask ana@example.org about ab12345' AS text"
    )
    assert rows(_extract_mentions(duplicates_df), "start", "end", "kind") == [
        (4, 19, "email"),
        (26, 33, "candidate"),
    ]


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
