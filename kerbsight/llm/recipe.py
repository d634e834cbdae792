"""Data mixture and sequence packing settings shared by the corpus pipeline and the predefined queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import crc32

from kerbsight.llm.curriculum import annealed_schedule, with_training_positions
from kerbsight.llm.packing import PackingConfig, pack_documents
from kerbsight.llm.tokens import resolve_tokenizer_path

MEAN_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def apply_curriculum(docs: DataFrame) -> DataFrame:
    return with_training_positions(
        docs, annealed_schedule(MEAN_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )


def pack_for_training(
    docs: DataFrame, phase: Column | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences, adding an ``ids_crc32`` checksum so readers can verify each piece's ``ids``."""
    pieces = pack_documents(
        docs,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        END_ID,
        PackingConfig(SEQUENCE_TOKENS),
        phase,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "phase",
        "ids",
    )
