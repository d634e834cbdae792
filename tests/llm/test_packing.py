"""Tests for tokenization and best-fit packing against reference implementations, and for sequence round trips."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from kerbsight.llm import queries, recipe
from kerbsight.llm.batches import RaggedArray
from kerbsight.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from kerbsight.llm.tokens import BatchEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, rows


def encode_texts(texts, tokenizer_name: str = recipe.TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_pieces(docs: list[tuple], capacity: int) -> Counter:
    pieces = Counter()
    for (doc_id, _), ids in zip(docs, encode_texts(text for _, text in docs)):
        ends = range(len(ids) % capacity + 1, len(ids) + 2, capacity)
        for piece_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces[
                doc_id,
                piece_idx,
                start,
                end - start,
                np.array([*ids, 2][start:end], "<u4").tobytes(),
            ] += 1
    return pieces


def validate_sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Assert that every sequence is contiguous and within capacity, and return the sequence lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@pytest.mark.parametrize("name", [recipe.TOKENIZER, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    parts = [
        *"ab Z'1.,\n\t\r\xa0\x85\x1c\u2028\u2009\u3000éß×中😀\u0301",
        "'s",
        "'ll",
        "  ",
        "the",
        " the",
        "\n\n",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(4000)] + [
        None,
        "a <|endoftext|> b",
    ]
    texts += [f" a{chr(code)}b{chr(code) * 2} c" for code in range(0x500)]
    encoder = BatchEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    encoded = (
        encoder.encode(batch)
        for _, batch in RaggedArray.of_bytes(pa.array(texts)).slices(10_000)
    )
    assert [
        ids[row].tolist() for ids in encoded for row in range(len(ids))
    ] == encode_texts(texts, name)


def test_best_fit_decreasing_matches_linear_scan():
    sizes = np.random.default_rng(1).integers(1, 101, 500)
    loads = []
    for size in sorted(sizes, reverse=True):
        if best_load := max((load for load in loads if load + size <= 100), default=0):
            loads.remove(best_load)
        loads.append(best_load + size)
    assert sorted(np.bincount(best_fit_decreasing(sizes, 100)[0], sizes)) == sorted(
        loads
    )


def test_packed_pieces_query_matches_reference(spark):
    data_dir = get_data_dir("sf0.01")
    pieces = queries.packed_pieces(spark, data_dir).collect()
    expected = expected_pieces(
        rows(queries.read_corpus(spark, data_dir), "doc_id", "text"), 1024
    )
    assert sorted(piece[:5] for piece in pieces) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    lengths = validate_sequence_lengths(pieces, 1024)
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 1024)


def test_tree_merge_combines_underfilled_sequences_across_partitions(spark):
    docs_df = create_documents_df(
        spark, [" a" * (n % 5) for n in range(36)]
    ).repartition(12)
    pieces_df = pack_documents(
        docs_df,
        resolve_tokenizer_path(recipe.TOKENIZER),
        2,
        PackingConfig(capacity=64, fan_in=3),
    )
    assert len(validate_sequence_lengths(pieces_df.collect(), 64)) == 2
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    for piece in pieces_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset :].startswith(piece.ids)
            and piece.offset in sequence.offsets
        )


def test_phases_are_packed_separately(spark):
    docs_df = create_documents_df(
        spark, [" a" * length for length in (7, 7, 7, 3, 3, 7, 7, 7, 7)]
    ).coalesce(1)
    phase = (col("doc_id") > 4).cast("int")
    pieces_df = pack_documents(
        docs_df,
        resolve_tokenizer_path(recipe.TOKENIZER),
        2,
        PackingConfig(capacity=16),
        phase,
    )
    assert rows(pieces_df.select("sequence_id", "phase").distinct(), "phase") == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]


def test_handles_edge_case_rows(spark):
    texts = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, " a" * 1023),
        (4, " a" * 1024),
        (5, "b"),
        (5, "b"),
    ]
    texts += [(6, random_text(1, 50_000))]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "id", "ids", "piece", "offset", "sequence_id"
    )
    pieces = pack_documents(
        docs_df,
        resolve_tokenizer_path(recipe.TOKENIZER),
        2,
        PackingConfig(max_carried=1),
    ).collect()
    assert Counter(piece[:5] for piece in pieces) == expected_pieces(texts, 1024)
    validate_sequence_lengths(pieces, 1024)


def test_handles_empty_input(spark):
    assert recipe.pack_for_training(documents(spark, [])).isEmpty()
