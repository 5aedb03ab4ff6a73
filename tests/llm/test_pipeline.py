"""Tests that each corpus pipeline stage affects only the rows it is meant to."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    apply_random_edits,
    needs_tokenizers,
    generate_text,
    table,
    with_conflicting_columns,
)
from varloom.llm.queries import training_vocabulary

pytestmark = needs_tokenizers

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Two synthetic languages, and a passage shared by several documents.
SYLLABLES = {"en": "th er in ou ea st wh ly", "fr": "eau é oi que tre ç aux è"}
PASSAGE = generate_text(999, 60, SYLLABLES["en"])
CLEAN_DOC_IDS = range(120)


def make_document_rows() -> list[tuple]:
    def generate_english(seed: int, n_words: int = 150) -> str:
        return generate_text(seed, n_words, SYLLABLES["en"])

    languages = ["fr" if i % 7 == 6 else "en" for i in CLEAN_DOC_IDS]
    rows = [
        (i, generate_text(i, 150, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]
    rows += [
        (200, None, "en"),
        (201, "", None),
        (202, "12 34", "fr"),
        (203, "作り物", None),
    ]
    rows += [
        (300, generate_english(1), "en"),
        (301, apply_random_edits(generate_english(2), 1, 1), "en"),
        rows[3],
    ]
    rows += [
        (400 + i, f"{generate_english(400 + i)} {PASSAGE}", "en") for i in range(2)
    ]
    rows += [
        (402, PASSAGE, "en"),
        (500, generate_english(500), None),
        (None, generate_english(501), "en"),
    ]
    rows += [(502, generate_english(502, 8_000), "en")]
    return [
        (
            doc_id,
            text,
            lang,
            f"src{doc_id % 20}" if doc_id else None,
            len(text) if text else None,
        )
        for doc_id, text, lang in rows
    ]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return output rows by stage name. Each stage reads the previous stage's Parquet output."""
    output_dir = tmp_path_factory.mktemp("stages")
    rows_by_stage = {}
    docs = table(spark, make_document_rows(), DOCUMENTS_SCHEMA)
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = with_conflicting_columns(
            docs, "score", "kept", "n_tokens", "domain", "length"
        )
        stage(spark, docs, str(output_dir)).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def index_by_doc_id(rows: list) -> dict:
    return {row.doc_id: row for row in rows}


def test_intermediate_stages_return_document_columns(outputs):
    for rows in list(outputs.values())[:-1]:
        assert list(rows[0].asDict()) == corpus_pipeline.COLUMNS


def test_language_id_drops_texts_in_unknown_languages(outputs):
    rows_by_id = index_by_doc_id(outputs["language_id"])
    assert {row[0] for row in make_document_rows()} - rows_by_id.keys() == {
        200,
        201,
        202,
        203,
    }
    assert rows_by_id[500].lang == "en"


def test_near_dedup_keeps_one_document_per_group(outputs):
    rows_by_id = index_by_doc_id(outputs["near_dedup"])
    assert index_by_doc_id(outputs["language_id"]).keys() - rows_by_id.keys() == {
        300,
        301,
    }
    assert len(rows_by_id) == len(outputs["near_dedup"])


def test_suffix_dedup_removes_shared_passage_and_preserves_clean_documents(outputs):
    before = index_by_doc_id(outputs["near_dedup"])
    after = index_by_doc_id(outputs["suffix_dedup"])
    assert {doc_id for doc_id, row in before.items() if after.get(doc_id) != row} == {
        400,
        401,
        402,
    }
    assert 402 not in after
    assert before[400].text.startswith(after[400].text)
    assert (
        after[400].n_chars == len(after[400].text) <= before[400].n_chars - len(PASSAGE)
    )


def test_mixing_downsamples_overrepresented_language(outputs):
    dropped_rows = set(outputs["suffix_dedup"]) - set(outputs["mixing"])
    assert set(outputs["mixing"]) < set(outputs["suffix_dedup"])
    assert {row.lang for row in dropped_rows} == {"en"}


def test_packed_sequences_decode_to_mixing_output(outputs):
    tokenizer = Tokenizer.from_file(training_vocabulary().path)
    ids_by_doc = defaultdict(list)
    for chunk in sorted(outputs["packing"], key=lambda chunk: chunk.start):
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert decoded == {row.doc_id: row.text for row in outputs["mixing"]}


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", 0),
        ("near_dedup", 2),
        ("suffix_dedup", 5),
        ("mixing", 4),
        ("packing", 5),
    ],
)
def test_stage_handles_null_and_empty_rows(spark, name, n_rows):
    docs = table(spark, [(None,) * 5] * 3 + [(1, "", "", "", 0)] * 2, DOCUMENTS_SCHEMA)
    assert (
        dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs, "unused").count()
        == n_rows
    )


def test_empty_corpus_returns_no_sequences_and_preserves_session_config(
    spark, tmp_path
):
    empty_table = table(spark, [], DOCUMENTS_SCHEMA).toArrow()
    pq.write_table(pa.table(empty_table), tmp_path / "documents.parquet")
    original_conf = spark.conf.getAll
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
    assert spark.conf.getAll == original_conf
