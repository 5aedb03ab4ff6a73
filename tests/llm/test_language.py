"""Tests for language identification: held-out accuracy, two-stage classification and edge cases."""

from __future__ import annotations

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows
from varloom.errors import InputError
from varloom.llm.language import fit_language_model, identify_languages
from varloom.llm.queries import document_languages

# Synthetic languages in three families. Languages within a family differ by two syllables.
SYLLABLES = {
    "north1": "sk vor hel ga rin bj øk",
    "north2": "sk vor hel ga rin tj äm",
    "north3": "sk vor hel ga rin dh úf",
    "south1": "la mo ri ta ne zzi gli",
    "south2": "la mo ri ta ne ño ue",
    "east": "ку ра ми до сл ов",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    labels = list(SYLLABLES) * 15
    rows = [
        (i, generate_text(i, 80, SYLLABLES[lang]), lang)
        for i, lang in enumerate(labels)
    ]
    rows_with_nulls = [
        (None, "sk vor", "ghost"),
        (900, None, "ghost"),
        (901, "la mo", None),
    ]
    return table(spark, rows + rows_with_nulls + rows[:3], LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_groups_similar_languages_into_families_with_pairwise_classifiers(model):
    assert model.families == [
        ("east",),
        ("north1", "north2", "north3"),
        ("south1", "south2"),
    ]
    assert len(model.machines) == 3 + 3 + 1


def test_distinguishes_related_languages_in_unseen_texts(spark, model):
    labels = list(SYLLABLES) * 20
    texts = [
        generate_text(1000 + i, 12, SYLLABLES[lang]).upper()
        for i, lang in enumerate(labels)
    ]
    actual = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in actual] == labels


def test_accepts_explicit_family_mapping(labelled):
    model = fit_language_model(
        labelled, {"north1": "n", "north2": "n"}, rows_per_language=3
    )
    assert ("north1", "north2") in model.families
    assert len(model.families) == 5


def test_classifies_long_text_without_truncation(spark, model):
    text = generate_text(1, 20_000, SYLLABLES["south1"]) + generate_text(
        2, 150_000, SYLLABLES["north2"]
    )
    assert (
        identify_languages(documents(spark, [text]), model).first().lang_pred
        == "north2"
    )


def test_unknown_script_scores_low(spark, model):
    unknown_script_df = documents(spark, ["これは作り物の文です"])
    assert identify_languages(unknown_script_df, model).first().score < 0.5


def test_returns_prediction_for_all_edge_case_rows(spark, model):
    docs_df = table(
        spark, [(None, text, None) for text in EDGE_CASE_TEXTS] * 2, LABELLED_SCHEMA
    )
    actual = identify_languages(
        with_conflicting_columns(docs_df, "SCORE", "lang_pred"), model
    ).collect()
    assert len(actual) == 2 * len(EDGE_CASE_TEXTS) == 2 * len(set(actual))
    for row in actual:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
        assert 0 <= row.score <= 1
        assert row["odd.name"] == "theirs"


@pytest.mark.parametrize(
    ("rows", "answer"), [([], "und"), ([(1, "la mo", "only")], "only")]
)
def test_handles_fewer_than_two_training_languages(spark, rows, answer):
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, ["la"]), model).first().lang_pred == answer
    )
    assert identify_languages(documents(spark, []), model).count() == 0


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(InputError, match="different labels"):
        fit_language_model(
            table(spark, [(i, "a", str(i)) for i in range(300)], LABELLED_SCHEMA)
        )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_dir, tmp_path
):
    docs = stored(larger_dir, "documents")
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2
    }
    baseline = to_sorted_rows(document_languages(spark, larger_dir))
    predictions = {
        doc_id: lang_pred for doc_id, held_out, lang_pred, _ in baseline if held_out
    }
    assert predictions.keys() == true_labels.keys()
    assert len(predictions.items() & true_labels.items()) >= 0.99 * len(true_labels)

    mislabelled_docs = [
        {**doc, "lang": "wrong"} if doc["doc_id"] in true_labels else doc
        for doc in reversed(docs)
    ]
    pq.write_table(
        pa.Table.from_pylist(mislabelled_docs), tmp_path / "documents.parquet"
    )
    assert to_sorted_rows(document_languages(spark, str(tmp_path))) == baseline
