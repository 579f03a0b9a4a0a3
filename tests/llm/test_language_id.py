"""Test language identification on held-out texts, and its error-correcting output codes."""

import random
import zlib
from string import ascii_lowercase

import numpy as np
import pytest

from dockflow.llm.language_id import fit_language_model
from dockflow.llm.output_codes import fit_decoder, least_distance, make_codewords
from dockflow.llm.queries import document_languages, read_corpus
from tests.llm.corpus import (
    to_multiset,
    frame,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)


def generate_synthetic_text(lang, seed, n_words):
    """Generate text in a synthetic language. Languages in the same family share most syllables."""
    family_rng, lang_rng, text_rng = (
        random.Random(str(key)) for key in (lang // 4, -lang - 1, (lang, seed))
    )
    alphabet = [
        ascii_lowercase,
        ascii_lowercase,
        "абвгдежзиклмнопрст",
        "山川日月火水木金土人",
    ][lang // 4 % 4]
    syllables = [
        "".join(rng.choices(alphabet, k=2))
        for rng in [family_rng] * 24 + [lang_rng] * 8
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(n_words)
    )


def add_bias_column(margins):
    return np.pad(margins, ((0, 0), (0, 1)), constant_values=1)


@pytest.mark.parametrize(
    ("classes", "bits", "distance"), [(2, 1, 1), (4, 7, 4), (40, 32, 9)]
)
def test_decoder_corrects_bit_errors_below_half_the_hamming_distance(
    classes, bits, distance
):
    codewords = make_codewords(classes, 32)
    rng = np.random.default_rng(0)
    assert codewords.shape == (classes, bits) and least_distance(codewords) >= distance
    decoder = fit_decoder(codewords, add_bias_column(codewords), np.arange(classes))
    signs = np.tile(
        np.where(np.arange(bits) < (distance - 1) // 2, -1, 1), (classes, 1)
    )
    corrupted = add_bias_column(codewords * rng.permuted(signs, axis=1))
    assert decoder.probabilities(corrupted).argmax(axis=1).tolist() == list(
        range(classes)
    )


def test_decoder_downweights_unreliable_bit_only_for_affected_class():
    codewords = make_codewords(6, 32)
    labels = np.arange(600) % 6
    outputs = codewords[labels]
    outputs[labels == 0, 6] *= -1
    bit_weights = fit_decoder(codewords, add_bias_column(outputs), labels).trust
    assert (
        bit_weights[0, 6] < 0.01 * bit_weights[0, 5]
        and bit_weights[1, 6] == bit_weights[1, 5]
    )


def test_identifies_related_languages_with_class_imbalance(spark):
    train_keys = [
        (lang, seed) for lang in range(24) for seed in range(400 if lang == 0 else 25)
    ]
    train_rows = [
        (None, generate_synthetic_text(lang, seed, 60), str(lang))
        for lang, seed in train_keys
    ]
    train_rows += [(None, generate_synthetic_text(1, "copied", 60), "1")] * 500
    model = fit_language_model(
        frame(spark, train_rows, "lang string"), max_calibration_rows=480
    )
    held_out_rows = [
        (n % 24, generate_synthetic_text(n % 24, -1 - n, 40).upper())
        for n in range(240)
    ]
    predictions = model.predict(frame(spark, held_out_rows)).collect()
    assert np.mean([row.lang_pred == str(row.doc_id) for row in predictions]) >= 0.97


def test_edge_case_and_ambiguous_documents(spark, without_broadcasts):
    train_rows = [(n, generate_text(n, 80), "aa") for n in range(40)] + [
        (*doc, None) for doc in make_edge_case_documents()
    ]
    train_rows += [(n, generate_synthetic_text(8, n, 80), "bb") for n in range(40)]
    train_rows += [(1, "123", "cc"), (1, None, "dd")]
    model = fit_language_model(frame(spark, train_rows, "lang string"))
    docs = make_edge_case_documents() + [(20, "12 € … \N{PACKAGE}"), (21, "ગુજરાતી")]
    docs.append((22, generate_synthetic_text(8, -1, 9)))
    predictions_df = model.predict(frame(spark, docs))
    assert model.languages == ["aa", "bb"] and to_multiset(
        predictions_df, "doc_id"
    ) == to_multiset(doc[:1] for doc in docs)
    rows_by_id = {row.doc_id: row for row in predictions_df.collect()}
    assert {rows_by_id[doc_id][1:] for doc_id in (2, 3, 4, 20)} == {
        ("und", 0, None, True)
    }
    assert [rows_by_id[doc_id].lang_pred for doc_id in (1, 5, -9, 2**62, 22)] == [
        "aa"
    ] * 4 + ["bb"]
    assert rows_by_id[1].score > 0.9 and rows_by_id[1][3:] == ("bb", False)
    assert rows_by_id[21].lang_pred != "und" and rows_by_id[21].ambiguous


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_tables, tmp_path
):
    rows_by_id = {
        row.doc_id: row for row in document_languages(spark, medium_tables).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = read_table_rows(medium_tables, "documents", "doc_id", "lang")
    is_correct = [
        rows_by_id[doc_id].lang_pred == lang
        for doc_id, lang in labels
        if rows_by_id[doc_id].held_out
    ]
    assert np.mean(is_correct) >= 0.97

    relabel_expr = "IF(crc32(binary(string(doc_id))) % 5 = 0, 'xx', lang) AS lang"
    relabelled_df = read_corpus(spark, medium_tables).selectExpr(
        "doc_id", "text", relabel_expr
    )
    relabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(document_languages(spark, tmp_path)) == to_multiset(
        rows_by_id.values()
    )


def test_single_language_and_empty_training_sets(spark):
    docs_df = frame(spark, [(1, "word", "aa")], "lang string")
    model = fit_language_model(docs_df)
    assert to_multiset(model.predict(docs_df)) == to_multiset(
        [(1, "aa", 1.0, None, False)]
    )
    assert to_multiset(
        model.predict(frame(spark, [(1, None)])), "lang_pred"
    ) == to_multiset([("und",)])
    empty_model = fit_language_model(docs_df.limit(0))
    assert to_multiset(empty_model.predict(docs_df)) == to_multiset(
        [(1, "und", 0.0, None, True)]
    )
    assert not empty_model.predict(docs_df.limit(0)).collect()
