"""Tests for truncated SVD and the latent space of descriptions, using NumPy's dense SVD as the reference."""

import numpy as np
import pytest

from offerloom.definitions import load_definition
from offerloom.text.latent import (
    latent_dimension_terms,
    reduce_term_weights,
    load_latent_space,
)
from tests.support import make_input_df, records, run_sql, get_sample_dir, write_tables


def write_catalog(data_dir, *descriptions: str | None) -> str:
    return write_tables(
        data_dir,
        offer_catalog=[
            {"id": n, "description": text} for n, text in enumerate(descriptions)
        ],
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_truncated_svd_preserves_leading_singular_values(spark, scale):
    weights = run_sql(load_definition("tfidf_weights"), get_sample_dir(scale))
    rows = records(reduce_term_weights(spark, get_sample_dir(scale)), "id")
    terms = weights["term"].combine_chunks().dictionary_encode()
    dense = np.zeros((len(rows), len(terms.dictionary)))
    dense[
        np.searchsorted([row["id"] for row in rows], weights["id"]), terms.indices
    ] = weights["weight"]
    expected = np.linalg.svd(dense, compute_uv=False)[:100]

    reduced = np.array([row["reduced"] for row in rows])
    singular_values = np.array(rows[0]["singular_values"])
    assert rows[0]["components"] == len(expected) == min(100, len(rows))
    np.testing.assert_allclose(
        np.linalg.norm(reduced, axis=0), singular_values, atol=1e-7
    )
    np.testing.assert_allclose(singular_values, expected, rtol=0.01, atol=1e-6)
    assert (np.diff(singular_values) <= 0).all() and np.square(
        singular_values
    ).sum() >= 0.998 * np.square(expected).sum()
    assert rows[0]["explained_variance"] == pytest.approx(
        reduced.var(axis=0).sum() / dense.var(axis=0).sum()
    )


def test_saved_latent_space_projects_new_descriptions_and_reports_top_terms(
    spark, tmp_path
):
    data_dir = write_catalog(tmp_path, *["forage puits"] * 4, "reliure", None)
    rows = records(reduce_term_weights(spark, data_dir, data_dir), "id")
    assert rows[0]["singular_values"] == pytest.approx([2, 1, 0]) and rows[0][
        "explained_variance"
    ] == pytest.approx(1)
    np.testing.assert_allclose(
        np.abs([row["reduced"] for row in rows[3:]]), np.diag([1, 1, 0]), atol=1e-12
    )
    assert rows[0]["reduced"] == rows[1]["reduced"]

    new_offers_df = make_input_df(
        spark,
        "offer_catalog",
        [{"id": 1, "description": "Reliure rare"}, {"id": 2, "description": "rien"}],
    )
    projected = [
        row["vector"]
        for row in records(
            load_latent_space(spark, data_dir).coordinates(new_offers_df), "id"
        )
    ]
    np.testing.assert_allclose(projected, [rows[4]["reduced"], [0, 0, 0]], atol=1e-12)
    top_terms_df = latent_dimension_terms(
        spark, data_dir, data_dir, refit=False, top=1
    ).select("dimension", "term", "loading")
    assert sorted(top_terms_df.collect()) == [
        (1, "forage", pytest.approx(0.5**0.5)),
        (2, "reliure", pytest.approx(1)),
    ]


@pytest.mark.parametrize(
    ("descriptions", "values"),
    [(["forage puits puits"] * 9, [3, 0]), ([None, "", "1 2"], []), ([], None)],
    ids=["all equal", "no terms", "no offers"],
)
def test_explained_variance_is_null_for_zero_variance_input(
    spark, tmp_path, descriptions, values
):
    rows = reduce_term_weights(spark, write_catalog(tmp_path, *descriptions)).collect()
    assert len(rows) == len(descriptions)
    for row in rows:
        assert (row.components, len(row.reduced), row.explained_variance) == (
            len(values),
            len(values),
            None,
        )
        assert row.singular_values == pytest.approx(values)
