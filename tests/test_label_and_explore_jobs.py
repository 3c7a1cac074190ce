"""External-label and exploration jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from taglab.plans import explore as X
from taglab.plans import external as J
from tests.conftest import assert_same

CASES = [
    (J.attach_external_labels, J.ATTACH_EXTERNAL_LABELS_SQL),
    (J.external_genre_counts, J.EXTERNAL_GENRE_COUNTS_SQL),
    (J.external_label_conflicts, J.EXTERNAL_LABEL_CONFLICTS_SQL),
    (J.genre_confusion_matrix, J.GENRE_CONFUSION_MATRIX_SQL),
    (J.label_agreement_metrics, J.LABEL_AGREEMENT_METRICS_SQL),
    (J.artist_label_consistency, J.ARTIST_LABEL_CONSISTENCY_SQL),
    (J.genre_feature_distributions, J.GENRE_FEATURE_DISTRIBUTIONS_SQL),
    (J.genre_share_by_decade, J.GENRE_SHARE_BY_DECADE_SQL),
    (J.tonality_by_genre, J.TONALITY_BY_GENRE_SQL),
    (J.anchor_genre_feature_distributions, J.ANCHOR_GENRE_FEATURE_DISTRIBUTIONS_SQL),
    (X.feature_correlations, X.FEATURE_CORRELATIONS_SQL),
    (X.feature_histograms, X.FEATURE_HISTOGRAMS_SQL),
    (X.pair_density, X.PAIR_DENSITY_SQL),
    (X.yearly_trends, X.YEARLY_TRENDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_exploration_writes_every_chart(spark, sf001):
    index = {r["chart"]: r["n_rows"] for r in X.explore_labelled_tracks(spark, sf001).collect()}
    assert set(index) >= {"correlations", "histograms", "pair_density", "yearly_trends", "genre_word_counts"}
    assert index["correlations"] == 105
