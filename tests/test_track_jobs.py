"""Track jobs against their expected-result SQL, on the scale-0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from taglab.plans import tracks as J
from tests.conftest import assert_same

CASES = [
    (J.clean_tracks, J.CLEAN_TRACKS_SQL),
    (J.complete_array_tracks, J.COMPLETE_ARRAY_TRACKS_SQL),
    (J.tracks_after_1920, J.TRACKS_AFTER_1920_SQL),
    (J.nonzero_tempo_hotness, J.NONZERO_TEMPO_HOTNESS_SQL),
    (J.track_derived_features, J.TRACK_DERIVED_FEATURES_SQL),
    (J.distinct_tonalities, J.DISTINCT_TONALITIES_SQL),
    (J.first_five_tags, J.FIRST_FIVE_TAGS_SQL),
    (J.tokenize_titles, J.TOKENIZE_TITLES_SQL),
    (J.preview_tracks, J.PREVIEW_TRACKS_SQL),
    (J.missing_value_profile, J.MISSING_VALUE_PROFILE_SQL),
    (J.empty_array_profile, J.EMPTY_ARRAY_PROFILE_SQL),
    (J.missing_year_count, J.MISSING_YEAR_COUNT_SQL),
    (J.sparse_columns, J.SPARSE_COLUMNS_SQL),
    (J.mostly_zero_columns, J.MOSTLY_ZERO_COLUMNS_SQL),
    (J.dedupe_tracks, J.DEDUPE_TRACKS_SQL),
    (J.conflicting_track_versions, J.CONFLICTING_TRACK_VERSIONS_SQL),
    (J.artist_summary, J.ARTIST_SUMMARY_SQL),
    (J.feature_summary, J.FEATURE_SUMMARY_SQL),
    (J.prepared_tracks, J.PREPARED_TRACKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same(job(spark, data_dir), sql, data_dir)
