"""Tag jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from taglab.plans import tagging as J
from tests.conftest import assert_same

CASES = [
    (J.tag_vocabulary, J.TAG_VOCABULARY_SQL),
    (J.tag_idf, J.TAG_IDF_SQL),
    (J.tag_tfidf, J.TAG_TFIDF_SQL),
    (J.dominant_component, J.DOMINANT_COMPONENT_SQL),
    (J.anchor_genre_labels, J.ANCHOR_GENRE_LABELS_SQL),
    (J.name_topics, J.NAME_TOPICS_SQL),
    (J.topic_word_counts, J.TOPIC_WORD_COUNTS_SQL),
    (J.index_categories, J.INDEX_CATEGORIES_SQL),
    (J.assemble_feature_vectors, J.ASSEMBLE_FEATURE_VECTORS_SQL),
    (J.split_by_artist, J.SPLIT_BY_ARTIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same(job(spark, data_dir), sql, data_dir)
