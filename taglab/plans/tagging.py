"""Tag jobs: vocabulary, IDF and TF-IDF of the leading tags, anchor-term genres and encodings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taglab import functions as tf
from taglab.operators import clean as C
from taglab.operators import encode as E
from taglab.operators import labels as L
from taglab.operators import terms as TM
from taglab.operators.ranking import ordinal
from taglab.plans.sql import CLEAN_CTE, KEY_STRING_SQL, MODE_STRING_SQL, PREPARED_CTE
from taglab.schema import NUMERIC_FEATURES, TONAL_CATEGORIES
from taglab.session import materialize
from taglab.sources import read_table, read_tracks, table_path

LEADING_TAGS = 5


def tag_documents(clean: DataFrame) -> DataFrame:
    """(track_id, tokens): each clean row's first five tags, exact text; repeats kept."""
    return clean.select("track_id", tf.array_head("artist_terms", LEADING_TAGS).alias("tokens"))


def read_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "genre_anchors")).select("genre", "term", "weight")


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_documents(C.clean_tracks(read_tracks(spark, data_dir)))


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked vocabulary of the first five tags of every clean track."""
    return TM.build_vocabulary(_docs(spark, data_dir))


_DOCS_CTE = (
    f"{CLEAN_CTE}, docs AS (SELECT row_number() OVER () AS doc, track_id, artist_terms[1:{LEADING_TAGS}] AS tokens "
    "FROM clean), doc_terms AS (SELECT doc, track_id, term, count(*) AS tf FROM "
    "(SELECT doc, track_id, unnest(tokens) AS term FROM docs) GROUP BY doc, track_id, term)"
)

TAG_VOCABULARY_SQL = f"""
WITH {_DOCS_CTE},
stats AS (SELECT term, CAST(sum(tf) AS BIGINT) AS n, count(*) AS doc_freq FROM doc_terms GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) - 1 AS INTEGER) AS term_id, term, n, doc_freq FROM stats
"""


def tag_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF of every leading tag: ln((N + 1) / (doc_freq + 1))."""
    docs = _docs(spark, data_dir)
    return TM.inverse_document_frequency(docs, TM.document_frequencies(docs))


TAG_IDF_SQL = f"""
WITH {_DOCS_CTE},
stats AS (SELECT term, count(*) AS doc_freq FROM doc_terms GROUP BY term)
SELECT term, doc_freq, ln(((SELECT count(*) FROM docs) + 1.0) / (doc_freq + 1.0)) AS idf FROM stats
"""


def tag_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of each distinct leading tag of each clean row."""
    docs = _docs(spark, data_dir)
    idf = TM.inverse_document_frequency(docs, TM.document_frequencies(docs))
    return TM.tfidf(docs, idf)


TAG_TFIDF_SQL = f"""
WITH {_DOCS_CTE},
stats AS (SELECT term, count(*) AS doc_freq FROM doc_terms GROUP BY term),
idf AS (SELECT term, ln(((SELECT count(*) FROM docs) + 1.0) / (doc_freq + 1.0)) AS idf FROM stats)
SELECT track_id, term, CAST(tf AS DOUBLE) AS tf, tf * idf AS tfidf FROM doc_terms JOIN idf USING (term)
"""


def approx_top_tags(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tags over all raw tag lists (counts are exact, well within tolerance)."""
    tags = read_tracks(spark, data_dir).select(F.explode("artist_terms").alias("term"))
    return TM.top_counts(tags, "term", k)


def dominant_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based position of each embedding's largest weight; lowest position wins ties."""
    emb = read_table(spark, table_path(data_dir, "embeddings"))
    return emb.select("vec_id", tf.argmax("embedding").alias("component"))


DOMINANT_COMPONENT_SQL = """
SELECT vec_id, CAST(list_position(embedding,
  list_max(list_filter(embedding, lambda x: isfinite(x) OR isinf(x)))) - 1 AS INTEGER) AS component
FROM embeddings
"""


def anchor_labelled_rows(clean: DataFrame, anchors: DataFrame) -> DataFrame:
    """(track_id, tags, genre, score): clean rows with normalised leading tags and their anchor genre.

    The two narrow columns are checkpointed first, so the wide clean rows
    (arrays included) are read once although they feed both the distinct
    tag lists and the rows that get the labels.
    """
    rows = materialize(clean.select("track_id", L.normalized_tags("artist_terms", LEADING_TAGS).alias("tags")))
    return L.anchor_labels(rows, anchors, "tags")


def anchor_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row's genre from the anchor terms among its first five tags."""
    clean = C.clean_tracks(read_tracks(spark, data_dir)).select("track_id", "artist_terms")
    return anchor_labelled_rows(clean, read_anchors(spark, data_dir)).select("track_id", "genre", "score")


ANCHOR_ROWS_CTE = f"""{CLEAN_CTE},
rows AS (SELECT row_number() OVER () AS rid, track_id,
         list_transform(artist_terms[1:{LEADING_TAGS}], lambda t: lower(trim(t))) AS tags FROM clean),
row_tags AS (SELECT rid, unnest(tags) AS tag FROM rows),
scores AS (SELECT rid, a.genre, sum(a.weight) AS score FROM row_tags JOIN genre_anchors a ON row_tags.tag = a.term
           GROUP BY rid, a.genre),
best AS (SELECT rid, arg_min(genre, (-score, genre)) AS genre, max(score) AS score FROM scores GROUP BY rid)"""

ANCHOR_GENRE_LABELS_SQL = f"""
WITH {ANCHOR_ROWS_CTE}
SELECT r.track_id, b.genre, coalesce(b.score, 0.0) AS score FROM rows r LEFT JOIN best b USING (rid)
"""


def stand_in_topics(clean: DataFrame, n_terms: int = 5) -> DataFrame:
    """(topic, term, weight): rows grouped by their first normalised tag, with the group's top tags.

    weight is how often the tag occurs among the group's leading tags; the
    ``n_terms`` most frequent are kept, ties by term.  The window runs over
    the aggregated (topic, term) table, bounded by the vocabulary.
    """
    tags = clean.select(L.normalized_tags("artist_terms", LEADING_TAGS).alias("tags"))
    occ = tags.select(F.col("tags")[0].alias("topic"), F.explode("tags").alias("term"))
    counts = occ.groupBy("topic", "term").agg(F.count(F.lit(1)).alias("weight"))
    w = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term").asc())
    return counts.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= n_terms).drop("_rk")


def name_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name stand-in topics (tracks grouped by leading tag) after genres by anchor terms."""
    clean = C.clean_tracks(read_tracks(spark, data_dir)).select("artist_terms")
    topics = stand_in_topics(clean)
    return L.name_by_anchors(topics, read_anchors(spark, data_dir), "topic")


NAME_TOPICS_SQL = f"""
WITH {CLEAN_CTE},
rows AS (SELECT list_transform(artist_terms[1:{LEADING_TAGS}], lambda t: lower(trim(t))) AS tags FROM clean),
occ AS (SELECT tags[1] AS topic, unnest(tags) AS term FROM rows),
cnt AS (SELECT topic, term, count(*) AS weight FROM occ GROUP BY topic, term),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term) AS rk FROM cnt)
        WHERE rk <= 5),
scored AS (SELECT topic, a.genre, sum(top.weight * a.weight) AS score FROM top JOIN genre_anchors a ON top.term = a.term
           GROUP BY topic, a.genre HAVING sum(top.weight * a.weight) > 0),
best AS (SELECT topic, arg_min(genre, (-score, genre)) AS name, max(score) AS score FROM scored GROUP BY topic)
SELECT t.topic, coalesce(b.name, 'topic_' || t.topic) AS name, coalesce(b.score, 0.0) AS score
FROM (SELECT DISTINCT topic FROM cnt) t LEFT JOIN best b ON t.topic IS NOT DISTINCT FROM b.topic
"""


def word_counts(labelled: DataFrame, stop_words: tuple[str, ...] = ()) -> DataFrame:
    """(genre, word, n): how often each word occurs in the normalised tags of a genre's rows.

    Tags are split at white space; rows are first collapsed to distinct
    tag lists with a multiplicity so the explode runs once per list.
    """
    lists = labelled.where(F.col("genre").isNotNull()).groupBy("genre", "tags").agg(F.count(F.lit(1)).alias("_m"))
    words = lists.select("genre", "_m", F.explode("tags").alias("_tag")).select(
        "genre", "_m", F.explode(tf.tokenize("_tag")).alias("word")
    )
    if stop_words:
        words = words.where(~F.col("word").isin(list(stop_words)))
    return words.groupBy("genre", "word").agg(F.sum("_m").cast("bigint").alias("n"))


def genre_word_counts(labelled: DataFrame, max_words: int = 2000, stop_words: tuple[str, ...] = ()) -> DataFrame:
    """(genre, word, n, rank): the most frequent words of each genre."""
    ranked = ordinal(word_counts(labelled, stop_words), ["genre"], [F.col("n").desc(), F.col("word").asc()], out="_pos")
    ranked = ranked.withColumn("rank", (F.col("_pos") + 1).cast("int")).where(F.col("rank") <= max_words)
    return ranked.select("genre", "word", "n", "rank")


def telling_words(counts: DataFrame) -> DataFrame:
    """(genre, word, n, score): by how much a word sets a genre apart from the others.

    The score is the difference of the word's log-odds in the genre and in all
    other genres, in standard deviations.  Both odds are drawn towards the
    word's odds in all genres together, so that rare words need more evidence.
    It is positive when the word is more frequent in the genre than elsewhere,
    and NULL when there is only one word.
    """
    genres = counts.groupBy("genre").agg(F.sum("n").alias("in_genre"))
    everything = Window.partitionBy(F.lit(0))  # over one row for each genre
    genres = F.broadcast(genres.withColumn("in_all", F.sum("in_genre").over(everything)))
    rows = counts.withColumn("of_word", F.sum("n").over(Window.partitionBy("word"))).join(genres, "genre")
    n, m, prior = F.col("n"), F.col("of_word") - F.col("n"), F.col("of_word")

    def log_odds(count: Column, total: Column) -> Column:
        return F.ln(F.try_divide(count + prior, total + F.col("in_all") - count - prior))

    difference = log_odds(n, F.col("in_genre")) - log_odds(m, F.col("in_all") - F.col("in_genre"))
    deviation = F.sqrt(1 / (n + prior) + 1 / (m + prior))
    return rows.select("genre", "word", "n", (difference / deviation).alias("score"))


def anchor_labelled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean tracks with the genre whose anchor terms weigh most among their leading tags."""
    clean = C.clean_tracks(read_tracks(spark, data_dir)).select("track_id", "artist_terms")
    return anchor_labelled_rows(clean, read_anchors(spark, data_dir))


def topic_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies per anchor genre behind the genre word clouds (top 2000 per genre)."""
    return genre_word_counts(anchor_labelled_tracks(spark, data_dir))


def genre_telling_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each word tells an anchor genre from the others, where counts only show what is common everywhere."""
    return telling_words(word_counts(anchor_labelled_tracks(spark, data_dir)))


GENRE_TELLING_WORDS_SQL = f"""
WITH {ANCHOR_ROWS_CTE},
words AS (SELECT b.genre, unnest(string_split_regex(tag, '\\s+')) AS word FROM row_tags JOIN best b USING (rid)),
counts AS (SELECT genre, word, count(*) AS n FROM words WHERE word <> '' GROUP BY genre, word),
c AS (SELECT *, sum(n) OVER (PARTITION BY word) AS a, sum(n) OVER (PARTITION BY genre) AS gn, sum(n) OVER () AS t FROM counts),
o AS (SELECT *, (n + a) / nullif(gn + t - n - a, 0) AS inside, (a - n + a) / nullif(t - gn + t - a + n - a, 0) AS outside FROM c)
SELECT genre, word, n, (ln(inside) - ln(outside)) / sqrt(1 / (n + a) + 1 / (a - n + a)) AS score FROM o
"""


TOPIC_WORD_COUNTS_SQL = f"""
WITH {ANCHOR_ROWS_CTE},
words AS (SELECT b.genre, unnest(string_split_regex(tag, '\\s+')) AS word
          FROM row_tags JOIN best b USING (rid)),
counts AS (SELECT genre, word, count(*) AS n FROM words WHERE word <> '' GROUP BY genre, word),
ranked AS (SELECT genre, word, n, CAST(row_number() OVER (PARTITION BY genre ORDER BY n DESC, word) AS INTEGER) AS rank
           FROM counts)
SELECT * FROM ranked WHERE rank <= 2000
"""

INDEXED_COLUMNS = TONAL_CATEGORIES + ["artist_name", "release"]


def category_index(clean: DataFrame, cols: list[str] = INDEXED_COLUMNS) -> DataFrame:
    """Frequency index of categorical values over clean rows with derived key, mode and tonality."""
    return E.index_strings(C.derive_features(clean), cols)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indexes of key, mode, tonality, artist name and release over clean rows."""
    return category_index(C.clean_tracks(read_tracks(spark, data_dir)))


INDEX_CATEGORIES_SQL = f"""
WITH {CLEAN_CTE},
d AS (SELECT {KEY_STRING_SQL} AS key_string, {MODE_STRING_SQL} AS mode_string,
             ({KEY_STRING_SQL}) || ' ' || ({MODE_STRING_SQL}) AS tonality, artist_name, release FROM clean),
long AS (UNPIVOT d ON key_string, mode_string, tonality, artist_name, release INTO NAME "column" VALUE value),
counts AS (SELECT "column", value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY "column", value)
SELECT "column", value, n,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1 AS DOUBLE) AS idx FROM counts
"""


def feature_arrays(prepared: DataFrame, index: DataFrame) -> DataFrame:
    """(track_id, features): the 15 numeric features then the key, mode and tonality indexes.

    Rows with a NULL or NaN among the 18 values are left out.
    """
    withidx = E.attach_indexes(prepared, index, TONAL_CATEGORIES, unseen="null")
    values = [F.col(c).cast("double") for c in NUMERIC_FEATURES] + [F.col(c + "_index") for c in TONAL_CATEGORIES]
    ok = F.lit(True)
    for v in values:
        ok = ok & v.isNotNull() & ~F.isnan(v)
    return withidx.where(ok).select("track_id", F.array(*values).alias("features"))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared row's 18-value feature array used by the classifiers."""
    clean = C.clean_tracks(read_tracks(spark, data_dir))
    index = E.index_strings(C.derive_features(clean), TONAL_CATEGORIES)
    prepared = C.prepare_features(read_tracks(spark, data_dir))
    return feature_arrays(prepared, index)


ASSEMBLE_FEATURE_VECTORS_SQL = f"""
WITH {PREPARED_CTE},
long AS (UNPIVOT (SELECT key_string, mode_string, tonality FROM prepared)
         ON key_string, mode_string, tonality INTO NAME "column" VALUE value),
counts AS (SELECT "column", value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY "column", value),
idx AS (SELECT "column", value,
        CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1 AS DOUBLE) AS idx FROM counts),
rows AS (SELECT p.track_id, [{", ".join(f"CAST(p.{c} AS DOUBLE)" for c in NUMERIC_FEATURES)},
                 ks.idx, ms.idx, tn.idx] AS features
         FROM prepared p
         LEFT JOIN idx ks ON ks."column" = 'key_string' AND ks.value = p.key_string
         LEFT JOIN idx ms ON ms."column" = 'mode_string' AND ms.value = p.mode_string
         LEFT JOIN idx tn ON tn."column" = 'tonality' AND tn.value = p.tonality)
SELECT track_id, features FROM rows
WHERE list_count(list_filter(features, lambda x: x IS NOT NULL AND (isfinite(x) OR isinf(x)))) = 18
"""


def split_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test side and fold of every clean artist, from a hash of the artist id."""
    artists = C.clean_tracks(read_tracks(spark, data_dir)).select("artist_id").distinct()
    return E.assign_split(artists, "artist_id").select("artist_id", "split", "fold")


SPLIT_BY_ARTIST_SQL = f"""
WITH {CLEAN_CTE}, a AS (SELECT DISTINCT artist_id FROM clean),
h AS (SELECT artist_id, ('0x' || substr(md5('split:' || artist_id), 1, 8))::BIGINT % 100 AS s,
             CAST(('0x' || substr(md5('fold:' || artist_id), 1, 8))::BIGINT % 10 AS INTEGER) AS f FROM a)
SELECT artist_id, CASE WHEN s < 80 THEN 'train' ELSE 'test' END AS split, CASE WHEN s < 80 THEN f END AS fold FROM h
"""
