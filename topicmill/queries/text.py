"""Queries that tokenize, stem and count the terms in posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.periods import month_start
from topicmill.functions.predicates import drop_nulls
from topicmill.functions.text import (
    SUMMARY_STOP_WORDS,
    Analyzer,
    extract_hashtags,
    extract_tokens,
)
from topicmill.operators import term_counts
from topicmill.queries.shared_sql import (
    LOWER_TEXT_EXPR,
    POSTS_CTE,
    STEMS_CTE,
    TERMS_CTE,
    TOKENS_CTE,
)
from topicmill.queries.tables import Tables


def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's token count and space-separated lowercase tokens."""
    posts = (
        Tables(spark, folder)
        .texts("post_id")
        .withColumn("words", extract_tokens("text"))
    )
    return posts.select(
        "post_id",
        F.size("words").alias("n_tokens"),
        F.concat_ws(" ", "words").alias("tokens"),
    )


POST_TOKENS_SQL = f"""
SELECT post_id, len(words)::INT AS n_tokens, coalesce(array_to_string(words, ' '), '') AS tokens
FROM (SELECT post_id, regexp_extract_all({LOWER_TEXT_EXPR}, '[a-z0-9_]+') AS words
      FROM posts WHERE text IS NOT NULL)
"""


def tokenize_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per hashtag occurrence, with its zero-based index within the post."""
    tagged_posts = Tables(spark, folder)["posts"].filter(F.col("text").contains("#"))
    return tagged_posts.select(
        "post_id", F.posexplode(extract_hashtags("text")).alias("tag_no", "tag")
    )


POST_HASHTAGS_SQL = f"""
SELECT post_id, (generate_subscripts(tags, 1) - 1)::INT AS tag_no, unnest(tags) AS tag
FROM (SELECT post_id, regexp_extract_all({LOWER_TEXT_EXPR}, '#[a-z0-9_]+') AS tags FROM posts)
"""


def stem_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Save the stemmed tokens of every post and return the token-to-stem dictionary."""
    tables = Tables(spark, folder)
    posts = tables.texts("post_id")
    tables.new_run().save(
        "stems", posts.select("post_id", Analyzer().terms("text").alias("stems"))
    )
    return term_counts.build_stem_dictionary(posts)


STEM_DICTIONARY_SQL = f"""
WITH {POSTS_CTE}, {TOKENS_CTE}, {STEMS_CTE}
SELECT token, stem, count(*) AS token_count,
       (sum(count(*)) OVER (PARTITION BY stem))::BIGINT AS stem_count
FROM tokens JOIN stems USING (token) GROUP BY token, stem
"""


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return space-separated feature and summary terms per post; summaries drop more stop words."""
    tables = Tables(spark, folder)
    posts = tables.texts("post_id").withColumn("terms", tables.analyzer.terms("text"))
    summary_terms = F.filter("terms", lambda term: ~term.isin(*SUMMARY_STOP_WORDS))
    return posts.select(
        "post_id",
        F.concat_ws(" ", "terms").alias("feature_terms"),
        F.concat_ws(" ", summary_terms).alias("summary_terms"),
    )


FILTERED_TERMS_SQL = f"""
WITH {POSTS_CTE}, {TERMS_CTE}
SELECT docs.post_id, coalesce(string_agg(term, ' ' ORDER BY place), '') AS feature_terms,
       coalesce(string_agg(term, ' ' ORDER BY place) FILTER (in_summaries), '') AS summary_terms
FROM docs LEFT JOIN terms USING (doc_no) GROUP BY doc_no, docs.post_id
"""


def rank_corpus_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 least and 20 most frequent unstemmed words, excluding stop words."""
    tables = Tables(spark, folder)
    words = tables.texts().select(F.explode(extract_tokens("text")).alias("term"))
    filtered_words = words.filter(
        ~F.col("term").isin(sorted(tables.analyzer.stop_words))
    )
    counts = filtered_words.groupBy("term").agg(F.count("*").alias("term_count"))
    ranked = term_counts.find_top_and_bottom_terms(counts, 20).select(
        "direction", "rank", "term", "term_count"
    )
    return ranked.toDF("direction", "word_rank", "word", "freq")


EXTREME_WORDS_SQL = f"""
WITH {POSTS_CTE}, {TOKENS_CTE},
counts AS (
    SELECT token AS word, count(*) AS freq FROM tokens
    WHERE token NOT IN (SELECT word FROM stop_words) GROUP BY token)
SELECT direction,
       (row_number() OVER (PARTITION BY direction
                           ORDER BY if(direction = 'rarest', freq, -freq), word))::INT AS word_rank,
       word, freq
FROM (SELECT unnest(['rarest', 'commonest']) AS direction, * FROM counts) QUALIFY word_rank <= 20
"""


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly growth in distinct terms, to help choose the vocabulary size limit."""
    tables = Tables(spark, folder)
    dated_posts = drop_nulls(tables.texts("created_at"))
    posts = dated_posts.withColumn("month_start", month_start("created_at"))
    return term_counts.estimate_vocabulary_growth(posts, tables.analyzer, "month_start")
