"""Trend queries that need full post data: language, author, text, reposts, replies or deletions.

Posts are deduplicated across deliveries and counted once per hashtag. Reposts are treated as regular posts.
"""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import authors, posts
from tagtide.operators.feed import parse_lines
from tagtide.plans import sql
from tagtide.sources.captures import read_capture

_POST_DAYS = f"(SELECT *, date_trunc('day', epoch_ms(timestamp_ms))::TIMESTAMP AS window_start FROM {sql.DATED_POSTS})"
_POST_TRENDS = sql.top(sql.counts(sql.DAY, sql.DATED_POSTS))


def trends_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten hashtags for each language.

    One row per language, day and rank, ranked by post count. Posts without a language are grouped
    under 'und'.
    """
    return posts.trends_by_language(read_capture(spark, data_dir, "posts"))


TRENDS_BY_LANGUAGE_SQL = f"""
    WITH counted AS (
        SELECT coalesce(nullif(lang, ''), 'und') AS lang, window_start, hashtag, count(*) AS n
        FROM {sql.unnest_tags(_POST_DAYS)} GROUP BY ALL)
    FROM {sql.top("counted", within="lang, window_start")}"""


def trends_by_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank daily hashtags by distinct authors and by post count to expose trends driven by one account.

    One row per hashtag in a day's top ten by `authors` or by post count, with both ranks and
    the share of its posts from its most active author.
    """
    return authors.trends_by_authors(read_capture(spark, data_dir, "posts"))


TRENDS_BY_AUTHORS_SQL = f"""
    SELECT window_start, hashtag, sum(own)::BIGINT AS n, count(*) AS authors, max(own) / n AS top_author_share,
        row_number() OVER (PARTITION BY window_start ORDER BY authors DESC, hashtag) AS author_rank,
        row_number() OVER (PARTITION BY window_start ORDER BY n DESC, hashtag) AS post_rank
    FROM (SELECT window_start, hashtag, author_id, count(*) AS own FROM {sql.unnest_tags(_POST_DAYS)} GROUP BY ALL)
    GROUP BY window_start, hashtag QUALIFY least(author_rank, post_rank) <= 10"""


def trends_without_automation(
    spark: SparkSession,
    data_dir: str,
    daily_post_threshold: int = authors.AUTOMATED_DAILY_POSTS,
) -> DataFrame:
    """Rank daily hashtags, excluding accounts with at least `daily_post_threshold` posts that day (default 50).

    `n` counts posts from the remaining accounts, and `automated_n` counts the excluded posts.
    """
    return authors.trends_without_automation(
        read_capture(spark, data_dir, "posts"), daily_post_threshold
    )


TRENDS_WITHOUT_AUTOMATION_SQL = f"""
    WITH marked AS (
        SELECT *, count(*) OVER (PARTITION BY window_start, author_id) >= 50 AS automated FROM {_POST_DAYS}),
    counted AS (
        SELECT window_start, hashtag, count(*) FILTER (NOT automated) AS n, count(*) FILTER (automated) AS automated_n
        FROM {sql.unnest_tags("marked")} GROUP BY ALL HAVING n > 0)
    FROM {sql.top("counted")}"""


def hashtag_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily hashtag adoption, distinguishing new authors from returning ones.

    One row per day and hashtag: distinct `authors`, first-time `new_authors` and cumulative `total_authors`.
    """
    return authors.daily_tag_adoption(read_capture(spark, data_dir, "posts"))


HASHTAG_ADOPTION_SQL = f"""
    SELECT window_start, hashtag, count(DISTINCT author_id) AS authors,
        count(DISTINCT author_id) FILTER (window_start = first_day) AS new_authors,
        (sum(new_authors) OVER (PARTITION BY hashtag ORDER BY window_start))::BIGINT AS total_authors
    FROM (SELECT *, min(window_start) OVER (PARTITION BY hashtag, author_id) AS first_day FROM {sql.unnest_tags(_POST_DAYS)})
    GROUP BY window_start, hashtag"""


def trends_after_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily hashtag counts adjusted for the feed's delete notices, which the producer drops.

    One row per day and hashtag: `posted` counts distinct posts, `deleted` counts those deleted at any time,
    and `n` is the difference.
    """
    return posts.count_posts_after_deletes(
        parse_lines(read_capture(spark, data_dir, "feed_lines"))
    )


TRENDS_AFTER_DELETES_SQL = f"""
    WITH feed AS {sql.FEED},
    posted AS (SELECT id, {sql.POST_TIME} AS ms, hashtags FROM feed WHERE route = 'ok' AND id IS NOT NULL),
    notices AS (
        SELECT DISTINCT try_cast(object ->> '$.delete.status.id' AS BIGINT) AS deleted_id FROM feed
        WHERE json_type(object, '$.delete.status.id') IN ('BIGINT', 'UBIGINT'))
    SELECT epoch_ms(ms // {sql.DAY} * {sql.DAY}) AS window_start, hashtag, count(DISTINCT id) AS posted,
        count(DISTINCT deleted_id) AS deleted, count(DISTINCT id) - deleted AS n
    FROM {sql.unnest_tags("posted", "ms IS NOT NULL")} LEFT JOIN notices ON id = deleted_id GROUP BY window_start, hashtag"""


def hashtag_entity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags that appear only in a post's text (which the producer misses) or only in its entities.

    One row per post and mismatched hashtag; `found_in` is 'text' or 'entities'.
    """
    return posts.find_entity_mismatches(read_capture(spark, data_dir, "posts"))


HASHTAG_ENTITY_AUDIT_SQL = rf"""
    WITH chains AS (
        SELECT post_id, unnest(regexp_extract_all(post_text, '#?[\pL\pM\p{{Nd}}_]+(#[\pL\pM\p{{Nd}}_]+)*')) AS chain
        FROM posts),
    in_text AS (
        SELECT post_id, split_part(chain, '#', 2) AS hashtag FROM chains
        WHERE starts_with(chain, '#') AND regexp_matches(hashtag, '\pL')),
    in_entities AS (SELECT post_id, unnest({sql.POST_TAGS}) AS hashtag FROM posts)
    SELECT *, 'text' AS found_in FROM (FROM in_text EXCEPT FROM in_entities)
    UNION ALL SELECT *, 'entities' FROM (FROM in_entities EXCEPT FROM in_text)"""


def trend_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring keywords for each daily trend.

    `score` is `together * together / word_posts`, where `together` counts the trend's posts containing the
    word and `word_posts` counts all posts containing it that day.
    """
    return posts.extract_keywords(read_capture(spark, data_dir, "posts"))


TREND_KEYWORDS_SQL = rf"""
    WITH words AS (
        SELECT DISTINCT post_id, window_start, hashtags, {sql.lower("piece")} AS word
        FROM (SELECT *, unnest(regexp_split_to_array(post_text, '[[:space:]]')) AS piece FROM {_POST_DAYS})
        WHERE regexp_full_match(piece, '\pL+')),
    totals AS (SELECT window_start, word, count(*) AS word_posts FROM words GROUP BY ALL)
    SELECT window_start, hashtag, word, count(*) AS together, word_posts, together * together / word_posts AS score,
        row_number() OVER (PARTITION BY window_start, hashtag ORDER BY score DESC, word) AS rank
    FROM {sql.unnest_tags("words")} SEMI JOIN {_POST_TRENDS} USING (window_start, hashtag)
    JOIN totals USING (window_start, word)
    GROUP BY window_start, hashtag, word, word_posts QUALIFY rank <= 5"""


def trend_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most reposted post for each daily trend.

    One row per day and trend, with the post's ID, author, text and all-time `reposts` count.
    """
    return posts.get_top_posts(read_capture(spark, data_dir, "posts"))


TREND_TOP_POSTS_SQL = f"""
    SELECT window_start, hashtag, n, post_id, author_id, post_text, coalesce(copies, 0) AS reposts
    FROM {sql.unnest_tags(_POST_DAYS)} JOIN {_POST_TRENDS} USING (window_start, hashtag)
    LEFT JOIN (SELECT repost_of AS original, count(DISTINCT post_id) AS copies FROM posts GROUP BY ALL)
        ON original = post_id
    QUALIFY row_number() OVER (PARTITION BY window_start, hashtag ORDER BY reposts DESC, post_id) = 1"""


def thread_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post's thread root and root hashtags, so untagged replies can be attributed to them.

    `depth` is the number of reply links from the post to its root. Cyclic reply chains have no
    root, so `root_id`, `depth` and `root_hashtags` are null.
    """
    return posts.resolve_threads(read_capture(spark, data_dir, "posts"))


THREAD_HASHTAGS_SQL = f"""
    WITH RECURSIVE nodes AS (
        SELECT DISTINCT post_id, reply_to, list_sort(list_distinct({sql.POST_TAGS})) AS tags FROM posts),
    reached AS (
        SELECT post_id, post_id AS root_id, 0::BIGINT AS depth, tags AS root_hashtags FROM nodes
        WHERE reply_to IS NULL OR reply_to NOT IN (SELECT post_id FROM nodes)
        UNION ALL
        SELECT nodes.post_id, root_id, depth + 1, root_hashtags FROM nodes JOIN reached ON reply_to = reached.post_id)
    SELECT post_id, root_id, depth, root_hashtags FROM nodes LEFT JOIN reached USING (post_id)"""


def trends_with_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank daily hashtags including untagged replies, since few replies repeat their thread's hashtags.

    `n` is the hashtag's total post count, and `replies_n` counts the posts that inherit it from the thread root.
    """
    return posts.rank_trends_with_replies(read_capture(spark, data_dir, "posts"))


TRENDS_WITH_REPLIES_SQL = f"""
    WITH credited AS (
        SELECT window_start, len(own.hashtags) = 0 AS inherits, if(inherits, root_hashtags, own.hashtags) AS hashtags
        FROM {_POST_DAYS} AS own JOIN ({THREAD_HASHTAGS_SQL}) USING (post_id)),
    counted AS (
        SELECT window_start, hashtag, count(*) AS n, count(*) FILTER (inherits) AS replies_n
        FROM {sql.unnest_tags("credited")} GROUP BY ALL)
    FROM {sql.top("counted")}"""
