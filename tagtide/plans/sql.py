"""Shared SQL fragments for the DuckDB reference queries, which define plan results independently of Spark."""

HOUR = 3_600_000
DAY = 86_400_000

IS_DATED = "timestamp_ms BETWEEN 0 AND 9999999999999"
DAY_NAME = f"CASE WHEN {IS_DATED} THEN strftime(epoch_ms(timestamp_ms), '%Y-%m-%d') ELSE 'undated' END"
IS_ACCEPTED = "abs(timestamp_ms::HUGEINT * 1000 - epoch_us(sent_at)) <= 1800000000"


def drop_nulls(tags: str) -> str:
    """Build an expression that removes null elements from a list."""
    return f"list_filter({tags}, lambda tag: tag IS NOT NULL)"


def lower(text: str) -> str:
    """Build a lowercase expression with the two Unicode casing rules DuckDB lacks: dotted I and final sigma."""
    dotted = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted}, '([\p{{Lu}}\p{{Ll}}]\pM*)Σ($|[^\p{{Lu}}\p{{Ll}}])', '\1ς\2', 'g'))"


def json_object(text: str) -> str:
    """Build an expression that parses text as a JSON object, returning null for anything else."""
    return f"CASE WHEN NOT json_valid({text}) THEN NULL WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END"


def unnest_tags(relation: str = "archive_records", where: str = "true") -> str:
    """Build a subquery that unnests `hashtags` into one row per non-null tag."""
    return f"(FROM (SELECT *, unnest(hashtags) AS hashtag FROM {relation} WHERE {where}) WHERE hashtag IS NOT NULL)"


def counts(
    width_ms: int, relation: str = "archive_records", where: str = "true"
) -> str:
    """Build a subquery of (window_start, hashtag, n) counts over tumbling windows of `width_ms` milliseconds."""
    return f"""(
        SELECT epoch_ms(timestamp_ms // {width_ms} * {width_ms}) AS window_start, hashtag, count(*) AS n
        FROM {unnest_tags(relation, f"{IS_DATED} AND {where}")} GROUP BY ALL)"""


def top(relation: str, top_k: int = 10, within: str = "window_start") -> str:
    """Build a subquery that ranks rows by count and keeps the first `top_k` in each `within` partition."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {within} ORDER BY n DESC, hashtag) AS rank
        FROM {relation} QUALIFY rank <= {top_k})"""


FEED = f"""(
    SELECT *,
        CASE WHEN json_type(object, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(object ->> 'id' AS BIGINT) END AS id,
        object ->> 'text' AS text, object ->> 'lang' AS lang, object ->> 'timestamp_ms' AS timestamp_ms,
        CASE WHEN json_type(object, '$.entities.hashtags') = 'ARRAY' THEN
            list_transform(json_extract(object, '$.entities.hashtags[*]'), lambda tag: tag ->> 'text')
        END AS hashtags,
        CASE WHEN object IS NULL THEN 'reject' WHEN list_contains(json_keys(object), 'delete') THEN 'control'
            WHEN hashtags IS NULL THEN 'reject' WHEN list_count(hashtags) = 0 THEN 'empty' ELSE 'ok' END AS route,
        CASE WHEN object IS NULL THEN 'not_object' WHEN route = 'reject' THEN 'no_hashtag_list' END AS reason
    FROM (SELECT *, {json_object("raw_line")} AS object FROM feed_lines))"""


def integer_part(text: str) -> str:
    """Build an expression that extracts the integer part of a decimal string."""
    return rf"try_cast(regexp_extract({text}, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS BIGINT)"


MESSAGES = f"""(
    SELECT *,
        CASE WHEN json_type(object, '$.timestamp') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN {integer_part("object ->> 'timestamp'")} END AS timestamp_ms,
        CASE WHEN json_type(object, '$.hashtags') = 'ARRAY'
            THEN json_extract_string(object, '$.hashtags[*]') END AS hashtags
    FROM (SELECT *, {json_object("try(decode(msg_value))")} AS object FROM topic_messages))"""

TWEETS = f"(FROM {MESSAGES} WHERE topic = 'tweets')"
ACCEPTED = f"(FROM {TWEETS} WHERE {IS_ACCEPTED})"

POST_TAGS = f"coalesce({drop_nulls('list_transform(entities.hashtags, lambda entity: entity.text)')}, [])"
POST_TIME = "CASE WHEN regexp_full_match(timestamp_ms, '[0-9]{1,13}') THEN timestamp_ms::BIGINT END"
DATED_POSTS = f"""(
    FROM (SELECT DISTINCT * REPLACE ({POST_TIME} AS timestamp_ms), list_sort(list_distinct({POST_TAGS})) AS hashtags
          FROM posts)
    WHERE timestamp_ms IS NOT NULL)"""
