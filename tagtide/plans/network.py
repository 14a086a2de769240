"""Hashtag co-occurrence and graph analysis over the captured archive."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import cooccurrence, network
from tagtide.sources.captures import read_capture

_COOCCURRENCE_CTES = """
    members AS MATERIALIZED (
        SELECT record, unnest(list_distinct(hashtags)) AS tag
        FROM (SELECT *, row_number() OVER () AS record FROM archive_records)),
    tagged AS (SELECT count(DISTINCT record) FROM members),
    sized AS (SELECT *, count(*) OVER (PARTITION BY tag) AS size FROM members),
    pairs AS (
        SELECT a.tag AS a, b.tag AS b, a.size AS size_a, b.size AS size_b, count(*) AS together
        FROM sized AS a JOIN sized AS b ON a.record = b.record AND a.tag <> b.tag GROUP BY ALL)"""


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift of each hashtag pair.

    Returns one row per co-occurring pair with its record count (`together`) and `lift`, which is 1 for
    statistically independent hashtags.
    """
    return cooccurrence.pair_lifts(read_capture(spark, data_dir, "archive_records"))


HASHTAG_PAIRS_SQL = f"""
    WITH {_COOCCURRENCE_CTES}
    SELECT a AS hashtag_a, b AS hashtag_b, together, together * (FROM tagged) / (size_a * size_b) AS lift
    FROM pairs WHERE a < b"""


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar hashtags for each hashtag.

    `similarity` is the Jaccard index: the fraction of records with either hashtag that contain both.
    """
    return cooccurrence.related(read_capture(spark, data_dir, "archive_records"))


RELATED_HASHTAGS_SQL = f"""
    WITH {_COOCCURRENCE_CTES}
    SELECT a AS hashtag, b AS related, together, together / (size_a + size_b - together) AS similarity,
        row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rank
    FROM pairs QUALIFY rank <= 5"""


def hashtag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with one or two antecedent hashtags and a single consequent.

    An itemset must appear in at least three records and 0.01% of records with hashtags. `confidence` is the
    fraction of records with the antecedent that also contain `hashtag`. Rules with one antecedent hashtag repeat it
    in `given_a` and `given_b`.
    """
    return cooccurrence.rules(read_capture(spark, data_dir, "archive_records"))


HASHTAG_RULES_SQL = f"""
    WITH {_COOCCURRENCE_CTES},
    premises AS (
        SELECT a.record, a.tag AS given_a, b.tag AS given_b, count(*) OVER (PARTITION BY a.tag, b.tag) AS given
        FROM members AS a JOIN members AS b ON a.record = b.record AND a.tag <= b.tag)
    SELECT given_a, given_b, tag AS hashtag, count(*) AS together, together / given AS confidence
    FROM premises JOIN members USING (record) WHERE tag NOT IN (given_a, given_b)
    GROUP BY given_a, given_b, tag, given HAVING together >= 3 AND together * 10000 >= (FROM tagged)"""


def hashtag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the hashtag co-occurrence graph.

    Returns one row per hashtag with its `component`, labeled by its first hashtag, and the component's `size`.
    """
    return network.components(read_capture(spark, data_dir, "archive_records"))


def hashtag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's PageRank centrality in the co-occurrence graph.

    Returns one row per hashtag with at least one edge, with its `strength` (sum of edge weights) and its weighted
    PageRank `score`, accurate to within 1%.
    """
    return network.pagerank(read_capture(spark, data_dir, "archive_records"))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of hashtags that share a subject.

    Returns one row per hashtag with at least one edge, with its `community`, labeled by its first hashtag, and the
    community's `size`. Every community is connected.
    """
    return network.communities(read_capture(spark, data_dir, "archive_records"))
