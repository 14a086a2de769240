"""Explicit schemas for all inputs. The library never uses schema inference."""

POST_JSON_SCALARS = "id:bigint, text:string, lang:string, timestamp_ms:string"
POST_JSON_KEYS = ("id", "text", "lang", "timestamp_ms", "entities", "delete")
MESSAGE_JSON_SCHEMA = "timestamp string, hashtags array<string>"

# A record holds the post fields that are published to the topic: event time and hashtags.
RECORD = "timestamp_ms bigint, hashtags array<string>"

FEED_LINES = "line_id bigint, received_at timestamp_ntz, raw_line string"
POSTS = (
    "post_id bigint, author_id bigint, lang string, timestamp_ms string, post_text string,"
    " entities struct<hashtags:array<struct<text:string, indices:array<int>>>>,"
    " repost_of bigint, reply_to bigint"
)
DELETE_NOTICES = "post_id bigint, author_id bigint, timestamp_ms string"
TOPIC_MESSAGES = "msg_partition bigint, msg_offset bigint, sent_at timestamp_ntz, msg_value binary, topic string"
DELIVERY_REPORTS = (
    "logged_at timestamp_ntz, outcome string, topic string, msg_partition bigint, msg_offset bigint,"
    " error_text string"
)
ARCHIVE_RECORDS = f"written_at timestamp_ntz, {RECORD}"
STORE_DOCUMENTS = f"doc_id string, {RECORD}"
AVRO_RECORDS = "record_id bigint, timestamp_avro binary, hashtags_avro binary"

CAPTURES = {
    "feed_lines": FEED_LINES,
    "posts": POSTS,
    "delete_notices": DELETE_NOTICES,
    "topic_messages": TOPIC_MESSAGES,
    "delivery_reports": DELIVERY_REPORTS,
    "archive_records": ARCHIVE_RECORDS,
    "store_documents": STORE_DOCUMENTS,
    "avro_records": AVRO_RECORDS,
}
