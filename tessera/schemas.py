"""Declared schemas. Nothing is inferred from data."""

from __future__ import annotations

# One <page> element of a wiki XML dump, as read by the XML parser: attributes carry a leading
# underscore and an element's own text is ``_VALUE``.
DUMP_PAGE_DDL = (
    "title STRING, ns INT, id BIGINT, redirect STRUCT<_title: STRING>, "
    "revision ARRAY<STRUCT<id: BIGINT, timestamp: STRING, "
    "contributor: STRUCT<id: BIGINT, username: STRING, ip: STRING>, "
    "comment: STRING, text: STRUCT<_VALUE: STRING, _bytes: BIGINT>>>"
)

ARTICLE_COLUMNS = [
    "page_id", "title", "revision_id", "timestamp", "contributor_id",
    "contributor_name", "text", "text_length", "comment",
]
ARTICLE_DDL = (
    "page_id BIGINT, title STRING, revision_id BIGINT, timestamp STRING, contributor_id BIGINT, "
    "contributor_name STRING, text STRING, text_length INT, comment STRING"
)

CHANGE_META_COLUMNS = ["_change_type", "_commit_version", "_commit_timestamp"]
CHANGE_COLUMNS = ARTICLE_COLUMNS + CHANGE_META_COLUMNS
CHANGE_DDL = ARTICLE_DDL + ", _change_type STRING, _commit_version BIGINT, _commit_timestamp TIMESTAMP"

CLEANED_COLUMNS = [
    "page_id", "title", "revision_id", "timestamp", "contributor_id", "contributor_name",
    "text_cleaned", "text_length_original", "text_length_cleaned", "comment",
]
CLEANED_DDL = (
    "page_id BIGINT, title STRING, revision_id BIGINT, timestamp STRING, contributor_id BIGINT, "
    "contributor_name STRING, text_cleaned STRING, text_length_original INT, "
    "text_length_cleaned INT, comment STRING"
)

CHUNK_COLUMNS = [
    "parent_id", "title", "chunk_text", "chunk_index", "metadata", "revision_id", "timestamp",
    "chunk_id",
]
CHUNK_DDL = (
    "parent_id BIGINT, title STRING, chunk_text STRING, chunk_index STRING, metadata STRING, "
    "revision_id BIGINT, timestamp STRING, chunk_id STRING"
)
INDEX_DDL = CHUNK_DDL + ", embedding ARRAY<FLOAT>"
INDEX_COLUMNS = ["chunk_id", "parent_id", "title", "chunk_text", "chunk_index", "metadata",
                 "revision_id", "timestamp", "embedding"]

TICK_DDL = (
    "tick_id BIGINT, symbol STRING, ts TIMESTAMP, price DOUBLE, volume BIGINT, "
    "received_at TIMESTAMP"
)
