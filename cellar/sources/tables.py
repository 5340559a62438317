"""Readers for the landed tables, each with its fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CELL_SCHEMA = ("namespace string, table_name string, row binary, family string, qualifier binary, ts bigint, "
               "type string, value binary, seq bigint, pos int")

SCHEMAS = {
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "log_entries": ("batch_id bigint, entry_no int, table_name string, region string, seq bigint, "
                    "write_time bigint, cluster_ids array<string>, replay boolean, cell_count int"),
    "log_cells": ("batch_id bigint, cell_no int, row binary, family string, qualifier binary, ts bigint, "
                  "type string, value binary"),
    "table_cells": CELL_SCHEMA,
    "peer_cells": CELL_SCHEMA,
    "family_specs": ("namespace string, table_name string, family string, versions int, min_versions int, "
                     "ttl_s int, scope int"),
    "topic_records": ("topic string, partition int, offset bigint, key binary, value binary, "
                      "timestamp timestamp"),
    "topic_commits": "group_id string, topic string, partition int, committed_offset bigint",
    "feed_fields": ("queue string, context string, source_name string, field_no int, field_name string, "
                    "type string, width int, length int, decimals int, is_key boolean"),
    "feed_fragments": "queue string, pointer string, package string, frag_no bigint, data binary",
    "text_lines": "path string, line_no bigint, value string",
    "products": "id bigint, name string, price double",
    "product_changes": ("schema_name string, table_name string, action string, seq bigint, "
                        "key_names array<string>, before struct<id:bigint,name:string,price:double>, "
                        "after struct<id:bigint,name:string,price:double>"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
