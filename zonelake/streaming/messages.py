"""Serialise posts to JSON topic messages and deserialise them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions.binding import expand_struct, let
from zonelake.functions.json_text import json_number, json_string, parse_object
from zonelake.functions.text import try_decode_utf8

# Placeholder author for posts from deleted accounts.
DELETED_AUTHOR = "None"

# `id` and `created_utc` are parsed as variants so their JSON types can be validated.
_MESSAGE_FIELDS = {
    "id": "variant",
    "title": "string",
    "selftext": "string",
    "created_utc": "variant",
    "author": "string",
    "url": "string",
}


def encode(posts_df: DataFrame) -> DataFrame:
    """Serialise each post to a UTF-8 JSON `payload`, including null fields."""
    message = F.struct(
        F.col("post_id").alias("id"),
        "title",
        "selftext",
        "created_utc",
        F.coalesce("author", F.lit(DELETED_AUTHOR)).alias("author"),
        "url",
    )
    json_text = F.to_json(message, {"ignoreNullFields": "false"})
    return posts_df.select(json_text.cast("binary").alias("payload"))


def decode(messages_df: DataFrame) -> DataFrame:
    """Parse each payload and add the post columns, which are all null for invalid messages.

    A message is a valid post if its payload is a UTF-8 JSON object with a string `id`.
    """

    def build_post_struct(message: Column) -> Column:
        post = F.struct(
            message["id"].cast("string").alias("post_id"),
            message["title"].alias("title"),
            message["selftext"].alias("selftext"),
            json_number(message["created_utc"]).alias("created_utc"),
            message["author"].alias("author"),
            message["url"].alias("url"),
        )
        return F.when(F.isnotnull(json_string(message["id"])), post)

    parsed = let(
        try_decode_utf8("payload"), lambda text: parse_object(text, _MESSAGE_FIELDS)
    )
    return messages_df.select("*", expand_struct(let(parsed, build_post_struct)))


def filter_valid_posts(messages_df: DataFrame) -> DataFrame:
    """Decode the messages and return only valid posts."""
    return decode(messages_df).filter("post_id IS NOT NULL")
