"""Extract the timestamp, links and text of raw posts from nested JSON Lines files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylink.functions.formats import parse_feed_time
from storylink.functions.json_values import (
    get_json_elements,
    get_json_field,
    string_of,
    with_json_object,
)

RAW_POST_FIELDS = ("created_at", "full_text", "entities")


def extract_posts(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``raw_line`` into ``post_ts``, ``urls`` and ``text``.

    Missing, malformed or wrongly typed values become null. All three are null if the line is not
    a single JSON object. Nested quoted posts are ignored. Supports streaming.
    """
    non_blank_lines = lines.filter(F.col("raw_line").rlike(r"[^ \t]"))
    parsed = with_json_object(non_blank_lines, "post", "raw_line", RAW_POST_FIELDS)
    link_entities = get_json_elements(get_json_field(F.col("post.entities"), "urls"))
    urls = F.transform(
        link_entities, lambda entity: string_of(get_json_field(entity, "expanded_url"))
    )
    return parsed.select(
        *(name for name in lines.columns if name != "raw_line"),
        parse_feed_time(string_of(F.col("post.created_at"))).alias("post_ts"),
        urls.alias("urls"),
        string_of(F.col("post.full_text")).alias("text"),
    )
