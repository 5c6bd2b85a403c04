"""Serialize and deserialize topic payloads, which are JSON arrays of positional fields."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylink.functions.formats import format_message_time, parse_message_time
from storylink.functions.json_values import (
    json_array,
    number_of,
    string_of,
    strings_of,
    with_json_array,
)


@dataclass(frozen=True)
class FieldCodec:
    """Functions that decode a JSON value into a column and encode a column for writing."""

    read: Callable[[Column], Column]
    write: Callable[[Column], Column] = lambda value: value


TIME_CODEC = FieldCodec(
    lambda value: parse_message_time(string_of(value)), format_message_time
)
LINKS_CODEC = FieldCodec(strings_of)
TEXT_CODEC = FieldCodec(string_of)
NUMBER_CODEC = FieldCodec(number_of)


@dataclass(frozen=True)
class MessageLayout:
    """The ordered fields of a message type and their codecs."""

    slots: Mapping[str, FieldCodec]

    def payload(self) -> Column:
        """Serialize the columns named by this layout as a JSON array."""
        return json_array(
            *(codec.write(F.col(name)) for name, codec in self.slots.items())
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        """Parse ``msg_value``, adding an ``is_readable`` flag and one column per field.

        A message is readable if it is a single JSON array of the expected length; otherwise all
        its fields are null. A field of the wrong type or format is also null. Supports streaming.
        """
        parsed = with_json_array(messages, "_slots", "msg_value", len(self.slots))
        is_readable = F.col("_slots").isNotNull().alias("is_readable")
        field_columns = [
            codec.read(F.get("_slots", index)).alias(name)
            for index, (name, codec) in enumerate(self.slots.items())
        ]
        return parsed.select(*messages.columns, is_readable, *field_columns)

    def readable(self, messages: DataFrame) -> DataFrame:
        """Decode messages and drop the malformed ones."""
        return self.decode(messages).filter("is_readable").drop("is_readable")


POST_LAYOUT = MessageLayout(
    {"post_ts": TIME_CODEC, "urls": LINKS_CODEC, "text": TEXT_CODEC}
)

# The post fields, followed by the serving table columns of the linked event.
ENRICHED_LAYOUT = MessageLayout(
    {
        **POST_LAYOUT.slots,
        "event_id": NUMBER_CODEC,
        "day": NUMBER_CODEC,
        "keywords": TEXT_CODEC,
        "n_mentions": NUMBER_CODEC,
        "n_articles": NUMBER_CODEC,
        "url": TEXT_CODEC,
        "n_reports": NUMBER_CODEC,
        "coverage_minutes": NUMBER_CODEC,
        "source_names": TEXT_CODEC,
        "mention_urls": TEXT_CODEC,
    }
)

SUMMARY_LAYOUT = MessageLayout(
    {
        "post_ts": TIME_CODEC,
        "first_link": TEXT_CODEC,
        "text": TEXT_CODEC,
        "keywords": TEXT_CODEC,
        "event_id": NUMBER_CODEC,
    }
)
