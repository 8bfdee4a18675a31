"""Parse and deduplicate the gateway feed: full transaction records with string timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import TIME
from tillwatch.functions import parsing
from tillwatch.operators.reshape import get_latest_per_key

# Sort key for deduplication: the message that sorts last is kept for each transaction.
MESSAGE_ORDER = ("received_at", "msg_id")

_PARSERS = {TIME: parsing.parse_time, "dob": parsing.parse_date}


def with_parsed_times(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse timestamp and birth date in place. Malformed values become null, or raise if strict."""
    parsed = {name: parse(F.col(name)) for name, parse in _PARSERS.items()}
    if strict:
        parsed = {
            name: parsing.raise_if_malformed(F.col(name), value, name)
            for name, value in parsed.items()
        }
    return messages.withColumns(parsed)


def with_parse_status(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Apply ``with_parsed_times``, adding raw ``time_text``, ``dob_text`` and parse statuses."""
    raw_df = messages.withColumns({"time_text": F.col(TIME), "dob_text": F.col("dob")})
    return with_parsed_times(raw_df, strict).withColumns(
        {
            "time_status": parsing.parse_status(F.col("time_text"), F.col(TIME)),
            "dob_status": parsing.parse_status(F.col("dob_text"), F.col("dob")),
        }
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each transaction, with its timestamp and birth date parsed."""
    return with_parsed_times(get_latest_per_key(messages, ["txn_id"], MESSAGE_ORDER))
