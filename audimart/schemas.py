"""Schemas of every stored dataset, and the default audience thresholds.

Readers bind data to these schemas so that a file written with a different
layout fails loudly instead of producing silently wrong columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_DATE = T.DateType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _href() -> T.StructType:
    return _struct(("self", _struct(("href", _S))))


PLAY_EVENTS = _struct(
    ("episode_id", _L),
    ("view_date", _DATE),
    ("country", _S),
    ("view_hours", _S),
    ("viewer_id", _L),
    ("dt", _DATE),
    ("hour", _I),
    ("received_ts", _TS),
)

PLAY_STREAM = _struct(
    ("topic", _S),
    ("kpartition", _I),
    ("koffset", _L),
    ("received_ts", _TS),
    ("msg_key", _S),
    ("payload", _S),
)

EMBEDDED_SHOW = _struct(
    ("id", _L),
    ("url", _S),
    ("name", _S),
    ("type", _S),
    ("language", _S),
    ("genres", T.ArrayType(_S)),
    ("status", _S),
    ("runtime", _D),
    ("premiered", _S),
    ("ended", _S),
    ("officialSite", _S),
    ("schedule", _struct(("time", _S), ("days", T.ArrayType(_S)))),
    ("rating", _struct(("average", _D))),
    ("weight", _L),
    (
        "network",
        _struct(
            ("id", _L),
            ("name", _S),
            ("country", _struct(("name", _S), ("code", _S), ("timezone", _S))),
        ),
    ),
    ("summary", _S),
    ("updated", _L),
    ("_links", _href()),
)

SCHEDULE_FEED = _struct(
    ("dt", _DATE),
    ("feed_pos", _I),
    ("id", _L),
    ("url", _S),
    ("name", _S),
    ("season", _L),
    ("number", _L),
    ("type", _S),
    ("airdate", _S),
    ("airtime", _S),
    ("airstamp", _S),
    ("runtime", _D),
    ("rating", _struct(("average", _D))),
    ("image", _struct(("medium", _S), ("original", _S))),
    ("summary", _S),
    ("_links", _href()),
    ("_embedded", _struct(("show", EMBEDDED_SHOW))),
)

# One element of a landed JSON snapshot: the feed row without the snapshot
# date and position, which the reader derives.
SCHEDULE_ELEMENT = T.StructType([f for f in SCHEDULE_FEED.fields if f.name not in ("dt", "feed_pos")])

DIM_SHOW = _struct(
    ("id", _L),
    ("name", _S),
    ("show_type", _L),
    ("language", _S),
    ("runtime", T.DecimalType(5, 1)),
    ("premiered", _DATE),
    ("ended", _DATE),
    ("genres", _S),
    ("src_url", _S),
)

DIM_SHOW_TYPE = _struct(("id", _L), ("code", _S))

DIM_EPISODE = _struct(
    ("id", _L),
    ("airdate", _DATE),
    ("airstamp", _TS),
    ("airtime", _S),
    ("name", _S),
    ("ep_num", T.DecimalType(6, 1)),
    ("runtime", T.DecimalType(5, 1)),
    ("season", _I),
    ("ep_type", _S),
    ("show_id", _L),
    ("src_url", _S),
)

# Daily snapshot files written by the dimension jobs (``dt`` is the partition).
SHOW_LOOKUP = _struct(("id", _L), ("show", _L), ("lang", _S), ("dt", _DATE))

SHOW_SNAPSHOT = _struct(
    ("id", _L),
    ("name", _S),
    ("type", _S),
    ("language", _S),
    ("runtime", T.DecimalType(5, 1)),
    ("premiered", _DATE),
    ("ended", _DATE),
    ("genres", _S),
    ("src_url", _S),
    ("dt", _DATE),
)

EPISODE_SNAPSHOT = _struct(
    ("id", _L),
    ("airdate", _DATE),
    ("airstamp", _TS),
    ("airtime", _S),
    ("name", _S),
    ("ep_num", T.DecimalType(6, 1)),
    ("runtime", T.DecimalType(5, 1)),
    ("season", _I),
    ("ep_type", _S),
    ("show_id", _L),
    ("src_url", _S),
    ("dt", _DATE),
)

TABLE_SCHEMAS = {
    "play_events": PLAY_EVENTS,
    "play_stream": PLAY_STREAM,
    "schedule_feed": SCHEDULE_FEED,
    "dim_show": DIM_SHOW,
    "dim_show_type": DIM_SHOW_TYPE,
    "dim_episode": DIM_EPISODE,
}

# Hours are stored with two decimals; sums of them use this wider type.
HOURS = T.DecimalType(8, 2)
HOURS_SUM = T.DecimalType(18, 2)

# Weekly audience thresholds: "heavy" viewers watched at least HEAVY_HOURS of a
# show, "light" ones under LIGHT_HOURS, and "multi-show" viewers watched at
# least MIN_OTHER_SHOWS other shows in the same week.
HEAVY_HOURS = 5
LIGHT_HOURS = 1
MIN_OTHER_SHOWS = 3

# Dimension column limits of the mart (characters).
NAME_MAX = 128
URL_MAX = 255
LANGUAGE_MAX = 32
GENRES_MAX = 128
EP_TYPE_MAX = 32
SEASON_MAX = 65535
