"""Table specifications for the listening warehouse.

Each spec carries the Spark schema, the columns a stored row must fill,
byte-width limits on string columns, and the declared primary and foreign
keys.  Writers use the specs to validate rows; reports use them to check
keys after the fact.
"""
from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    max_bytes: dict[str, int] = field(default_factory=dict)
    primary_key: str | None = None
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()

STAGING_EVENTS = TableSpec(
    "staging_events",
    _struct(
        ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
        ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
        ("page", S), ("registration", S), ("sessionId", I), ("song", S), ("status", I),
        ("ts", L), ("userAgent", S), ("userId", S),
    ),
    max_bytes={"gender": 1},
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    _struct(
        ("num_songs", I), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
        ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
        ("duration", D), ("year", I),
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    _struct(
        ("songplay_id", L), ("start_time", TS), ("user_id", S), ("level", S), ("song_id", S),
        ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
    ),
    required=("start_time", "user_id", "level", "song_id", "artist_id", "session_id",
              "location", "user_agent"),
    primary_key="songplay_id",
    foreign_keys=(("start_time", "time", "start_time"), ("user_id", "users", "user_id"),
                  ("song_id", "songs", "song_id"), ("artist_id", "artists", "artist_id")),
)

USERS = TableSpec(
    "users",
    _struct(("user_id", S), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    required=("user_id", "first_name", "last_name", "gender", "level"),
    max_bytes={"gender": 1},
    primary_key="user_id",
)

SONGS = TableSpec(
    "songs",
    _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D)),
    required=("song_id", "title", "artist_id", "year", "duration"),
    primary_key="song_id",
    foreign_keys=(("artist_id", "artists", "artist_id"),),
)

ARTISTS = TableSpec(
    "artists",
    _struct(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)),
    required=("artist_id", "name", "location"),
    primary_key="artist_id",
)

TIME = TableSpec(
    "time",
    _struct(("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I),
            ("year", I), ("weekday", B)),
    required=("start_time",),
    primary_key="start_time",
)

STAR_TABLES: tuple[TableSpec, ...] = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
STAGING_TABLES: tuple[TableSpec, ...] = (STAGING_EVENTS, STAGING_SONGS)
# Creation order puts referenced tables before the tables that point at them.
CREATE_ORDER: tuple[TableSpec, ...] = (STAGING_EVENTS, STAGING_SONGS, USERS, ARTISTS, TIME,
                                       SONGS, SONGPLAYS)
# Star tables are appended in this order by the batch job.
APPEND_ORDER: tuple[str, ...] = ("users", "artists", "time", "songs", "songplays")
SPECS: dict[str, TableSpec] = {s.name: s for s in CREATE_ORDER}

PLAY_PAGE = "NextSong"
