"""Small hand-made inputs for edge-case tests (all values invented for the tests)."""
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS

EVENT_DEFAULTS = dict(artist=None, auth="Logged In", firstName="Ann", gender="F", itemInSession=0,
                      lastName="Lee", length=200.0, level="free", location="City, ST", method="PUT",
                      page="NextSong", registration="1700000000000.0", sessionId=1, song=None,
                      status=200, ts=0, userAgent='"Agent"', userId="1")
SONG_DEFAULTS = dict(num_songs=1, artist_id="AR1", artist_latitude=None, artist_longitude=None,
                     artist_location="", artist_name="A", song_id="SO1", title="T", duration=200.0,
                     year=0)


def events(spark, rows):
    full = [tuple({**EVENT_DEFAULTS, **r}[c] for c in STAGING_EVENTS.columns) for r in rows]
    return spark.createDataFrame(full, STAGING_EVENTS.schema)


def songs(spark, rows):
    full = [tuple({**SONG_DEFAULTS, **r}[c] for c in STAGING_SONGS.columns) for r in rows]
    return spark.createDataFrame(full, STAGING_SONGS.schema)


def ms(text):
    """Epoch milliseconds of a UTC 'YYYY-MM-DD HH:MM:SS' time."""
    import datetime as dt
    t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)
