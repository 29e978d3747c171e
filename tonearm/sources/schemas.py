"""Explicit schemas for the input tables.

A recording is a track, a release is one edition of an album, and a release group is the album itself. An MBID is a
catalog UUID; an MSID is the UUID of one submitted spelling of a track.
"""

CREDITS = "array<struct<artist_mbid:string,credited_name:string,join_phrase:string>>"
_CREDIT_COLUMNS = (
    f"artist_credit_id bigint, artist_credit_name string, credits {CREDITS}"
)
_TAGS = "array<struct<tag:string,votes:int,is_genre:boolean>>"

LISTENS = """
    user_id bigint, listened_at timestamp, created timestamp, recording_msid string, artist_name string,
    artist_credit_id bigint, release_name string, release_mbid string, recording_name string,
    recording_mbid string, artist_credit_mbids array<string>"""

# Deduplication key: rows that match on these columns are deliveries of the same listen.
LISTEN_KEY = ["user_id", "listened_at", "recording_msid"]

HISTORY_LINES = "file_name string, line string"

PAYLOADS = "payload_id bigint, protocol string, user_id bigint, received_at timestamp, body string"

TRACK_TEXTS = """
    recording_msid string, track_name string, artist_name string, release_name string, track_number string,
    duration_ms int, submitted timestamp, recording_mbid string, match_type string, last_updated timestamp,
    check_again timestamp"""

ACCOUNTS = "user_id bigint, user_name string, created timestamp, timezone_name string, email string"

USER_ACTIONS = """
    action_id bigint, user_id bigint, created timestamp, kind string, recording_msid string, mbid string,
    other_user_id bigint, playlist_id bigint, ref_action_id bigint, at_time timestamp, until_time timestamp,
    score int, label string, body string, entries array<string>, item_offset int, item_count int, item_target int,
    band_low double, band_high double,
    payment struct<amount_cents:bigint,fee_cents:bigint,currency:string,anonymous:boolean>"""

PLAYLISTS = """
    playlist_id bigint, playlist_mbid string, creator_id bigint, name string, description string,
    is_public boolean, created timestamp, copied_from_id bigint, created_for_id bigint, mix_type string,
    collaborators array<string>, recording_mbids array<string>"""

ARTISTS = f"""
    artist_mbid string, name string, artist_type string, area_id bigint, begin_year int, end_year int,
    is_placeholder boolean, damping double, links array<struct<link_type:string,url:string,ended:boolean>>,
    tags {_TAGS}, old_mbids array<string>, last_updated timestamp"""

RECORDINGS = f"""
    recording_mbid string, name string, length_ms int, {_CREDIT_COLUMNS},
    performers array<struct<artist_mbid:string,instrument:string>>,
    tags {_TAGS}, old_mbids array<string>, last_updated timestamp"""

RELEASES = f"""
    release_mbid string, release_id bigint, release_group_mbid string, name string, {_CREDIT_COLUMNS},
    issues array<struct<country:string,date_year:int,date_month:int,date_day:int>>,
    media array<struct<medium_format:string,tracks:array<struct<track_mbid:string,recording_mbid:string>>>>,
    covers array<struct<
        caa_id:bigint,ordering:int,is_front:boolean,mime_type:string,uploaded:timestamp,channels:int,
        pixels:array<int>>>,
    tags {_TAGS}, old_mbids array<string>, last_updated timestamp"""

RELEASE_GROUPS = f"""
    release_group_mbid string, name string, {_CREDIT_COLUMNS}, primary_type string, secondary_types array<string>,
    first_year int, first_month int, first_day int, cover_release_mbid string, tags {_TAGS},
    last_updated timestamp"""

AREAS = "area_id bigint, name string, parent_id bigint, alpha2 string, alpha3 string"
