"""Shared DuckDB CTEs and expressions used to build each query's reference SQL."""


def _parse_integer_sql(expr: str, max_digits: int = 18) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,{max_digits}}}') THEN TRY_CAST({expr} AS BIGINT) END"


def _json_field_sql(name: str) -> str:
    return f"json_extract_string(doc, '$.{name}')"


def _json_integer_sql(name: str) -> str:
    return _parse_integer_sql(_json_field_sql(name))


def _json_documents_sql(table: str, json_col: str) -> str:
    is_object = (
        f"CASE WHEN json_valid({json_col}) THEN json_type({json_col}) = 'OBJECT' END"
    )
    return f"(SELECT *, CASE WHEN {is_object} THEN {json_col} END AS doc FROM {table})"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing spaces and control characters."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def epoch_ms_sql(expr: str) -> str:
    """Return SQL that parses a string's leading UTC timestamp into epoch milliseconds."""
    timestamp_prefix = f"regexp_extract({expr}, '^[0-9]{{4}}(-[0-9]{{1,2}}){{2}} [0-9]{{1,2}}(:[0-9]{{1,2}}){{2}}')"
    return f"epoch_ms(try_strptime({timestamp_prefix}, '%Y-%m-%d %H:%M:%S'))"


def utc_date_sql(epoch_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date, or NULL outside years 1 to 9999."""
    in_range = f"{epoch_ms} BETWEEN -62135596800000 AND 253402300799999"
    return f"CASE WHEN {in_range} THEN epoch_ms(({epoch_ms})::BIGINT)::DATE END"


KEY_PREFIX = "'cache:guide:recommend:friends:'"
RUN_START = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
LAST_30_DAYS_FILTER = "log_day BETWEEN DATE '2024-01-01' AND DATE '2024-01-30'"
YESTERDAY_FILTER = "log_day = DATE '2024-01-30'"
METRIC_COLUMNS = "gold, watchnumpv, watchnumuv, hosts, nofollower, looktime, smlook, follower, gifter, length, exp"

EVENTS_CTES = f"""
messages AS (
    SELECT seq, arrived_at, payload, doc, {_json_field_sql("followeruid")} AS src, {_json_field_sql("followuid")} AS dst,
           CASE {_json_field_sql("type")} WHEN 'user_relation_follow' THEN true WHEN 'user_relation_unfollow' THEN false END
               AS is_follow,
           {_json_integer_sql("timestamp")} AS event_s
    FROM {_json_documents_sql("follow_messages", "payload")}),
follow_events AS (SELECT * FROM messages WHERE is_follow IS NOT NULL AND src <> '' AND dst <> ''),
timed_events AS (SELECT * FROM follow_events WHERE event_s IS NOT NULL),
first_follows AS (SELECT src, dst, min(event_s) AS followed_s FROM timed_events WHERE is_follow GROUP BY ALL),
follow_ends AS (SELECT DISTINCT unnest([src, dst]) AS uid FROM follow_events WHERE is_follow),
final_edges AS (
    SELECT src, dst FROM follow_events GROUP BY ALL HAVING arg_max(is_follow, seq)
    UNION ALL
    SELECT src, dst FROM graph_follows ANTI JOIN follow_events USING (src, dst))"""

ACTIVITY_CTES = f"""
activity_fields AS (
    SELECT log_day, raw_line, doc, {_json_field_sql("uid")} AS uid, {_json_field_sql("UnixtimeStamp")} AS raw_time,
           {_json_integer_sql("UnixtimeStamp")} AS active_ms, {_json_field_sql("mcc")} AS mcc, {_json_field_sql("countryCode")} AS country_code,
           {_json_field_sql("ver")} AS app_version, {_json_field_sql("ip")} AS ip
    FROM {_json_documents_sql("activity_lines", "raw_line")}),
activity AS (
    SELECT *, active_ms * IF(length(raw_time) > 11, 1, 1000) AS time_ms, {utc_date_sql("time_ms")} AS active_day,
           coalesce(nullif(upper(country_code), ''), 'unknown') AS country
    FROM activity_fields WHERE uid <> '' AND active_ms IS NOT NULL),
countries AS (
    SELECT uid, first(country ORDER BY active_ms DESC, country) AS country
    FROM activity WHERE country_code <> '' GROUP BY uid)"""

RATINGS_CTES = f"""
rating_fields AS (
    SELECT log_day, raw_line, doc, {_json_field_sql("id")} AS video_id, {_json_field_sql("uid")} AS uid,
           {_json_field_sql("nickname")} AS nickname, {_json_field_sql("area")} AS area, {_json_field_sql("rating")} AS rating,
           {_json_integer_sql("timestamp")} AS rated_s, {", ".join(f"{_json_integer_sql(name)} AS {name}" for name in METRIC_COLUMNS.split(", "))}
    FROM {_json_documents_sql("rating_lines", "raw_line")}),
rating_copies AS (SELECT * FROM rating_fields WHERE uid <> '' AND rated_s IS NOT NULL AND rating IS DISTINCT FROM '0'),
ratings AS (SELECT DISTINCT * EXCLUDE (log_day) FROM rating_copies),
recent_ratings AS (SELECT DISTINCT * EXCLUDE (log_day) FROM rating_copies WHERE {LAST_30_DAYS_FILTER})"""

LEVELS_CTES = f"""
level_fields AS (
    SELECT log_day, raw_line, len(cells) AS n_cells, {trim_sql("cells[2]")} AS uid,
           ({_parse_integer_sql(trim_sql("cells[4]"), 9)})::INT AS user_level,
           {epoch_ms_sql("cells[5]")} AS created_ms, {epoch_ms_sql("cells[6]")} AS updated_ms
    FROM (SELECT *, string_split(rtrim(raw_line, chr(9)), chr(9)) AS cells FROM level_lines)),
levels AS (
    SELECT log_day, uid, user_level, created_ms, updated_ms, updated_ms >= epoch_ms(log_day::TIMESTAMP) AS changed
    FROM level_fields WHERE n_cells = 8 AND uid <> '' AND user_level IS NOT NULL AND updated_ms IS NOT NULL),
daily_levels AS (
    SELECT * FROM levels
    QUALIFY row_number() OVER (PARTITION BY uid, log_day ORDER BY updated_ms DESC, user_level DESC) = 1)"""

LIST_FILES_CTES = """
file_lists AS (
    SELECT line_no, week_start, shard, cells[1] AS uid, string_split(cells[2], ',') AS rec_uids
    FROM (SELECT *, string_split(raw_line, chr(9)) AS cells FROM list_lines) WHERE len(cells) = 2),
usable_lists AS (
    SELECT week_start, uid, arg_max(rec_uids, line_no) AS rec_uids
    FROM file_lists WHERE len(rec_uids) >= 2 GROUP BY ALL)"""

SERVED_LISTS_CTES = f"""
owned_lists AS (
    SELECT *, substr(cache_key, length({KEY_PREFIX}) + 1) AS owner
    FROM served_lists WHERE starts_with(cache_key, {KEY_PREFIX})),
served_items AS (
    SELECT owner, expires_at, rec_uid, min(place)::INT AS list_position
    FROM (SELECT *, unnest(rec_uids) AS rec_uid, generate_subscripts(rec_uids, 1) AS place FROM owned_lists)
    GROUP BY ALL)"""


def build_ranking_ctes(
    users: str = "graph_users", follows: str = "graph_follows", seeds: str = "seeds"
) -> str:
    """Build the weekly job's CTEs for a graph, from ``active`` users through ``pairs`` to ``ranked`` and ``lists``."""
    return f"""
active AS (SELECT * FROM {users} WHERE last_active_ms >= 1705881600000),
seeds AS (SELECT * FROM active WHERE user_level >= 4),
candidates AS (SELECT * FROM seeds WHERE flag = 1),
fan_edges AS (SELECT src, dst FROM {follows} WHERE src IN (SELECT uid FROM active)),
audiences AS (SELECT dst AS uid, count(*) AS n_fans FROM fan_edges GROUP BY dst),
to_seeds AS MATERIALIZED (SELECT src, dst AS uid FROM fan_edges WHERE dst IN (SELECT uid FROM {seeds})),
to_candidates AS MATERIALIZED (SELECT src, dst AS rec_uid FROM fan_edges WHERE dst IN (SELECT uid FROM candidates)),
paths AS (SELECT uid, src AS fan, rec_uid FROM to_seeds JOIN to_candidates USING (src) WHERE uid <> rec_uid),
pairs AS (SELECT uid, rec_uid, count(*) AS overlap FROM paths GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY overlap DESC, rec_uid) AS rank
    FROM pairs WHERE overlap > 2 QUALIFY rank <= 30),
lists AS (SELECT uid, list(rec_uid ORDER BY rank) AS rec_uids FROM ranked GROUP BY uid)"""


RANKING_CTES = build_ranking_ctes()

VIEWER_LISTS_CTES = f"""{RANKING_CTES},
offered AS (
    SELECT e.src AS uid, rec_uid, sum(overlap)::BIGINT AS score, count(*) AS n_sources
    FROM fan_edges e JOIN ranked r ON r.uid = e.dst
    WHERE e.src <> rec_uid AND NOT EXISTS (FROM graph_follows f WHERE f.src = e.src AND f.dst = rec_uid)
    GROUP BY e.src, rec_uid),
viewer_lists AS (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, rec_uid) AS rank
    FROM offered QUALIFY rank <= 30)"""


def build_rating_rule_ctes(ratings: str = "recent_ratings", keys: str = "uid") -> str:
    """Build the ``newest`` (latest three ratings per key) and ``verdicts`` (rating rule results) CTEs."""
    return f"""
newest AS (
    SELECT *, row_number() OVER (
        PARTITION BY {keys} ORDER BY rated_s DESC, video_id DESC NULLS LAST, rating DESC NULLS LAST) AS rn
    FROM {ratings} QUALIFY rn <= 3),
verdicts AS (
    SELECT *,
           len(latest) = 3 AND NOT regexp_matches(array_to_string(latest, ''), '[CD]') AS three_b,
           len(latest) = 3 AND NOT regexp_matches(latest[1] || latest[2], '[BCD]') AS two_a,
           CASE WHEN two_a THEN 4 WHEN three_b THEN 15 END AS min_level
    FROM (SELECT {keys}, list(coalesce(rating, '') ORDER BY rn) AS latest, max(rated_s) AS latest_s
          FROM newest GROUP BY {keys}))"""


def build_catch_up_ctes(users: str) -> str:
    """Build the ``caught_up`` CTE, which applies the daily upserts for 28 to 30 January to ``users``."""
    return f"""
caught_up AS (
    SELECT uid, coalesce(new_ms, last_active_ms) AS last_active_ms, coalesce(new_level, user_level) AS user_level, flag
    FROM {users}
    FULL JOIN (SELECT uid, first(active_ms ORDER BY log_day DESC, active_ms DESC) AS new_ms FROM activity
               WHERE log_day BETWEEN DATE '2024-01-28' AND DATE '2024-01-30' GROUP BY uid) USING (uid)
    FULL JOIN (SELECT uid, arg_max(user_level, log_day) AS new_level FROM daily_levels
               WHERE changed AND log_day BETWEEN DATE '2024-01-28' AND DATE '2024-01-30' GROUP BY uid) USING (uid))"""


def build_flag_refresh_ctes(users: str) -> str:
    """Build the ``reflagged`` CTE, which sets or clears each user's eligibility flag based on ``verdicts``."""
    return f"""
reflagged AS (
    SELECT uid, last_active_ms, user_level,
           CASE WHEN user_level >= min_level THEN 1 WHEN flag = 1 THEN 0 ELSE flag END AS flag
    FROM {users} LEFT JOIN verdicts USING (uid))"""


def build_publish_ctes(lists: str) -> str:
    """Build the CTEs for ``store``, the serving store after publishing ``lists`` at the start of the run date."""
    return f"""
published AS (
    SELECT {KEY_PREFIX} || uid AS cache_key, rec_uids, {RUN_START} + INTERVAL 2592000 SECOND AS expires_at
    FROM {lists} WHERE len(rec_uids) >= 2),
store AS (
    SELECT * FROM published
    UNION ALL
    SELECT cache_key, rec_uids, expires_at FROM served_lists ANTI JOIN published USING (cache_key)
    WHERE expires_at IS NULL OR expires_at > {RUN_START})"""
