"""Schemas of the sources and stored tables. Ids are strings because some overflow a bigint."""

USERS = "uid string, last_active_ms bigint, user_level int, flag int"
FOLLOWS = "src string, dst string"
EDGE_STATES = "src string, dst string, is_following boolean, seq bigint, partition int, arrived_at timestamp"
OVERLAPS = "uid string, rec_uid string, overlap bigint"

MESSAGES = "seq bigint, msg_key string, arrived_at timestamp, payload string"
DAILY_LINES = "log_day date, raw_line string"
SHARD_LINES = "shard int, raw_line string"
LIST_LINES = "line_no bigint, week_start date, shard int, raw_line string"

SERVED_LISTS = "cache_key string, rec_uids array<string>, expires_at timestamp"
REJECTS = "source string, run string, raw_text string, reason string"
