"""Reference SQL (DuckDB dialect, over views named after the tables) for the jobs whose result it
can state. Each statement lives beside its job; this maps job names to them."""

from keystream.plans import (counters, database, episodes, erasure, files, journal, longs, person_versions, persons, rejects,
                             requests, topics)

ORACLE_SQL: dict[str, str] = {
    "deleted_person_erasure": erasure.PERSON_ERASURE_SQL,
    "limit_breach_episodes": episodes.BREACH_EPISODES_SQL,
    "person_history_table": person_versions.HISTORY_TABLE_SQL,
    "adult_person_changelog": person_versions.ADULT_CHANGELOG_SQL,
    "rejected_input_table": rejects.REJECTED_INPUTS_SQL,
    "long_window_averages": longs.WINDOW_AVERAGES_10S_SQL,
    "long_window_averages_1s": longs.WINDOW_AVERAGES_1S_SQL,
    "late_window_revisions": longs.WINDOW_REVISIONS_SQL,
    "long_value_codec": longs.VALUE_CODEC_SQL,
    "long_range_filter": longs.RANGE_FILTER_SQL,
    "long_range_filter_not": longs.RANGE_FILTER_NOT_SQL,
    "topic_head": longs.TOPIC_HEAD_SQL,
    "long_key_stats": longs.KEY_STATS_SQL,
    "limit_table_join_inner": longs.TABLE_JOIN_INNER_SQL,
    "limit_table_join_left": longs.TABLE_JOIN_LEFT_SQL,
    "limit_table_join_outer": longs.TABLE_JOIN_OUTER_SQL,
    "limit_stream_join_inner": longs.STREAM_JOIN_INNER_SQL,
    "limit_stream_join_left": longs.STREAM_JOIN_LEFT_SQL,
    "limit_stream_join_outer": longs.STREAM_JOIN_OUTER_SQL,
    "reading_limit_lookup": longs.READING_LIMIT_LOOKUP_SQL,
    "limit_breach_counts": longs.LIMIT_BREACH_COUNTS_SQL,
    "limit_topic_compact": longs.TOPIC_COMPACT_SQL,
    "key_copartition_check": longs.COPARTITION_CHECK_SQL,
    "redelivered_record_dedup": longs.REDELIVERY_DEDUP_SQL,
    "record_time_minute_counts": longs.MINUTE_COUNTS_SQL,
    "site_reading_totals": longs.SITE_TOTALS_SQL,
    "long_value_changes": longs.VALUE_CHANGES_SQL,
    "record_lateness_profile": longs.LATENESS_PROFILE_SQL,
    "topic_replay_from_offsets": longs.REPLAY_ALL_SQL,
    "topic_archive_daily": longs.ARCHIVE_SQL,
    "topic_mirror_copy": longs.MIRROR_SQL,
    "number_key_counts": counters.NUMBER_COUNTS_SQL,
    "key_count_lookup": counters.KEY_COUNT_LOOKUP_SQL,
    "number_running_sums": counters.RUNNING_SUMS_SQL,
    "number_sums_int_wrap": counters.INT_WRAP_SUMS_SQL,
    "number_record_printout": counters.PRINTOUT_SQL,
    "topic_typed_scan": counters.TYPED_SCAN_SQL,
    "person_request_validate": requests.PERSON_REQUEST_VALIDATE_SQL,
    "number_request_publish": requests.NUMBER_REQUEST_PUBLISH_SQL,
    "request_outcome_hourly": requests.REQUEST_OUTCOME_HOURLY_SQL,
    "person_schema_unify": persons.SCHEMA_UNIFY_SQL,
    "person_latest_table": persons.LATEST_TABLE_SQL,
    "person_table_merge": persons.LATEST_TABLE_SQL,
    "person_changelog_project": persons.CHANGELOG_PROJECT_SQL,
    "adult_person_table": persons.ADULT_TABLE_SQL,
    "person_count_by_married": persons.COUNT_BY_MARRIED_SQL,
    "name_dictionary_load": persons.NAME_DICTIONARY_SQL,
    "person_state_rebuild": journal.STATE_REBUILD_SQL,
    "person_created_feed": journal.CREATED_FEED_SQL,
    "person_command_handling": journal.COMMAND_HANDLING_SQL,
    "command_time_minute_counts": journal.COMMAND_MINUTE_COUNTS_SQL,
    "file_line_ingest": files.LINE_INGEST_SQL,
    "exported_line_parse": files.EXPORTED_PARSE_SQL,
    "topic_file_export": files.TOPIC_LINES_SQL,
    "person_export_files": files.EXPORT_ROWS_SQL,
    "person_db_incremental_ingest": database.INCREMENTAL_INGEST_SQL,
    "topic_db_export": database.TOPIC_EXPORT_SQL,
    "person_request_commands": requests.PERSON_REQUEST_COMMANDS_SQL,
    "person_request_publish": requests.PERSON_REQUEST_PUBLISH_SQL,
    "topic_offset_bounds": topics.OFFSET_BOUNDS_SQL,
    "topic_key_skew": topics.KEY_SKEW_SQL,
}
