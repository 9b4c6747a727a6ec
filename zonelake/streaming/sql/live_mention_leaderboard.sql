SELECT *, row_number() OVER (ORDER BY mention_count DESC, disorder)::INTEGER AS list_pos
FROM {{stream_mention_counts}}
