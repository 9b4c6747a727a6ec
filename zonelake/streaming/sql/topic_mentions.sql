WITH posts AS {{stream_archive_posts}}
SELECT * FROM {{mentions(posts)}}
