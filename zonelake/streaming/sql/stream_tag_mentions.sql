SELECT post_id, received_at, disorder, matched_terms FROM {{mentions(forum_posts)}}
