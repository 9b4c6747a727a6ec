SELECT disorder, count(*) AS mention_count FROM {{topic_mentions}} GROUP BY disorder
