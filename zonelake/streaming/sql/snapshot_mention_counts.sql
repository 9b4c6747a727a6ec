SELECT snapshot_date, disorder, count(*) AS mention_count
FROM (SELECT DISTINCT arrived_at::DATE AS snapshot_date FROM topic_messages)
JOIN {{topic_mentions}} ON arrival_date <= snapshot_date
GROUP BY snapshot_date, disorder
