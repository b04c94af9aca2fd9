SELECT make_timestamp(epoch_us(released_at))::DATE AS release_day, count(*) AS revisions,
       count(*) FILTER (withdrawn) AS withdrawals,
       count(*) FILTER (epoch_us(received_at) - epoch_us(released_at) > 86400000000) AS late_revisions,
       max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM employment_revisions)
GROUP BY release_day
