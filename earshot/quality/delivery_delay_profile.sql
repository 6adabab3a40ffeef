-- Per month of arrival and lateness limit: the deliveries that arrived later than that.
SELECT date_trunc('month', received_at)::DATE AS received_month, count(*) AS delivery_count,
       limit_hours,
       count(*) FILTER (epoch_us(received_at) - epoch_us(created_at) > limit_hours * 3600000000)
           AS late_count,
       late_count / delivery_count AS late_share
FROM (SELECT *, unnest([12, 24, 72, 168, 720, 8760]) AS limit_hours FROM clean_deliveries)
GROUP BY received_month, limit_hours
