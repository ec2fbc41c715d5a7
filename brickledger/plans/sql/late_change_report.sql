SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day,
       sum(deliveries)::BIGINT AS deliveries, count(*) AS change_count,
       count(*) FILTER (delay > 24 * 3600) AS late_count,
       count(*) FILTER (overtaken) AS overtaken_count, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay,
             EXISTS (SELECT 1 FROM distinct_changes AS other
                     WHERE other.house_id = this.house_id
                       AND (other.changed_at, other.change_id) > (this.changed_at, this.change_id)
                       AND other.received_at < this.received_at) AS overtaken
      FROM distinct_changes AS this)
GROUP BY ALL
