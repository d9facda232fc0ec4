-- uses: calls
SELECT user_id, lag(port_id) OVER visits AS from_port_id, port_id AS to_port_id,
       (epoch_us(arrived_at) - epoch_us(lag(departed_at) OVER visits)) / 1e6 AS seconds
FROM calls WINDOW visits AS (PARTITION BY user_id ORDER BY arrived_at)
QUALIFY from_port_id <> to_port_id
