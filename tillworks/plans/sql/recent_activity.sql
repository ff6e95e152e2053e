SELECT (row_number() OVER (ORDER BY a.run_time DESC, log_id DESC))::INT AS place,
       agent_name, strftime(a.run_time, '%Y-%m-%d %H:%M') AS run_time,
       status, summary, slack_channel
FROM agent_activity_log a
QUALIFY place <= 20
