"""DuckDB SQL for the ``day_ledger`` result after processing a full feed by ingestion time."""

from surgeline.queries.daily_sql import daily_rollup_sql

_DEADLINE = "time::DATE + INTERVAL 3 DAY"

RECEIVED_DAY_LEDGER = f"""
    SELECT station_name, date, n_readings, rolled.* EXCLUDE (station_name, date),
           CASE WHEN n_readings = 0 THEN 'missed'
                WHEN deadline < (SELECT max(received_at) FROM reading_feed) THEN 'closed'
                ELSE 'open' END AS status,
           n_late
    FROM (SELECT station_name, time::DATE AS date, {_DEADLINE} AS deadline,
                 count(*) FILTER (received_at <= {_DEADLINE}) AS n_readings,
                 count(*) FILTER (received_at > {_DEADLINE}) AS n_late
          FROM reading_feed WHERE station_name IS NOT NULL AND time IS NOT NULL GROUP BY ALL)
    LEFT JOIN ({daily_rollup_sql(f"(FROM reading_feed WHERE received_at <= {_DEADLINE})")}) rolled
        USING (station_name, date)"""
