"""DuckDB reference SQL for ``queries.ingest``."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]+"
_NUMBER_OR_NAN_PATTERN = r"(?i)nan|[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?"


def strip_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def nan_to_null_sql(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null.

    Uses ``isfinite`` because DuckDB may evaluate ``isnan`` from Parquet statistics, which omit NaN.
    """
    return f"if(isfinite({expr}), {expr}, NULL)"


def valid_readings_sql(readings: str) -> str:
    """Return SQL that keeps readings with a station and timestamp, and nulls non-finite values."""
    return f"""
        SELECT * REPLACE ({nan_to_null_sql("latitude")} AS latitude, {nan_to_null_sql("longitude")} AS longitude,
                          {nan_to_null_sql("sea_level")} AS sea_level)
        FROM {readings} WHERE station_name IS NOT NULL AND time IS NOT NULL"""


def _fill_gaps_sql(readings: str) -> str:
    return f"""
        WITH neighbours AS (
            SELECT *,
                   last_value(sea_level IGNORE NULLS) OVER (
                       series ROWS UNBOUNDED PRECEDING) AS earlier,
                   first_value(sea_level IGNORE NULLS) OVER (
                       series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later
            FROM ({valid_readings_sql(readings)})
            WINDOW series AS (PARTITION BY station_name ORDER BY time, sea_level NULLS LAST))
        SELECT time, station_name, latitude, longitude,
               coalesce(earlier, later, (SELECT median(coalesce(earlier, later)) FROM neighbours))
                   AS sea_level,
               CASE WHEN neighbours.sea_level IS NOT NULL THEN 'observed'
                    WHEN earlier IS NOT NULL THEN 'forward'
                    WHEN later IS NOT NULL THEN 'backward' ELSE 'median' END AS source
        FROM neighbours"""


# The fractional part of a serial date is a multiple of 2^-40, so integer arithmetic converts it to
# a time of day without floating-point error.
_TIMESTAMPED_ROWS = f"""
    SELECT file_id, sltg,
           TIMESTAMP '1970-01-01' + to_microseconds(
               ((floor(day)::BIGINT - 719529) * 86400000000 + whole
                + (rest > 2 ** 39 OR (rest = 2 ** 39 AND whole % 2 = 1))::INT)::BIGINT) AS time
    FROM (SELECT *, {nan_to_null_sql("t")} AS day,
                 ((day - floor(day)) * 2 ** 40)::HUGEINT * 86400000000 AS scaled,
                 scaled >> 40 AS whole, scaled - (whole << 40) AS rest
          FROM matrix_rows)"""

MATRIX_FILE_AUDIT = f"""
    SELECT file_id, count(r.file_id) AS n_rows, count(r.file_id) - count(time) AS n_untimed,
           count(DISTINCT time) AS n_times, min(time) AS first_time, max(time) AS last_time,
           count(*) FILTER (time != date_trunc('hour', time)) AS n_off_hour,
           count(r.file_id) FILTER (len(sltg) IS DISTINCT FROM len(sname)) AS n_misshapen
    FROM matrix_files LEFT JOIN ({_TIMESTAMPED_ROWS}) r USING (file_id) GROUP BY file_id"""

MATRIX_READINGS = valid_readings_sql(f"""(
    SELECT file_id, time, sname[place] AS station_name, lattg[place] AS latitude,
           lontg[place] AS longitude, sltg[place] AS sea_level
    FROM (SELECT *, generate_subscripts(sname, 1) AS place FROM matrix_files)
    JOIN ({_TIMESTAMPED_ROWS}) USING (file_id))""")

FILLED_MATRIX_READINGS = _fill_gaps_sql(f"({MATRIX_READINGS})")

FILLED_READINGS = f"SELECT station_name, time, sea_level, source FROM ({_fill_gaps_sql('gauge_readings')})"

ORDERED_SERIES = f"""
    SELECT row_number() OVER (ORDER BY station_name, time, sea_level, latitude, longitude)
               AS position, *
    FROM ({valid_readings_sql("gauge_readings")})"""

_NAME_LISTS = f"""
    SELECT field_id, file_id, field_name,
           [{strip_sql("entry")} FOR entry IN coalesce(flatten(cells), [
               CASE WHEN len(points) = len([point FOR point IN points
                                            IF point BETWEEN 0 AND 1114111
                                               AND point NOT BETWEEN 55296 AND 57343])
                    THEN coalesce(array_to_string([chr(point) FOR point IN points], ''), '') END
               FOR points IN codes], [])] AS entries
    FROM threshold_fields
    WHERE regexp_matches(lower(field_name), 'name|station') AND NOT starts_with(field_name, '__')"""

_VALUE_LISTS = f"""
    SELECT field_id, file_id, field_name,
           CASE WHEN len([cell FOR cell IN texts
                          IF NOT regexp_full_match(cell, '{_NUMBER_OR_NAN_PATTERN}')]) = 0
                THEN [{nan_to_null_sql("TRY_CAST(cell AS DOUBLE)")} FOR cell IN texts]
                ELSE [] END AS thresholds
    FROM (SELECT *, [{strip_sql("cell")} FOR cell IN flatten(cells)] AS texts FROM threshold_fields)
    WHERE contains(lower(field_name), 'thr') AND NOT starts_with(field_name, '__')"""

FIELD_STATION_NAMES = f"""
    SELECT field_id, file_id, (generate_subscripts(entries, 1) - 1)::INT AS position,
           unnest(entries) AS station_name
    FROM ({_NAME_LISTS})"""

FIELD_THRESHOLD_VALUES = f"SELECT field_id, file_id, thresholds FROM ({_VALUE_LISTS})"

FILE_THRESHOLDS = f"""
    WITH pairs AS (
        SELECT file_id, entries, thresholds, n.field_name AS name_field, v.field_name AS value_field
        FROM ({_NAME_LISTS}) n JOIN ({_VALUE_LISTS}) v USING (file_id)
        WHERE n.field_id != v.field_id AND len(entries) = len(thresholds) AND len(entries) > 0
        QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY n.field_id, v.field_id) = 1)
    SELECT file_id, station_name, threshold, name_field, value_field
    FROM (SELECT *, unnest(entries) AS station_name, unnest(thresholds) AS threshold,
                 generate_subscripts(entries, 1) AS place FROM pairs)
    WHERE station_name IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY file_id, station_name)"""

STATION_COVERAGE = f"""
    WITH timed AS ({valid_readings_sql("gauge_readings")}),
    gaps AS (
        SELECT station_name, max(gap) / 3.6e9 AS longest_gap_hours
        FROM (SELECT station_name, epoch_us(time) - lag(epoch_us(time)) OVER (
                         PARTITION BY station_name ORDER BY time) AS gap
              FROM timed WHERE sea_level IS NOT NULL)
        GROUP BY station_name)
    SELECT station_name, count(*) AS n_rows, count(*) - count(time) AS n_untimed,
           count(time) FILTER ({nan_to_null_sql("sea_level")} IS NULL) AS n_missing,
           count(time) - count(DISTINCT time) AS n_repeats,
           min(time)::DATE AS first_date, max(time)::DATE AS last_date,
           count(DISTINCT time::DATE) AS n_days,
           coalesce(last_date - first_date + 1 - n_days, 0) AS n_absent_days,
           n_days - count(DISTINCT time::DATE) FILTER (isfinite(sea_level)) AS n_empty_days,
           any_value(longest_gap_hours) AS longest_gap_hours
    FROM gauge_readings LEFT JOIN gaps USING (station_name)
    WHERE station_name IS NOT NULL GROUP BY station_name"""

LATENESS_SWEEP = f"""
    WITH arrivals AS (
        SELECT *, time <= received_at + INTERVAL 1 HOUR AS counts,
               received_at > time::DATE + to_hours(24 + wait_hours) AS is_late
        FROM ({valid_readings_sql("reading_feed")}), unnest([1, 6, 24, 48, 168]) waits(wait_hours)),
    days AS (
        SELECT station_name, wait_hours, count(*) FILTER (counts) AS n,
               count(*) FILTER (counts AND is_late) AS late, count(*) FILTER (NOT counts) AS ahead,
               max(sea_level) FILTER (counts)
                   IS DISTINCT FROM max(sea_level) FILTER (counts AND NOT is_late) AS is_revised
        FROM arrivals GROUP BY station_name, wait_hours, time::DATE)
    SELECT station_name, wait_hours, sum(n)::BIGINT AS n_readings, sum(late)::BIGINT AS n_late,
           sum(ahead)::BIGINT AS n_ahead, count(*) FILTER (n > 0) AS n_days,
           count(*) FILTER (n > 0 AND late = n) AS n_missed_days,
           count(*) FILTER (is_revised) AS n_revised_peaks
    FROM days GROUP BY station_name, wait_hours"""
