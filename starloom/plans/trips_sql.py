"""Reference SQL (DuckDB dialect) for the bike-share questions."""

_TRIPS = "(SELECT DISTINCT ON (trip_id) * FROM bike_trips ORDER BY trip_id)"

STATION_TRAFFIC_SQL = f"""
WITH t AS {_TRIPS},
d AS (SELECT from_station_id AS station_id, COUNT(*) AS num_departures FROM t GROUP BY 1),
a AS (SELECT to_station_id AS station_id, COUNT(*) AS num_arrivals FROM t GROUP BY 1),
n AS (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name FROM t)
SELECT n.station_id, n.station_name, CAST(d.num_departures AS BIGINT) AS num_departures,
       CAST(a.num_arrivals AS BIGINT) AS num_arrivals
FROM n JOIN d USING (station_id) JOIN a USING (station_id)
"""

TRIPS_LOAD_SQL = STATION_TRAFFIC_SQL

RIDER_SEGMENTS_SQL = f"""
WITH t AS {_TRIPS}
SELECT 'younger' AS segment, CAST(COUNT(*) FILTER (WHERE birthyear > 2000) AS BIGINT) AS trips,
       CAST(MAX(birthyear) FILTER (WHERE birthyear > 2000) AS INTEGER) AS extreme_birthyear
FROM t
UNION ALL
SELECT 'older', CAST(COUNT(*) FILTER (WHERE birthyear > 0 AND birthyear <= 1945) AS BIGINT),
       CAST(MIN(birthyear) FILTER (WHERE birthyear > 0 AND birthyear <= 1945) AS INTEGER)
FROM t
"""

RIDES_BY_BIKE_SQL = f"""
SELECT bikeid, CAST(COUNT(*) AS BIGINT) AS rides FROM {_TRIPS} GROUP BY bikeid
"""

STATIONS_BY_CITY_SQL = """
SELECT city, CAST(COUNT(*) AS BIGINT) AS stations FROM bike_stations GROUP BY city
"""

TRIP_DURATION_SUMMARY_SQL = f"""
SELECT bikeid, MAX(tripduration) AS max_tripduration, MIN(tripduration) AS min_tripduration,
       CAST(AVG(tripduration) AS DOUBLE) AS average_tripduration
FROM {_TRIPS} GROUP BY bikeid
"""

TRIPS_CLUSTERED_WRITE_SQL = "SELECT * FROM bike_trips"
TRIPS_TWO_WAY_WRITE_SQL = TRIPS_CLUSTERED_WRITE_SQL

TRIPS_WITH_ORIGIN_SQL = f"""
SELECT t.trip_id, t.start_time, t.from_station_id, s.city, s.dpcapacity
FROM {_TRIPS} t LEFT JOIN bike_stations s ON t.from_station_id = s.id
"""

STATION_NAME_PAIRS_SQL = """
SELECT from_station_id AS station_id, from_station_name AS station_name FROM bike_trips
UNION
SELECT to_station_id, to_station_name FROM bike_trips
"""

BIKE_RELOCATIONS_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) trip_id, bikeid, start_time, from_station_id, to_station_id FROM bike_trips),
m AS (SELECT *, LAG(to_station_id) OVER (PARTITION BY bikeid ORDER BY start_time, trip_id) AS left_at FROM t),
e AS (SELECT left_at AS station_id, 1 AS taken, 0 AS brought FROM m WHERE left_at <> from_station_id
      UNION ALL SELECT from_station_id, 0, 1 FROM m WHERE left_at <> from_station_id
      UNION ALL SELECT from_station_id, 0, 0 FROM t UNION ALL SELECT to_station_id, 0, 0 FROM t)
SELECT station_id, CAST(SUM(taken) AS BIGINT) AS taken, CAST(SUM(brought) AS BIGINT) AS brought FROM e GROUP BY station_id
"""
