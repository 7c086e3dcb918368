"""Reference SQL (DuckDB dialect) for the incident documents and the record feed."""

DIM_FORCES_SQL = """
SELECT id, name, telephone, url, m.title AS engagement_method_title,
       m.url AS engagement_method_url
FROM (SELECT *, unnest(CASE WHEN len(engagement_methods) > 0 THEN engagement_methods
                            ELSE [NULL] END) AS m FROM police_forces)
"""

SENIOR_OFFICERS_COUNT_SQL = "SELECT COUNT(*) FROM force_officers"

DIM_NEIGHBORHOODS_SQL = """
SELECT force_id, id, name,
       CASE WHEN regexp_matches(population, '^[0-9]+$') THEN TRY_CAST(population AS INTEGER) END
           AS population,
       contact_details.address AS address, contact_details."e-messaging" AS e_messaging,
       contact_details.email AS email, contact_details.facebook AS facebook,
       contact_details.fax AS fax, contact_details.rss AS rss,
       contact_details.telephone AS telephone, contact_details.twitter AS twitter,
       contact_details.website AS website, contact_details.youtube AS youtube,
       TRY_CAST(centre.latitude AS DOUBLE) AS centre_latitude,
       TRY_CAST(centre.longitude AS DOUBLE) AS centre_longitude
FROM neighborhoods
"""

NEIGHBORHOOD_LOCATIONS_SQL = """
SELECT force_id, neighborhood_id, l.address AS address,
       TRY_CAST(l.latitude AS DOUBLE) AS latitude, TRY_CAST(l.longitude AS DOUBLE) AS longitude,
       l.name AS location_name, l.postcode AS postcode, l.type AS type
FROM (SELECT force_id, id AS neighborhood_id, unnest(locations) AS l FROM neighborhoods)
WHERE l.name IS NOT NULL OR l.address IS NOT NULL OR l.description IS NOT NULL
   OR l.latitude IS NOT NULL OR l.longitude IS NOT NULL OR l.postcode IS NOT NULL
   OR l.type IS NOT NULL
"""

NEIGHBORHOOD_BOUNDARIES_SQL = """
SELECT force_id, id AS neighborhood_id, CAST(i - 1 AS INTEGER) AS vertex,
       TRY_CAST(boundary[i].latitude AS DOUBLE) AS latitude,
       TRY_CAST(boundary[i].longitude AS DOUBLE) AS longitude
FROM neighborhoods, range(1, len(boundary) + 1) r(i)
WHERE boundary IS NOT NULL
"""

INCIDENT_BATCH_FLATTEN_SQL = f"""
SELECT 'forces' AS dataset, CAST(COUNT(*) AS BIGINT) AS rows FROM ({DIM_FORCES_SQL})
UNION ALL SELECT 'senior_officers', COUNT(*) FROM force_officers
UNION ALL SELECT 'neighborhoods', COUNT(*) FROM neighborhoods
UNION ALL SELECT 'neighborhood_locations', COUNT(*) FROM ({NEIGHBORHOOD_LOCATIONS_SQL})
UNION ALL SELECT 'neighborhood_boundaries', COUNT(*) FROM ({NEIGHBORHOOD_BOUNDARIES_SQL})
"""

# Decoded, routed records: one per sequence number.
ROUTED_RECORDS = """
(WITH r AS (SELECT * FROM crime_feed
            QUALIFY row_number() OVER (PARTITION BY sequence_number ORDER BY arrival_time) = 1),
 d AS (SELECT *, TRY(decode(from_base64(data))) AS payload FROM r)
 SELECT *, CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN 'bad'
                WHEN json_type(payload) <> 'OBJECT' THEN 'bad'
                WHEN json_type(payload, '$.streamed_data_type') IS DISTINCT FROM 'VARCHAR' THEN 'bad'
                WHEN json_extract_string(payload, '$.streamed_data_type') = 'outcomes'
                    THEN 'outcomes'
                ELSE 'crimes' END AS route
 FROM d)
"""

STREAM_ROUTE_SQL = f"""
SELECT sequence_number, timezone('UTC', arrival_time) AS arrival_time, route, payload
FROM {ROUTED_RECORDS}
"""

FEED_QUARANTINE_COUNT_SQL = f"SELECT COUNT(*) FROM {ROUTED_RECORDS} WHERE route = 'bad'"

CRIME_ROWS = f"""
(SELECT sequence_number, arrival_time,
        TRY_CAST(json_extract(payload, '$.id') AS BIGINT) AS id,
        json_extract_string(payload, '$.persistent_id') AS persistent_id,
        json_extract_string(payload, '$.category') AS category,
        json_extract_string(payload, '$.context') AS context,
        json_extract_string(payload, '$.location_type') AS location_type,
        json_extract_string(payload, '$.location_subtype') AS location_subtype,
        json_extract_string(payload, '$.month') AS month,
        json_extract_string(payload, '$.neighborhood_id') AS neighborhood_id,
        TRY_CAST(json_extract_string(payload, '$.location.latitude') AS DOUBLE) AS latitude,
        TRY_CAST(json_extract_string(payload, '$.location.longitude') AS DOUBLE) AS longitude,
        json_extract_string(payload, '$.location.street.name') AS street_name
 FROM {ROUTED_RECORDS}
 WHERE route = 'crimes' AND json_type(payload, '$.id') IN ('BIGINT', 'UBIGINT'))
"""

STREAM_CRIMES_SQL = f"""
SELECT * EXCLUDE (arrival_time) FROM {CRIME_ROWS}
"""

OUTCOME_ROWS = f"""
(SELECT sequence_number, arrival_time, CAST(i - 1 AS INTEGER) AS position,
        json_extract_string(payload, '$.crime.persistent_id') AS persistent_id,
        json_extract_string(payload, '$.outcomes[' || (i - 1) || '].date') AS date,
        json_extract_string(payload, '$.outcomes[' || (i - 1) || '].person_id') AS person_id,
        json_extract_string(payload, '$.outcomes[' || (i - 1) || '].category.code')
            AS category_code,
        json_extract_string(payload, '$.outcomes[' || (i - 1) || '].category.name')
            AS category_name
 FROM {ROUTED_RECORDS}, range(1, CAST(COALESCE(json_array_length(payload, '$.outcomes'), 0) AS BIGINT) + 1) r(i)
 WHERE route = 'outcomes')
"""

STREAM_OUTCOMES_SQL = f"""
SELECT * EXCLUDE (arrival_time) FROM {OUTCOME_ROWS}
"""

_MONTH = "CASE WHEN regexp_matches({0}, '^\\d{{4}}-\\d{{2}}$') THEN TRY_CAST({0} || '-01' AS DATE) END"

DIM_CRIMES_SQL = f"""
SELECT DISTINCT id, persistent_id, category, context, location_type,
       {_MONTH.format('month')} AS date, latitude, longitude, street_name
FROM {CRIME_ROWS}
"""

CRIMES_INSERT_NEW_ROWS_COUNT_SQL = f"SELECT COUNT(*) FROM ({DIM_CRIMES_SQL})"

DIM_MONTH_SQL = f"""
WITH m AS (SELECT {_MONTH.format('month')} AS date FROM {CRIME_ROWS}
           UNION SELECT {_MONTH.format('date')} FROM {OUTCOME_ROWS})
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
FROM m WHERE date IS NOT NULL
"""

FACT_OUTCOMES_TUPLES_SQL = f"""
SELECT DISTINCT o.category_name AS outcome, {_MONTH.format('o.date')} AS date,
       c.id AS crime_id, c.neighborhood_id, n.force_id
FROM {CRIME_ROWS} c LEFT JOIN {OUTCOME_ROWS} o ON c.persistent_id = o.persistent_id
JOIN neighborhoods n ON c.neighborhood_id = n.id
"""

STREAM_INCREMENTAL_LOAD_TUPLES_SQL = f"""
WITH f AS ({FACT_OUTCOMES_TUPLES_SQL}),
has AS (SELECT DISTINCT crime_id FROM f WHERE outcome IS NOT NULL OR date IS NOT NULL)
SELECT * FROM f
WHERE NOT (outcome IS NULL AND date IS NULL AND crime_id IN (SELECT crime_id FROM has))
"""

STREAM_ENVELOPE_COUNT_SQL = f"SELECT COUNT(*) FROM {CRIME_ROWS}"

STREAM_HOURLY_SINK_SQL = f"""
WITH rows AS (SELECT 'crimes' AS type, arrival_time FROM {CRIME_ROWS}
              UNION ALL SELECT 'outcomes', arrival_time FROM {OUTCOME_ROWS})
SELECT type, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(day(t) AS INTEGER) AS day, CAST(hour(t) AS INTEGER) AS hour,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT type, timezone('UTC', arrival_time) AS t FROM rows) GROUP BY ALL
"""

INCIDENT_STREAM_ROUTER_SQL = f"""
SELECT 'crimes' AS type, CAST(COUNT(*) AS BIGINT) AS rows FROM {CRIME_ROWS}
UNION ALL SELECT 'outcomes', COUNT(*) FROM {OUTCOME_ROWS}
UNION ALL SELECT 'rejected', COUNT(*) FROM {ROUTED_RECORDS}
WHERE route = 'bad' OR (route = 'crimes'
                        AND json_type(payload, '$.id') IS DISTINCT FROM 'BIGINT'
                        AND json_type(payload, '$.id') IS DISTINCT FROM 'UBIGINT')
"""

STREAM_ARCHIVE_SQL = """
SELECT sequence_number, timezone('UTC', arrival_time) AS arrival_time, data FROM crime_feed
"""

STREAM_ARCHIVE_FLUSH_SQL = """
WITH r AS (SELECT date_trunc('minute', timezone('UTC', arrival_time)) AS minute, arrival_time, sequence_number,
                  coalesce(strlen(data), 0) AS bytes FROM crime_feed),
s AS (SELECT *, sum(bytes) OVER (PARTITION BY minute ORDER BY arrival_time, sequence_number
                                 ROWS UNBOUNDED PRECEDING) - bytes AS earlier FROM r)
SELECT minute, CAST(earlier // 5242880 AS BIGINT) AS file_no, count(*) AS records, CAST(sum(bytes) AS BIGINT) AS bytes
FROM s GROUP BY ALL
"""

STREAM_DEDUP_SQL = f"""
WITH r AS (SELECT sequence_number, arrival_time, payload FROM {ROUTED_RECORDS} WHERE route <> 'bad'),
p AS (SELECT *, lag(arrival_time) OVER (PARTITION BY payload
                                        ORDER BY arrival_time, sequence_number) AS prev FROM r)
SELECT sequence_number, timezone('UTC', arrival_time) AS arrival_time, payload FROM p
WHERE prev IS NULL OR arrival_time - prev > INTERVAL 7 DAY
"""

FORCE_CONTACT_CHANNELS_SQL = """
SELECT id AS force_id, name,
       list_filter(engagement_methods, lambda m: lower(trim(m.title)) = 'facebook' AND m.url <> '')[1].url AS facebook,
       list_filter(engagement_methods, lambda m: lower(trim(m.title)) = 'twitter' AND m.url <> '')[1].url AS twitter,
       list_filter(engagement_methods, lambda m: lower(trim(m.title)) = 'youtube' AND m.url <> '')[1].url AS youtube,
       list_filter(engagement_methods, lambda m: lower(trim(m.title)) = 'instagram' AND m.url <> '')[1].url AS instagram,
       list_filter(engagement_methods, lambda m: lower(trim(m.title)) = 'flickr' AND m.url <> '')[1].url AS flickr,
       list_filter(engagement_methods, lambda m: lower(trim(m.title)) = 'rss' AND m.url <> '')[1].url AS rss,
       list_filter(engagement_methods, lambda m: lower(trim(m.title)) = 'email alerts' AND m.url <> '')[1].url AS email_alerts
FROM police_forces
"""

OUTCOME_DELAY_SQL = f"""
WITH cases AS (
    SELECT f.force_id, d.category, f.crime_id, MIN(d.date) AS opened, MIN(f.date) AS answered
    FROM ({FACT_OUTCOMES_TUPLES_SQL}) f JOIN ({DIM_CRIMES_SQL}) d ON f.crime_id = d.id GROUP BY ALL)
SELECT force_id, category, COUNT(*) AS crimes, COUNT(answered) AS answered,
       AVG(date_diff('month', opened, answered)) AS mean_months
FROM cases GROUP BY force_id, category
"""

CRIME_LOCATE_NEIGHBORHOOD_SQL = f"""
WITH v AS (SELECT force_id, neighborhood_id, latitude AS y, longitude AS x,
                  row_number() OVER (PARTITION BY force_id, neighborhood_id ORDER BY vertex) AS i
           FROM ({NEIGHBORHOOD_BOUNDARIES_SQL}) WHERE isfinite(latitude) AND isfinite(longitude)),
sides AS (SELECT *, coalesce(lead(x) OVER w, first_value(x) OVER w) AS x2,
                 coalesce(lead(y) OVER w, first_value(y) OVER w) AS y2
          FROM v WINDOW w AS (PARTITION BY force_id, neighborhood_id ORDER BY i)),
p AS (SELECT DISTINCT id, latitude, longitude FROM ({STREAM_CRIMES_SQL})
      WHERE isfinite(latitude) AND isfinite(longitude))
SELECT id AS crime_id, latitude, longitude, force_id, neighborhood_id
FROM p JOIN sides ON (y > latitude) <> (y2 > latitude) AND longitude < x + (x2 - x) * (latitude - y) / (y2 - y)
GROUP BY ALL HAVING COUNT(*) % 2 = 1
"""

CRIME_STATUS_STREAM_SQL = f"""
WITH c AS ({STREAM_CRIMES_SQL}), o AS ({STREAM_OUTCOMES_SQL}),
last AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY persistent_id
                                      ORDER BY date DESC NULLS LAST, sequence_number DESC, position DESC) AS n FROM o)
SELECT p.persistent_id, category_code AS status_code, category_name AS status_name, date AS status_date
FROM (SELECT DISTINCT persistent_id FROM c WHERE persistent_id <> '') p
LEFT JOIN last ON last.persistent_id = p.persistent_id AND n = 1
"""
