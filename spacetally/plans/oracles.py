"""DuckDB statements of what jobs return, written independently of the Spark code.

They run over views named after the landed tables. The newest export is picked
with a window instead of ``max_by``, the observation join is a direct range
join instead of day buckets, and intervals merge with a gaps-and-islands query.
Tests compare each job with its statement.
"""

# ISO-8601 date-time text accepted as an instant, and the offset at its end.
ISO_DATETIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?"
OFFSET_AT_END = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def _instant(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{ISO_DATETIME}') THEN TRY_CAST(CASE WHEN regexp_matches({col}, "
        f"'{OFFSET_AT_END}') THEN {col} ELSE {col} || '+00:00' END AS TIMESTAMPTZ) END"
    )


# Items of each owner's newest export (owner from the export), typed.
CURRENT_ROWS = f"""
latest AS (
  SELECT snapshot_id, owner_id, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY fetched_at DESC, snapshot_id DESC) AS r
    FROM snapshots) WHERE r = 1),
cur AS (
  SELECT i.* EXCLUDE (owner_id), l.owner_id,
    {_instant('i.start_date')} AS st,
    {_instant('i.end_date')} AS en,
    coalesce(i.status <> 'cancelled', true) AS active,
    i.space_owner_earnings.data.value AS earn,
    i.driver_price.data.value AS paid_v
  FROM booking_items i JOIN latest l USING (snapshot_id)),
ok AS (SELECT *, CAST(timezone('Europe/London', st) AS DATE) AS lday, timezone('Europe/London', st) AS lst,
       timezone('Europe/London', en) AS len FROM cur WHERE st IS NOT NULL AND en IS NOT NULL)
"""

LATEST_SNAPSHOTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY fetched_at DESC, snapshot_id DESC) AS r FROM snapshots)
SELECT r.owner_id, r.snapshot_id, r.fetched_at, r.landed_at, r.total,
  CAST((SELECT count(*) FROM booking_items i WHERE i.snapshot_id = r.snapshot_id) AS BIGINT) AS items
FROM ranked r WHERE r = 1
"""

FILTER_STATUS_SQL = f"WITH {CURRENT_ROWS} SELECT owner_id, snapshot_id, pos, id, status, active FROM cur"

SUMMARY_SQL = f"""WITH {CURRENT_ROWS}
SELECT o.owner_id,
  CAST(count(c.snapshot_id) FILTER (WHERE c.active) AS BIGINT) AS bookings,
  CAST(count(c.snapshot_id) FILTER (WHERE c.status = 'cancelled') AS BIGINT) AS cancelled,
  CAST(count(DISTINCT c.driver_id) FILTER (WHERE c.active) AS BIGINT) AS drivers
FROM latest o LEFT JOIN cur c USING (owner_id) GROUP BY o.owner_id
"""

EARNINGS_TOTALS_SQL = f"""WITH {CURRENT_ROWS}
SELECT o.owner_id,
  CAST(coalesce(sum(CAST(coalesce(k.earn, 0) AS DECIMAL(20,2))), 0) AS DECIMAL(20,2)) AS total,
  CAST(coalesce(sum(CAST(coalesce(k.earn, 0) AS DECIMAL(20,2))) FILTER (WHERE k.lday >= DATE '2026-04-06'), 0) AS DECIMAL(20,2)) AS tax_year,
  CAST(count(k.snapshot_id) AS BIGINT) AS bookings
FROM latest o LEFT JOIN (SELECT * FROM ok WHERE active) k USING (owner_id) GROUP BY o.owner_id
"""

EARNINGS_BY_PERIOD_SQL = f"""WITH {CURRENT_ROWS},
keyed AS (
  SELECT owner_id, earn, 'day' AS period, lday AS period_start FROM ok WHERE active
  UNION ALL SELECT owner_id, earn, 'week', CAST(date_trunc('week', lday) AS DATE) FROM ok WHERE active
  UNION ALL SELECT owner_id, earn, 'month', CAST(date_trunc('month', lday) AS DATE) FROM ok WHERE active
  UNION ALL SELECT owner_id, earn, 'quarter', CAST(date_trunc('quarter', lday) AS DATE) FROM ok WHERE active
  UNION ALL SELECT owner_id, earn, 'year', CAST(date_trunc('year', lday) AS DATE) FROM ok WHERE active)
SELECT owner_id, period, period_start, CAST(sum(CAST(coalesce(earn, 0) AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS value
FROM keyed GROUP BY ALL
"""

EARNINGS_BY_TAX_YEAR_SQL = f"""WITH {CURRENT_ROWS}
SELECT owner_id,
  CASE WHEN lday >= make_date(year(lday), 4, 6) THEN make_date(year(lday), 4, 6) ELSE make_date(year(lday) - 1, 4, 6) END AS tax_year_start,
  CAST(sum(CAST(coalesce(earn, 0) AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS earnings,
  CAST(sum(CAST(coalesce(paid_v, 0) AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS paid,
  CAST(count(*) AS BIGINT) AS bookings
FROM ok WHERE active GROUP BY ALL
"""

UPCOMING_BOOKINGS_SQL = f"""WITH {CURRENT_ROWS}
SELECT owner_id, snapshot_id, pos, id, status, end_date FROM cur
WHERE regexp_full_match(substr(end_date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND TRY_CAST(substr(end_date, 1, 10) AS DATE) >= DATE '2026-06-28'
"""

DRIVER_BOOKINGS_SQL = f"""WITH {CURRENT_ROWS}
SELECT owner_id, driver_id, snapshot_id, pos, id, status FROM cur WHERE CAST(driver_id AS VARCHAR) LIKE '%7'
"""

DRIVER_MONTHLY_HISTORY_SQL = f"""WITH {CURRENT_ROWS}
SELECT owner_id, driver_id, substr(start_date, 1, 7) AS month, CAST(count(*) AS BIGINT) AS bookings
FROM cur WHERE active AND regexp_full_match(substr(start_date, 1, 7), '[0-9]{{4}}-(0[1-9]|1[0-2])')
GROUP BY ALL
"""

DRIVER_PROFILES_SQL = f"""WITH {CURRENT_ROWS},
last AS (SELECT *, row_number() OVER (PARTITION BY owner_id, driver_id ORDER BY pos DESC) AS r FROM cur)
SELECT owner_id, driver_id, driver.data.name AS name, driver.data.email AS email, driver.data.phone_number AS phone,
  driver.data.company_name AS company, driver.data.profile_photo AS profile_photo,
  driver.data.registration_date AS registered_at
FROM last WHERE r = 1
"""

REPEAT_DRIVERS_SQL = f"""WITH {CURRENT_ROWS},
per AS (SELECT owner_id, driver_id, count(*) AS n, sum(CAST(coalesce(earn, 0) AS DECIMAL(20,2))) AS e
        FROM cur WHERE active GROUP BY ALL)
SELECT owner_id, CAST(count(*) AS BIGINT) AS drivers, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeaters,
  count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate,
  CASE WHEN sum(e) = 0 THEN 0.0 ELSE CAST(coalesce(sum(e) FILTER (WHERE n >= 2), 0) AS DOUBLE) / CAST(sum(e) AS DOUBLE) END
    AS returning_revenue_share
FROM per GROUP BY owner_id
"""

NEW_DRIVERS_SQL = f"""WITH {CURRENT_ROWS},
firsts AS (SELECT owner_id, driver_id, min(lday) AS f FROM ok WHERE active GROUP BY ALL)
SELECT owner_id, CAST(count(*) FILTER (WHERE f >= DATE '2026-04-06') AS BIGINT) AS new_drivers FROM firsts GROUP BY owner_id
"""

BUSIEST_WEEKDAY_SQL = f"""WITH {CURRENT_ROWS},
per AS (SELECT owner_id, dayname(lday) AS weekday, count(*) AS n, min(pos) AS p FROM ok WHERE active GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY n DESC, p) AS r FROM per)
SELECT owner_id, weekday, CAST(n AS BIGINT) AS bookings FROM ranked WHERE r = 1
"""

BUSIEST_HOUR_SQL = f"""WITH {CURRENT_ROWS},
per AS (SELECT owner_id, printf('%02d:00', hour(lst)) AS hour, count(*) AS n, min(pos) AS p FROM ok WHERE active GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY n DESC, p) AS r FROM per)
SELECT owner_id, hour, CAST(n AS BIGINT) AS bookings FROM ranked WHERE r = 1
"""

TOP_REVENUE_SHARE_SQL = f"""WITH {CURRENT_ROWS},
per AS (SELECT owner_id, driver_id, sum(CAST(coalesce(earn, 0) AS DECIMAL(20,2))) AS e FROM cur WHERE active GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY e DESC) AS r FROM per)
SELECT owner_id, CAST(sum(e) FILTER (WHERE r <= 3) AS DECIMAL(20,2)) AS top_three, CAST(sum(e) AS DECIMAL(20,2)) AS total,
  CASE WHEN sum(e) = 0 THEN 0.0 ELSE CAST(sum(e) FILTER (WHERE r <= 3) AS DOUBLE) / CAST(sum(e) AS DOUBLE) END AS share
FROM ranked GROUP BY owner_id
"""

LONGEST_STAY_SQL = f"""WITH {CURRENT_ROWS},
ranked AS (SELECT *, epoch_us(en) - epoch_us(st) AS us,
  row_number() OVER (PARTITION BY owner_id ORDER BY epoch_us(en) - epoch_us(st) DESC, pos) AS r FROM ok WHERE active)
SELECT owner_id, id AS booking_id, pos, driver.data.name AS driver_name,
  CAST(printf('%.1f', us / 3600000000.0) AS DOUBLE) AS hours, TRY_CAST(substr(start_date, 1, 10) AS DATE) AS date
FROM ranked WHERE r = 1
"""

DATE_SPINE_SQL = f"""WITH {CURRENT_ROWS},
b AS (SELECT listing_id, min(CAST(lst AS DATE)) AS f, max(CAST(len AS DATE)) AS l FROM ok WHERE active GROUP BY listing_id)
SELECT listing_id, CAST(d AS DATE) AS day FROM b, generate_series(f, l, INTERVAL 1 DAY) AS g(d) WHERE f <= l
"""

_SEGMENTS = f"""WITH {CURRENT_ROWS},
days AS (SELECT listing_id, snapshot_id, pos, id, lst, len, CAST(d AS DATE) AS day
         FROM ok, generate_series(CAST(lst AS DATE), CAST(len AS DATE), INTERVAL 1 DAY) AS g(d)
         WHERE active AND CAST(lst AS DATE) <= CAST(len AS DATE)),
segs AS (SELECT listing_id, snapshot_id, pos, id, day, greatest(lst, CAST(day AS TIMESTAMP)) AS seg_start,
         least(len, CAST(day + 1 AS TIMESTAMP)) AS seg_end FROM days)
"""

DAY_SEGMENTS_SQL = _SEGMENTS + """
SELECT listing_id, snapshot_id, pos, id, day, seg_start, seg_end,
  (epoch_us(seg_end) - epoch_us(seg_start)) / 60000000.0 AS minutes
FROM segs WHERE seg_start < seg_end
"""

_MERGED = _SEGMENTS + """,
live AS (SELECT * FROM segs WHERE seg_start < seg_end),
marked AS (SELECT *, CASE WHEN seg_start <= max(seg_end) OVER (PARTITION BY listing_id, day ORDER BY seg_start, seg_end,
    snapshot_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS new_island FROM live),
islands AS (SELECT *, sum(new_island) OVER (PARTITION BY listing_id, day ORDER BY seg_start, seg_end, snapshot_id, pos
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM marked),
merged AS (SELECT listing_id, day, min(seg_start) AS start, max(seg_end) AS "end", count(*) AS parts
           FROM islands GROUP BY listing_id, day, island)
"""

MERGE_INTERVALS_SQL = _MERGED + """
SELECT listing_id, day, start, "end", (epoch_us("end") - epoch_us(start)) / 60000000.0 AS minutes, CAST(parts AS BIGINT) AS parts
FROM merged
"""

DAILY_OCCUPANCY_SQL = _MERGED.replace("WITH ", "WITH ", 1) + """,
bounds AS (SELECT listing_id, min(CAST(lst AS DATE)) AS f, max(CAST(len AS DATE)) AS l FROM ok WHERE active GROUP BY listing_id),
spine AS (SELECT listing_id, CAST(d AS DATE) AS day FROM bounds, generate_series(f, l, INTERVAL 1 DAY) AS g(d) WHERE f <= l),
per AS (SELECT listing_id, day, sum((epoch_us("end") - epoch_us(start)) / 60000000.0) AS m FROM merged GROUP BY ALL)
SELECT s.listing_id, s.day, least(coalesce(p.m, 0.0), 1440.0) AS minutes, least(coalesce(p.m, 0.0), 1440.0) / 1440.0 AS ratio,
  CASE WHEN coalesce(p.m, 0) > 0 THEN 1 ELSE 0 END AS occupied
FROM spine s LEFT JOIN per p USING (listing_id, day)
"""

_OBS_PAIRS = f"""WITH {CURRENT_ROWS},
pairs AS (SELECT o.listing_id, o.id AS observation_id, o.observed_at, o.status, k.id AS booking_id, k.snapshot_id, k.pos, k.st,
                 k.owner_id
          FROM observations o JOIN ok k ON o.listing_id = k.listing_id AND k.active AND k.st <= o.observed_at AND o.observed_at < k.en)
"""

OBSERVATIONS_IN_BOOKINGS_SQL = _OBS_PAIRS + """
SELECT listing_id, observation_id, observed_at, status, booking_id, snapshot_id, pos FROM pairs
"""

ATTRIBUTE_OBSERVATIONS_SQL = _OBS_PAIRS + """,
best AS (SELECT *, row_number() OVER (PARTITION BY observation_id ORDER BY st, pos, snapshot_id) AS r FROM pairs)
SELECT o.listing_id, o.id AS observation_id, o.observed_at, b.booking_id, b.snapshot_id, b.pos
FROM (SELECT DISTINCT id, listing_id, observed_at FROM observations) o
LEFT JOIN (SELECT * FROM best WHERE r = 1) b ON b.observation_id = o.id
"""

UNMATCHED_OBSERVATIONS_SQL = f"""WITH {CURRENT_ROWS}
SELECT o.listing_id, o.id, o.observed_at, o.plate, CAST(timezone('Europe/London', o.observed_at) AS DATE) AS day
FROM observations o WHERE o.status = 'occupied' AND NOT EXISTS (
  SELECT 1 FROM ok k WHERE k.active AND k.listing_id = o.listing_id AND k.st <= o.observed_at AND o.observed_at < k.en)
"""

BOOKING_OBSERVATION_COUNTS_SQL = _OBS_PAIRS + """
SELECT k.owner_id, k.listing_id, k.snapshot_id, k.pos, k.id,
  CAST(count(p.observation_id) AS BIGINT) AS observations,
  CAST(count(p.observation_id) FILTER (WHERE p.status = 'occupied') AS BIGINT) AS occupied,
  min(p.observed_at) AS first_seen, max(p.observed_at) AS last_seen
FROM ok k LEFT JOIN pairs p ON p.snapshot_id = k.snapshot_id AND p.pos = k.pos
WHERE k.active GROUP BY ALL
"""

_VALID_FILES = """
files AS (SELECT file_id, month FROM sensor_files
          WHERE schema_version = 1 AND regexp_full_match(month, '[0-9]{4}-[0-9]{2}')
            AND regexp_extract(path, '/([0-9]{4}-[0-9]{2})\\.json$', 1) = month),
counted AS (SELECT o.*, f.month FROM observations o JOIN files f USING (file_id))
"""

LAND_OBSERVATIONS_SQL = f"""WITH {_VALID_FILES}
SELECT id, file_id, listing_id, observed_at, status, plate, vehicle_description, month FROM counted
"""

READ_OBSERVATIONS_SQL = f"""WITH {_VALID_FILES}
SELECT id, file_id, listing_id, observed_at, status, plate, vehicle_description, month FROM counted
WHERE month IN ('2026-03', '2026-04')
"""

_IN_RANGE = f"""WITH {_VALID_FILES},
ranged AS (SELECT *, CAST(timezone('Europe/London', observed_at) AS DATE) AS day, timezone('Europe/London', observed_at) AS lt
           FROM counted WHERE CAST(timezone('Europe/London', observed_at) AS DATE) BETWEEN DATE '2026-03-15' AND DATE '2026-04-18')
"""

OBSERVATIONS_BY_DAY_SQL = _IN_RANGE + """,
listings AS (SELECT DISTINCT listing_id FROM ranged),
spine AS (SELECT listing_id, CAST(d AS DATE) AS day FROM listings,
          generate_series(DATE '2026-03-15', DATE '2026-04-18', INTERVAL 1 DAY) AS g(d)),
per AS (SELECT listing_id, day, count(*) AS n, list_sort(list(id)) AS ids FROM ranged GROUP BY ALL)
SELECT s.listing_id, s.day, CAST(coalesce(p.n, 0) AS BIGINT) AS observations, coalesce(p.ids, []::BIGINT[]) AS ids
FROM spine s LEFT JOIN per p USING (listing_id, day)
"""

OBSERVATION_BINS_SQL = _IN_RANGE + """
SELECT listing_id, day, CAST((hour(lt) * 60 + minute(lt)) // 15 AS INTEGER) AS bin, status,
  printf('%02d:%02d', ((hour(lt) * 60 + minute(lt)) // 15 * 15) // 60, ((hour(lt) * 60 + minute(lt)) // 15 * 15) % 60) AS label,
  CAST(count(*) AS BIGINT) AS observations, list_sort(list(id)) AS ids
FROM ranged GROUP BY ALL
"""

TIMELINE_MARKERS_SQL = _IN_RANGE + f""",
{CURRENT_ROWS.strip()},
marked AS (SELECT *, CAST((hour(lt) * 60 + minute(lt)) // 15 AS INTEGER) AS bin FROM ranged),
hits AS (
  SELECT m.listing_id, m.day, m.bin, m.status, k.id AS booking_id, k.snapshot_id, k.pos,
    row_number() OVER (PARTITION BY m.listing_id, m.day, m.bin, m.status
                       ORDER BY m.observed_at, m.id, k.st, k.pos, k.snapshot_id) AS r
  FROM marked m JOIN ok k ON k.active AND k.listing_id = m.listing_id AND k.st <= m.observed_at AND m.observed_at < k.en),
n AS (SELECT listing_id, day, bin, status, CAST(count(*) AS BIGINT) AS observations FROM marked GROUP BY ALL)
SELECT n.*, h.booking_id, h.snapshot_id, h.pos
FROM n LEFT JOIN (SELECT * FROM hits WHERE r = 1) h USING (listing_id, day, bin, status)
"""

UNBOOKED_VEHICLES_SQL = f"""WITH {CURRENT_ROWS},
seen AS (
  SELECT DISTINCT id, listing_id, observed_at, upper(regexp_replace(plate, '[^A-Za-z0-9]', '', 'g')) AS plate FROM observations),
marked AS (
  SELECT *, EXISTS (
    SELECT 1 FROM ok k WHERE k.active AND k.listing_id = s.listing_id AND k.st <= s.observed_at AND s.observed_at < k.en
      AND upper(regexp_replace(k.vehicle.data.registration, '[^A-Za-z0-9]', '', 'g')) = s.plate) AS booked
  FROM seen s WHERE plate <> '')
SELECT listing_id, plate, CAST(count(*) AS BIGINT) AS sightings, CAST(count(*) FILTER (WHERE NOT booked) AS BIGINT) AS unbooked,
  min(observed_at) FILTER (WHERE NOT booked) AS first_unbooked, max(observed_at) FILTER (WHERE NOT booked) AS last_unbooked
FROM marked GROUP BY ALL HAVING unbooked > 0
"""

# Every moment at which a listing's state, bookings or date can change; between two of them nothing does.
MEASURED_OCCUPANCY_SQL = f"""WITH {CURRENT_ROWS},
states AS (
  SELECT listing_id, observed_at AS t, max_by(status, id) AS status FROM observations GROUP BY ALL),
span AS (SELECT listing_id, min(t) AS lo, max(t) AS hi FROM states GROUP BY ALL),
booked AS (SELECT k.listing_id, k.st, k.en FROM ok k WHERE k.active AND k.st < k.en),
moments AS (
  SELECT listing_id, t FROM states
  UNION SELECT b.listing_id, st FROM booked b JOIN span s ON b.listing_id = s.listing_id AND st BETWEEN lo AND hi
  UNION SELECT b.listing_id, en FROM booked b JOIN span s ON b.listing_id = s.listing_id AND en BETWEEN lo AND hi
  UNION SELECT listing_id, m FROM (
    SELECT listing_id, lo, hi, timezone('Europe/London', unnest(generate_series(
      date_trunc('day', timezone('Europe/London', lo)), timezone('Europe/London', hi), INTERVAL 1 DAY))) AS m FROM span)
    WHERE m BETWEEN lo AND hi),
steps AS (SELECT listing_id, t, lead(t) OVER (PARTITION BY listing_id ORDER BY t) AS until FROM moments),
known AS (
  SELECT p.listing_id, p.t, epoch_us(p.until) - epoch_us(p.t) AS us, s.status
  FROM steps p ASOF JOIN states s ON p.listing_id = s.listing_id AND p.t >= s.t WHERE p.until IS NOT NULL),
held AS (
  SELECT *, CAST(timezone('Europe/London', t) AS DATE) AS day, status IN ('occupied', 'car entering') AS parked,
    status IN ('vacant', 'car leaving') AS free,
    EXISTS (SELECT 1 FROM booked b WHERE b.listing_id = known.listing_id AND b.st <= known.t AND known.t < b.en) AS taken
  FROM known)
SELECT listing_id, day, coalesce(sum(us) FILTER (WHERE parked AND taken), 0) / 6e7 AS parked_booked,
  coalesce(sum(us) FILTER (WHERE parked AND NOT taken), 0) / 6e7 AS parked_unbooked,
  coalesce(sum(us) FILTER (WHERE free AND taken), 0) / 6e7 AS empty_booked
FROM held GROUP BY ALL
"""

TIME_COLUMNS_SQL = f"""WITH {CURRENT_ROWS}
SELECT snapshot_id, pos, id, lday AS local_day, CAST(hour(lst) * 60 + minute(lst) AS INTEGER) AS minute_of_day,
  dayname(lday) AS weekday, CAST(hour(lst) AS INTEGER) AS hour, CAST(date_trunc('week', lday) AS DATE) AS week_start,
  CAST(date_trunc('month', lday) AS DATE) AS month_start, CAST(date_trunc('quarter', lday) AS DATE) AS quarter_start,
  CAST(date_trunc('year', lday) AS DATE) AS year_start,
  CASE WHEN lday >= make_date(year(lday), 4, 6) THEN make_date(year(lday), 4, 6) ELSE make_date(year(lday) - 1, 4, 6) END AS tax_year_start,
  (epoch_us(en) - epoch_us(st)) / 3600000000.0 AS hours
FROM ok
"""

MONTH_EVENTS_SQL = f"""WITH {CURRENT_ROWS}
SELECT snapshot_id, pos, id, st AS start, en AS "end",
  coalesce(vehicle.data.registration, '') || ' · ' || coalesce(driver.data.name, '') AS title,
  coalesce(status = 'cancelled', false) AS cancelled,
  CAST(timezone('Europe/London', st) AS DATE) = CAST(timezone('Europe/London', en - INTERVAL 1 MILLISECOND) AS DATE) AS single_day
FROM ok
"""

VEHICLES_SQL = f"""WITH {CURRENT_ROWS},
ranked AS (SELECT owner_id, vehicle_id, vehicle.data AS v, pos,
           row_number() OVER (PARTITION BY owner_id, vehicle_id ORDER BY pos DESC) AS r,
           min(pos) OVER (PARTITION BY owner_id, vehicle_id) AS first_pos FROM cur),
last AS (SELECT * FROM ranked WHERE r = 1)
SELECT owner_id, vehicle_id, v.id AS id, v.registration AS registration, v.make AS make, v.model AS model, v.colour AS colour,
  v.is_primary AS "primary", v.auto_pay AS auto_pay,
  CAST(row_number() OVER (PARTITION BY owner_id ORDER BY v.registration NULLS FIRST, first_pos) AS INTEGER) AS rank
FROM last
"""

DRIVER_LEADERBOARD_SQL = f"""WITH {CURRENT_ROWS},
per AS (SELECT owner_id, driver_id,
          CAST(coalesce(sum(CAST(coalesce(earn, 0) AS DECIMAL(20,2))) FILTER (WHERE active), 0) AS DECIMAL(20,2)) AS earnings,
          max(CASE WHEN is_last THEN driver.data.name END) AS name, min(pos) AS first_pos,
          CAST(count(*) FILTER (WHERE active) AS BIGINT) AS bookings, CAST(count(*) FILTER (WHERE NOT active) AS BIGINT) AS cancelled
        FROM (SELECT *, pos = max(pos) OVER (PARTITION BY owner_id, driver_id) AS is_last FROM cur) GROUP BY ALL)
SELECT owner_id, driver_id,
  CAST(row_number() OVER (PARTITION BY owner_id ORDER BY earnings DESC, name NULLS LAST, first_pos) AS INTEGER) AS rank,
  earnings, name, bookings, cancelled
FROM per
"""

BOOKING_ROWS_SQL = f"""WITH {CURRENT_ROWS}
SELECT owner_id, snapshot_id, pos, id, st AS start, en AS "end", status, title, booking_type,
  driver.data.id AS driver_id, vehicle.data.id AS vehicle_id, driver.data.name AS driver_name,
  driver.data.email AS driver_email, driver.data.phone_number AS driver_phone,
  vehicle.data.registration AS registration,
  concat_ws(' ', nullif(vehicle.data.make, ''), nullif(vehicle.data.model, '')) AS vehicle,
  vehicle.data.colour AS vehicle_colour, earn AS earnings, paid_v AS paid,
  CAST(row_number() OVER (PARTITION BY owner_id ORDER BY st, pos) AS INTEGER) AS rank
FROM ok
"""

DRIVER_STATS_SQL = f"""WITH {CURRENT_ROWS},
regs AS (SELECT owner_id, driver_id, list_sort(list(DISTINCT vehicle.data.registration)
           FILTER (WHERE vehicle.data.registration IS NOT NULL)) AS vehicles FROM ok GROUP BY ALL),
agg AS (SELECT owner_id, driver_id,
  CAST(count(*) FILTER (WHERE active) AS BIGINT) AS bookings,
  CAST(count(*) FILTER (WHERE NOT active) AS BIGINT) AS cancelled,
  CAST(coalesce(sum(CAST(coalesce(earn, 0) AS DECIMAL(20,2))) FILTER (WHERE active), 0) AS DECIMAL(20,2)) AS earnings,
  CAST(coalesce(sum(CAST(coalesce(paid_v, 0) AS DECIMAL(20,2))) FILTER (WHERE active), 0) AS DECIMAL(20,2)) AS paid,
  CAST(sum(epoch_us(en) - epoch_us(st)) FILTER (WHERE active) AS HUGEINT) AS us_sum,
  max(epoch_us(en) - epoch_us(st)) FILTER (WHERE active) AS us_max,
  min(st) FILTER (WHERE active) AS first_start, max(st) FILTER (WHERE active) AS last_start
  FROM ok GROUP BY ALL)
SELECT a.owner_id, a.driver_id, bookings, cancelled, earnings, paid,
  CASE WHEN bookings > 0 THEN CAST(printf('%.1f', CAST(us_sum AS DOUBLE) / bookings / 3600000000.0) AS DOUBLE) ELSE 0.0 END AS average_hours,
  CASE WHEN bookings > 0 THEN CAST(printf('%.1f', us_max / 3600000000.0) AS DOUBLE) ELSE 0.0 END AS longest_hours,
  first_start, last_start, coalesce(r.vehicles, []::VARCHAR[]) AS vehicles
FROM agg a JOIN regs r ON r.owner_id = a.owner_id AND r.driver_id IS NOT DISTINCT FROM a.driver_id
"""

SEARCH_BOOKINGS_SQL = f"""WITH {CURRENT_ROWS}
SELECT owner_id, snapshot_id, pos, id FROM cur
WHERE coalesce(status, '') <> 'cancelled'
  AND contains(lower(coalesce(driver.data.name, '') || ' ' || coalesce(vehicle.data.registration, '') || ' '
      || concat_ws(' ', nullif(vehicle.data.make, ''), nullif(vehicle.data.model, ''))), 'fo')
"""

SEARCH_DRIVERS_SQL = f"""WITH {CURRENT_ROWS},
last AS (SELECT owner_id, driver_id, driver.data.name AS name, driver.data.email AS email,
         row_number() OVER (PARTITION BY owner_id, driver_id ORDER BY pos DESC) AS r FROM cur),
regs AS (SELECT owner_id, driver_id, array_to_string(list_sort(list(DISTINCT vehicle.data.registration)
           FILTER (WHERE vehicle.data.registration IS NOT NULL)), ',') AS plates FROM cur GROUP BY ALL)
SELECT l.owner_id, l.driver_id FROM last l JOIN regs g ON g.owner_id = l.owner_id AND g.driver_id IS NOT DISTINCT FROM l.driver_id
WHERE l.r = 1 AND contains(lower(coalesce(l.name, '') || ' ' || coalesce(l.email, '') || ' ' || coalesce(g.plates, '')), 'ow')
"""

TIMELINE_SEGMENTS_SQL = f"""WITH {CURRENT_ROWS},
b AS (SELECT listing_id, snapshot_id, pos, id, CAST(lst AS DATE) AS sd, CAST(len AS DATE) AS ed,
        hour(lst) * 60 + minute(lst) AS sm, hour(len) * 60 + minute(len) AS em FROM ok WHERE active),
d AS (SELECT b.*, CAST(g.d AS DATE) AS day FROM b,
        generate_series(DATE '2026-03-15', DATE '2026-04-18', INTERVAL 1 DAY) AS g(d)
      WHERE CAST(g.d AS DATE) BETWEEN sd AND ed),
m AS (SELECT listing_id, snapshot_id, pos, id, day, CAST(CASE WHEN day = sd THEN sm ELSE 0 END AS INTEGER) AS start_min,
        CAST(CASE WHEN day = ed THEN em ELSE 1440 END AS INTEGER) AS end_min FROM d)
SELECT * FROM m WHERE end_min > start_min
"""

CALENDAR_SEGMENTS_SQL = f"""WITH {CURRENT_ROWS},
v AS (SELECT * FROM ok WHERE coalesce(status, '') <> 'cancelled'),
d AS (SELECT v.owner_id, v.snapshot_id, v.pos, v.id, v.st, v.en, CAST(g.d AS DATE) AS day
      FROM v, generate_series(CAST(v.lst AS DATE), CAST(v.len AS DATE), INTERVAL 1 DAY) AS g(d)
      WHERE CAST(v.lst AS DATE) <= CAST(v.len AS DATE)),
m AS (SELECT *, timezone('Europe/London', CAST(day AS TIMESTAMP)) AS mid,
        timezone('Europe/London', CAST(day + 1 AS TIMESTAMP)) AS nxt FROM d)
SELECT owner_id, snapshot_id, pos, id, day,
  (epoch_us(greatest(st, mid)) - epoch_us(mid)) / 60000000.0 AS start_minutes,
  (epoch_us(least(en, nxt)) - epoch_us(mid)) / 60000000.0 AS end_minutes
FROM m WHERE mid < en
"""

OBSERVATIONS_ON_DAY_SQL = """
SELECT listing_id, id, observed_at, status, plate,
  CAST(row_number() OVER (PARTITION BY listing_id ORDER BY observed_at, id) AS BIGINT) AS seq
FROM observations
WHERE observed_at >= TIMESTAMPTZ '2026-03-29 00:00:00+00' AND observed_at < TIMESTAMPTZ '2026-03-29 23:00:00+00'
"""

EVENTS_AFTER_SQL = f"""
WITH e AS (SELECT calendar_id, event_id, {_instant('start.date_time')} AS st, {_instant('"end".date_time')} AS en,
             extended_properties.private['data_hash'] AS data_hash, extended_properties.private['booking_id'] AS booking_id
           FROM calendar_events)
SELECT calendar_id, event_id, st AS start, en AS "end", data_hash, booking_id FROM e
WHERE st IS NOT NULL AND en IS NOT NULL AND en > TIMESTAMPTZ '2026-06-27 23:00:00+00'
"""

READ_SNAPSHOT_SQL = f"""
SELECT i.snapshot_id, i.pos, s.fetched_at, i.id, i.listing_id, i.owner_id, i.driver_id, i.vehicle_id, i.status,
  {_instant('i.start_date')} AS start, {_instant('i.end_date')} AS "end", i.start_date AS start_text, i.end_date AS end_text,
  i.space_owner_earnings.data.value AS earnings, i.driver_price.data.value AS paid
FROM booking_items i LEFT JOIN snapshots s USING (snapshot_id)
"""

BOOKING_VEHICLES_SQL = f"""WITH {CURRENT_ROWS},
rec AS (SELECT owner_id, vehicle_id, vehicle.data AS v, pos,
          row_number() OVER (PARTITION BY owner_id, vehicle_id ORDER BY pos DESC) AS r FROM cur),
byid AS (SELECT owner_id, v, row_number() OVER (PARTITION BY owner_id, v.id ORDER BY pos DESC) AS r2
         FROM rec WHERE r = 1 AND v.id IS NOT NULL)
SELECT c.owner_id, c.snapshot_id, c.pos, c.id, b.v IS NOT NULL AS matched,
  coalesce(b.v.colour, c.vehicle.data.colour) AS colour,
  CASE WHEN b.v IS NOT NULL THEN concat_ws(' ', nullif(b.v.make, ''), nullif(b.v.model, ''))
       ELSE concat_ws(' ', nullif(c.vehicle.data.make, ''), nullif(c.vehicle.data.model, '')) END AS make_model
FROM cur c LEFT JOIN (SELECT * FROM byid WHERE r2 = 1) b ON b.owner_id = c.owner_id AND b.v.id = c.vehicle.data.id
"""

REFRESH_DASHBOARDS_STREAM_SQL = """
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY fetched_at DESC, snapshot_id DESC) AS r
                FROM snapshots) WHERE r = 1)
SELECT l.owner_id, l.snapshot_id, l.fetched_at, CAST(count(i.pos) AS BIGINT) AS items,
  CAST(count(i.pos) FILTER (WHERE coalesce(i.status <> 'cancelled', true)) AS BIGINT) AS active,
  CAST(count(i.pos) FILTER (WHERE i.status = 'cancelled') AS BIGINT) AS cancelled,
  CAST(count(DISTINCT i.driver_id) FILTER (WHERE coalesce(i.status <> 'cancelled', true)) AS BIGINT) AS drivers,
  CAST(coalesce(sum(CAST(i.space_owner_earnings.data.value AS DECIMAL(20,2))) FILTER (WHERE coalesce(i.status <> 'cancelled', true)), 0) AS DECIMAL(20,2)) AS earnings
FROM latest l LEFT JOIN booking_items i USING (snapshot_id) GROUP BY l.owner_id, l.snapshot_id, l.fetched_at
"""

OBSERVATION_BINS_STREAM_SQL = """
WITH t AS (SELECT *, timezone('Europe/London', observed_at) AS lt FROM observations)
SELECT listing_id, CAST(lt AS DATE) AS day, CAST((hour(lt) * 60 + minute(lt)) // 15 AS INTEGER) AS bin, status,
  printf('%02d:%02d', ((hour(lt) * 60 + minute(lt)) // 15 * 15) // 60, ((hour(lt) * 60 + minute(lt)) // 15 * 15) % 60) AS label,
  CAST(count(*) AS BIGINT) AS events, min(observed_at) AS first_at, max(observed_at) AS last_at
FROM t GROUP BY ALL
"""

MERGE_SNAPSHOT_INTO_BOOKINGS_SQL = """
WITH rows AS (SELECT s.owner_id, i.id, i.snapshot_id, s.fetched_at, i.pos, i.status,
                row_number() OVER (PARTITION BY i.snapshot_id, i.id ORDER BY i.pos DESC) AS r
              FROM booking_items i JOIN snapshots s USING (snapshot_id) WHERE i.id IS NOT NULL),
last_in_export AS (SELECT * FROM rows WHERE r = 1),
best AS (SELECT *, row_number() OVER (PARTITION BY owner_id, id ORDER BY fetched_at DESC, snapshot_id DESC) AS r2 FROM last_in_export),
newest AS (SELECT owner_id, snapshot_id AS newest_id FROM (SELECT *, row_number() OVER (PARTITION BY owner_id
           ORDER BY fetched_at DESC, snapshot_id DESC) AS r FROM snapshots) WHERE r = 1)
SELECT b.owner_id, b.id, b.snapshot_id, b.fetched_at, b.pos, b.status, b.snapshot_id <> n.newest_id AS removed
FROM best b JOIN newest n USING (owner_id) WHERE r2 = 1
"""

FETCH_TO_SNAPSHOT_SQL = """
WITH p AS (
  SELECT fetch_id, page_no, owner_id, fetched_at,
    CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_extract(body, '$')
         WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN
           CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data')
                WHEN json_type(body, '$.results') = 'ARRAY' THEN json_extract(body, '$.results')
                WHEN json_type(body, '$.bookings') = 'ARRAY' THEN json_extract(body, '$.bookings')
                WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items') END END AS arr
  FROM landed_pages),
items AS (
  SELECT p.fetch_id, p.page_no, i AS idx, json_extract(p.arr, '$[' || i || ']') AS it
  FROM p, LATERAL (SELECT unnest(range(CAST(json_array_length(p.arr) AS BIGINT))) AS i) WHERE p.arr IS NOT NULL),
ids AS (
  SELECT fetch_id, page_no, idx,
    CASE WHEN json_type(it, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(it, '$.id') AS BIGINT) END AS id
  FROM items),
runs AS (SELECT fetch_id, arg_min(owner_id, page_no) AS owner_id, arg_min(fetched_at, page_no) AS fetched_at
         FROM landed_pages GROUP BY fetch_id),
agg AS (SELECT fetch_id, count(*) AS total,
          max(id) FILTER (WHERE (page_no, idx) = (SELECT min((page_no, idx)) FROM ids j WHERE j.fetch_id = ids.fetch_id)) AS first_id,
          max(id) FILTER (WHERE (page_no, idx) = (SELECT max((page_no, idx)) FROM ids j WHERE j.fetch_id = ids.fetch_id)) AS last_id
        FROM ids GROUP BY fetch_id)
SELECT r.fetch_id, r.owner_id, r.fetched_at, CAST(coalesce(a.total, 0) AS BIGINT) AS total, a.first_id, a.last_id
FROM runs r LEFT JOIN agg a USING (fetch_id)
"""

# Booking fields compared between exports (every item column but its position).
BOOKING_FIELDS = (
    "id, start_date, end_date, listing_id, owner_id, driver_id, vehicle_id, type, status, timezone, title, photos, "
    "infinite, booking_type, auto_pay, ev_charging, vehicle, driver, driver_price, space_owner_earnings"
)
_C_FIELDS = ", ".join("c." + f.strip() for f in BOOKING_FIELDS.split(","))
_P_FIELDS = ", ".join("p." + f.strip() for f in BOOKING_FIELDS.split(","))

BOOKING_CHANGE_LOG_SQL = f"""
WITH ord AS (SELECT owner_id AS export_owner, snapshot_id,
               lag(snapshot_id) OVER (PARTITION BY owner_id ORDER BY fetched_at, snapshot_id) AS previous_snapshot_id
             FROM snapshots),
lastrow AS (SELECT * FROM (SELECT i.*, row_number() OVER (PARTITION BY i.snapshot_id, i.id ORDER BY i.pos DESC) AS r
            FROM booking_items i WHERE i.id IS NOT NULL) WHERE r = 1),
eb AS (SELECT o.export_owner, o.previous_snapshot_id, l.* FROM lastrow l JOIN ord o USING (snapshot_id)),
present AS (
  SELECT c.export_owner AS owner_id, c.snapshot_id, c.previous_snapshot_id, c.id,
    CASE WHEN p.id IS NULL THEN 'new'
         WHEN c.status = 'cancelled' AND coalesce(p.status <> 'cancelled', true) THEN 'cancelled'
         WHEN ROW({_C_FIELDS}) IS DISTINCT FROM ROW({_P_FIELDS}) THEN 'changed' END AS change
  FROM eb c LEFT JOIN eb p ON p.snapshot_id = c.previous_snapshot_id AND p.id = c.id),
removed AS (
  SELECT o.export_owner AS owner_id, o.snapshot_id, o.previous_snapshot_id, p.id, 'removed' AS change
  FROM ord o JOIN eb p ON p.snapshot_id = o.previous_snapshot_id
  WHERE NOT EXISTS (SELECT 1 FROM eb c WHERE c.snapshot_id = o.snapshot_id AND c.id = p.id))
SELECT * FROM present WHERE change IS NOT NULL
UNION ALL SELECT * FROM removed
"""

_REQUIRED = (
    [f.strip() for f in "id, start_date, end_date, listing_id, owner_id, driver_id, vehicle_id, type, status, timezone, "
     "title, photos, infinite, booking_type, auto_pay, ev_charging".split(",")]
    + ["vehicle.data." + f for f in ("id", "make", "model", "registration", "is_primary", "auto_pay", "is_auto_pay_eligible")]
    + ["driver.data." + f for f in ("id", "name", "first_name", "last_name", "profile_photo", "is_managed",
                                    "registration_date", "email", "email_verified", "company_name")]
    + [f"{p}.data.{f}" for p in ("driver_price", "space_owner_earnings") for f in ("id", "value", "pennies", "currency", "formatted")]
)
_DATES = ("start_date", "end_date", "driver.data.registration_date")


def _violation(path: str) -> str:
    unreadable = f" WHEN {_instant(path)} IS NULL THEN 'unreadable'" if path in _DATES else ""
    return (f"SELECT snapshot_id, pos, '{path}' AS field, CASE WHEN {path} IS NULL THEN 'missing'{unreadable} END AS problem "
            f"FROM booking_items")


VALIDATE_BOOKINGS_SQL = "SELECT * FROM (" + " UNION ALL ".join(_violation(p) for p in _REQUIRED) + ") WHERE problem IS NOT NULL"

DRIVER_HIGHLIGHTS_SQL = f"""
SELECT l.owner_id, r.repeat_rate, r.returning_revenue_share, t.share AS top_three_revenue_share, n.new_drivers,
  w.weekday, h.hour, l.driver_name AS longest_driver, l.hours AS longest_hours, l.date AS longest_date
FROM ({LONGEST_STAY_SQL}) l
LEFT JOIN ({REPEAT_DRIVERS_SQL}) r USING (owner_id)
LEFT JOIN ({TOP_REVENUE_SHARE_SQL}) t USING (owner_id)
LEFT JOIN ({NEW_DRIVERS_SQL}) n USING (owner_id)
LEFT JOIN ({BUSIEST_WEEKDAY_SQL}) w USING (owner_id)
LEFT JOIN ({BUSIEST_HOUR_SQL}) h USING (owner_id)
"""

LATE_EXPORTS_SQL = """
SELECT e.owner_id, e.snapshot_id, e.fetched_at, e.landed_at,
  (SELECT min(n.landed_at) FROM snapshots n WHERE n.owner_id = e.owner_id
     AND (n.fetched_at > e.fetched_at OR (n.fetched_at = e.fetched_at AND n.snapshot_id > e.snapshot_id))) AS newer_landed_at,
  (epoch_us(e.landed_at) - epoch_us(e.fetched_at)) / 3600000000.0 AS lag_hours
FROM snapshots e
WHERE EXISTS (SELECT 1 FROM snapshots n WHERE n.owner_id = e.owner_id AND n.landed_at < e.landed_at
     AND (n.fetched_at > e.fetched_at OR (n.fetched_at = e.fetched_at AND n.snapshot_id > e.snapshot_id)))
"""

OBSERVATION_TIMELINE_SQL = f"""WITH {CURRENT_ROWS}, {_VALID_FILES},
ranged AS (SELECT *, CAST(timezone('Europe/London', observed_at) AS DATE) AS day, timezone('Europe/London', observed_at) AS lt
           FROM counted WHERE month IN ('2026-03', '2026-04')
             AND CAST(timezone('Europe/London', observed_at) AS DATE) BETWEEN DATE '2026-03-15' AND DATE '2026-04-18'),
listings AS (SELECT DISTINCT listing_id FROM ranged),
spine AS (SELECT listing_id, CAST(d AS DATE) AS day FROM listings,
          generate_series(DATE '2026-03-15', DATE '2026-04-18', INTERVAL 1 DAY) AS g(d)),
per AS (SELECT listing_id, day, count(*) AS n, list_sort(list(id)) AS ids FROM ranged GROUP BY ALL),
bins AS (SELECT listing_id, day, bin, status, label, count(*) AS observations FROM (
           SELECT listing_id, day, CAST((hour(lt) * 60 + minute(lt)) // 15 AS INTEGER) AS bin, status,
             printf('%02d:%02d', ((hour(lt) * 60 + minute(lt)) // 15 * 15) // 60, ((hour(lt) * 60 + minute(lt)) // 15 * 15) % 60) AS label
           FROM ranged) GROUP BY ALL),
bin_lists AS (SELECT listing_id, day, list_sort(list({{'bin': bin, 'status': status, 'label': label, 'observations': observations}})) AS bins
              FROM bins GROUP BY ALL),
b AS (SELECT listing_id, snapshot_id, pos, id, CAST(lst AS DATE) AS sd, CAST(len AS DATE) AS ed,
        hour(lst) * 60 + minute(lst) AS sm, hour(len) * 60 + minute(len) AS em FROM ok WHERE active),
segs AS (SELECT listing_id, day, CAST(CASE WHEN day = sd THEN sm ELSE 0 END AS INTEGER) AS start_min,
           CAST(CASE WHEN day = ed THEN em ELSE 1440 END AS INTEGER) AS end_min, id AS booking_id, pos
         FROM (SELECT b.*, CAST(g.d AS DATE) AS day FROM b, generate_series(DATE '2026-03-15', DATE '2026-04-18', INTERVAL 1 DAY) AS g(d)
               WHERE CAST(g.d AS DATE) BETWEEN sd AND ed)),
seg_lists AS (SELECT listing_id, day, list_sort(list({{'start_min': start_min, 'end_min': end_min, 'booking_id': booking_id, 'pos': pos}})) AS segments
              FROM segs WHERE end_min > start_min GROUP BY ALL),
obs AS (SELECT DISTINCT id, listing_id, observed_at, day FROM ranged),
matched AS (SELECT o.listing_id, o.day, o.id, EXISTS (SELECT 1 FROM ok k WHERE k.active AND k.listing_id = o.listing_id
              AND k.st <= o.observed_at AND o.observed_at < k.en) AS m FROM obs o),
attr AS (SELECT listing_id, day, count(*) FILTER (WHERE m) AS attributed, count(*) FILTER (WHERE NOT m) AS unattributed
         FROM matched GROUP BY ALL)
SELECT s.listing_id, s.day, CAST(coalesce(p.n, 0) AS BIGINT) AS observations, coalesce(p.ids, []::BIGINT[]) AS ids,
  coalesce(bl.bins, []) AS bins, coalesce(sl.segments, []) AS segments,
  CAST(coalesce(a.attributed, 0) AS BIGINT) AS attributed, CAST(coalesce(a.unattributed, 0) AS BIGINT) AS unattributed
FROM (SELECT * FROM spine UNION SELECT listing_id, day FROM seg_lists) s
  LEFT JOIN per p ON p.listing_id IS NOT DISTINCT FROM s.listing_id AND p.day = s.day LEFT JOIN bin_lists bl ON bl.listing_id IS NOT DISTINCT FROM s.listing_id AND bl.day = s.day
  LEFT JOIN seg_lists sl ON sl.listing_id IS NOT DISTINCT FROM s.listing_id AND sl.day = s.day LEFT JOIN attr a ON a.listing_id IS NOT DISTINCT FROM s.listing_id AND a.day = s.day
"""

FORMAT_REPORT_SQL = f"""
WITH stats AS ({DRIVER_STATS_SQL}),
h AS (SELECT *, greatest(floor(average_hours + 0.5), 0)::BIGINT AS hh FROM stats)
SELECT owner_id, driver_id,
  CASE WHEN earnings < 0 THEN '-£' ELSE '£' END || format('{{:,.2f}}', abs(earnings)) AS earnings_text,
  CASE WHEN paid < 0 THEN '-£' ELSE '£' END || format('{{:,.2f}}', abs(paid)) AS paid_text,
  coalesce(nullif(
    CASE WHEN hh // 168 > 0 THEN (hh // 168)::VARCHAR || 'w' ELSE '' END
    || CASE WHEN (hh % 168) // 24 > 0 THEN ((hh % 168) // 24)::VARCHAR || 'd' ELSE '' END
    || CASE WHEN hh % 24 > 0 THEN (hh % 24)::VARCHAR || 'h' ELSE '' END, ''), '0h') AS average_text,
  strftime(timezone('Europe/London', first_start), '%-d %b %Y') AS first_text,
  strftime(timezone('Europe/London', last_start), '%a %-d %b, %H:%M') AS last_text
FROM h
"""

def _window_mean(value: str, n: int) -> str:
    frame = f"OVER (PARTITION BY owner_id ORDER BY day ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count(*) {frame} = {n} THEN round(avg({value}) {frame}, 6) END AS w{n}"


OCCUPANCY_BY_OWNER_SQL = f"""WITH {CURRENT_ROWS},
days AS (SELECT owner_id, snapshot_id, pos, lst, len, CAST(d AS DATE) AS day
         FROM ok, generate_series(CAST(lst AS DATE), CAST(len AS DATE), INTERVAL 1 DAY) AS g(d)
         WHERE active AND CAST(lst AS DATE) <= CAST(len AS DATE)),
segs AS (SELECT owner_id, snapshot_id, pos, day, greatest(lst, CAST(day AS TIMESTAMP)) AS seg_start,
         least(len, CAST(day + 1 AS TIMESTAMP)) AS seg_end FROM days),
live AS (SELECT * FROM segs WHERE seg_start < seg_end),
marked AS (SELECT *, CASE WHEN seg_start <= max(seg_end) OVER (PARTITION BY owner_id, day ORDER BY seg_start, seg_end,
    snapshot_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS new_island FROM live),
islands AS (SELECT *, sum(new_island) OVER (PARTITION BY owner_id, day ORDER BY seg_start, seg_end, snapshot_id, pos
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM marked),
merged AS (SELECT owner_id, day, min(seg_start) AS s, max(seg_end) AS e FROM islands GROUP BY owner_id, day, island),
per AS (SELECT owner_id, day, sum((epoch_us(e) - epoch_us(s)) / 60000000.0) AS m FROM merged GROUP BY ALL),
bounds AS (SELECT owner_id, min(CAST(lst AS DATE)) AS f, max(CAST(len AS DATE)) AS l FROM ok WHERE active GROUP BY owner_id),
spine AS (SELECT owner_id, CAST(d AS DATE) AS day FROM bounds, generate_series(f, l, INTERVAL 1 DAY) AS g(d) WHERE f <= l),
daily AS (SELECT s.owner_id, s.day, least(coalesce(p.m, 0.0), 1440.0) AS minutes, least(coalesce(p.m, 0.0), 1440.0) / 1440.0 AS ratio,
            CASE WHEN coalesce(p.m, 0) > 0 THEN 1 ELSE 0 END AS occupied FROM spine s LEFT JOIN per p USING (owner_id, day))
SELECT owner_id, day, minutes, ratio, occupied, 'minutes' AS signal,
  {", ".join(_window_mean("ratio", n) for n in (7, 14, 30, 90))} FROM daily
UNION ALL
SELECT owner_id, day, minutes, ratio, occupied, 'days' AS signal,
  {", ".join(_window_mean("occupied", n) for n in (7, 14, 30, 90))} FROM daily
"""

PARKING_STAYS_SQL = f"""WITH {CURRENT_ROWS},
live AS (SELECT * FROM ok WHERE active AND st < en),
seen AS (SELECT DISTINCT ON (id) id, listing_id, observed_at, plate, status IN ('occupied', 'car entering') AS parked FROM observations ORDER BY id),
marked AS (SELECT *, lead(observed_at) OVER w AS following, parked AND NOT coalesce(lag(parked) OVER w, false) AS arrives
  FROM seen WINDOW w AS (PARTITION BY listing_id ORDER BY observed_at, id)),
numbered AS (SELECT *, sum(CAST(arrives AS INT)) OVER (PARTITION BY listing_id ORDER BY observed_at, id) AS stay FROM marked),
stays AS (SELECT listing_id, stay, arg_min(id, (observed_at, id)) AS arrival_id, min(observed_at) AS arrival,
    arg_max(struct_pack(f := following), (observed_at, id)).f AS departure,
    arg_min(plate, (observed_at, id)) FILTER (WHERE plate IS NOT NULL) AS plate, count(*) AS observations
  FROM numbered WHERE parked GROUP BY ALL),
matched AS (SELECT n.listing_id, n.stay, l.snapshot_id, l.pos, l.id AS booking_id, l.en,
    row_number() OVER (PARTITION BY n.listing_id, n.stay ORDER BY n.observed_at, n.id, l.st, l.pos, l.snapshot_id) AS r
  FROM numbered n JOIN live l ON n.listing_id = l.listing_id AND l.st <= n.observed_at AND n.observed_at < l.en WHERE n.parked),
whole AS (SELECT s.*, m.snapshot_id, m.pos, m.booking_id, m.en FROM stays s LEFT JOIN (SELECT * FROM matched WHERE r = 1) m USING (listing_id, stay)),
edges AS (SELECT w.arrival_id, w.en AS moment FROM whole w WHERE en < departure UNION SELECT arrival_id, departure FROM whole WHERE en < departure
  UNION SELECT w.arrival_id, unnest([l.st, l.en]) FROM whole w JOIN live l ON w.listing_id = l.listing_id AND l.st < w.departure AND l.en > w.en),
gaps AS (SELECT arrival_id, moment, lead(moment) OVER (PARTITION BY arrival_id ORDER BY moment) AS until FROM edges),
free AS (SELECT g.arrival_id, sum(epoch_us(g.until) - epoch_us(g.moment)) / 60000000.0 AS minutes FROM gaps g JOIN whole w USING (arrival_id)
  WHERE g.moment >= w.en AND g.until <= w.departure
    AND NOT EXISTS (SELECT 1 FROM live l WHERE l.listing_id = w.listing_id AND l.st <= g.moment AND l.en >= g.until) GROUP BY ALL)
SELECT listing_id, arrival_id, arrival, departure, plate, observations, snapshot_id, pos, booking_id,
  CASE WHEN snapshot_id IS NOT NULL AND departure IS NOT NULL THEN coalesce(minutes, 0.0) END::DOUBLE AS overstay
FROM whole LEFT JOIN free USING (arrival_id)
"""

PUBLISH_OBSERVATION_MONTHS_SQL = """
WITH events AS (SELECT DISTINCT o.id, o.listing_id, o.observed_at, o.plate,
    strftime(timezone('Europe/London', o.observed_at), '%Y-%m') AS month
  FROM observations o JOIN sensor_files f USING (file_id)
  WHERE f.schema_version = 1 AND regexp_full_match(f.month, '[0-9]{4}-[0-9]{2}') AND suffix(f.path, '/' || f.month || '.json'))
SELECT listing_id, month, 'observations/' || listing_id || '/' || month || '.json' AS path, count(*) AS observations,
  arg_min(id, (observed_at, id)) AS first_id, arg_max(id, (observed_at, id)) AS last_id, count(plate) AS plates
FROM events GROUP BY ALL
"""

SPACE_STATUS_STREAM_SQL = """
WITH newest AS (SELECT DISTINCT ON (listing_id) * FROM observations ORDER BY listing_id, observed_at DESC, id DESC),
earlier AS (SELECT DISTINCT ON (o.listing_id) o.* FROM observations o JOIN newest n ON o.listing_id = n.listing_id AND o.status <> n.status
  ORDER BY o.listing_id, o.observed_at DESC, o.id DESC)
SELECT n.listing_id, n.id AS event_id, n.status, n.observed_at, n.plate, e.status AS previous_status, e.observed_at AS previous_at
FROM newest n LEFT JOIN earlier e USING (listing_id)
"""

DOUBLE_BOOKINGS_SQL = f"""WITH {CURRENT_ROWS},
last_rows AS (SELECT * FROM ok WHERE id IS NULL UNION ALL
  SELECT o.* FROM ok o JOIN (SELECT snapshot_id, id, max(pos) AS pos FROM cur WHERE id IS NOT NULL GROUP BY ALL) USING (snapshot_id, id, pos)),
live AS (SELECT DISTINCT listing_id, snapshot_id, pos, id, st, en FROM last_rows WHERE active AND st < en)
SELECT a.listing_id, a.snapshot_id, a.pos, a.id AS booking_id, b.snapshot_id AS other_snapshot_id, b.pos AS other_pos, b.id AS other_booking_id,
  greatest(a.st, b.st) AS clash_start, least(a.en, b.en) AS clash_end
FROM live a JOIN live b ON a.listing_id = b.listing_id AND a.st < b.en AND b.st < a.en AND (a.st, a.snapshot_id, a.pos) < (b.st, b.snapshot_id, b.pos)
"""

ORACLES: dict[str, str] = {
    "latest_snapshots": LATEST_SNAPSHOTS_SQL,
    "filter_status": FILTER_STATUS_SQL,
    "summary": SUMMARY_SQL,
    "earnings_totals": EARNINGS_TOTALS_SQL,
    "earnings_by_period": EARNINGS_BY_PERIOD_SQL,
    "earnings_by_tax_year": EARNINGS_BY_TAX_YEAR_SQL,
    "upcoming_bookings": UPCOMING_BOOKINGS_SQL,
    "driver_bookings": DRIVER_BOOKINGS_SQL,
    "driver_monthly_history": DRIVER_MONTHLY_HISTORY_SQL,
    "driver_profiles": DRIVER_PROFILES_SQL,
    "repeat_drivers": REPEAT_DRIVERS_SQL,
    "new_drivers": NEW_DRIVERS_SQL,
    "busiest_weekday": BUSIEST_WEEKDAY_SQL,
    "busiest_hour": BUSIEST_HOUR_SQL,
    "top_revenue_share": TOP_REVENUE_SHARE_SQL,
    "longest_stay": LONGEST_STAY_SQL,
    "date_spine": DATE_SPINE_SQL,
    "day_segments": DAY_SEGMENTS_SQL,
    "merge_intervals": MERGE_INTERVALS_SQL,
    "daily_occupancy": DAILY_OCCUPANCY_SQL,
    "observations_in_bookings": OBSERVATIONS_IN_BOOKINGS_SQL,
    "attribute_observations": ATTRIBUTE_OBSERVATIONS_SQL,
    "unmatched_observations": UNMATCHED_OBSERVATIONS_SQL,
    "booking_observation_counts": BOOKING_OBSERVATION_COUNTS_SQL,
    "land_observations": LAND_OBSERVATIONS_SQL,
    "read_observations": READ_OBSERVATIONS_SQL,
    "observations_by_day": OBSERVATIONS_BY_DAY_SQL,
    "observation_bins": OBSERVATION_BINS_SQL,
    "timeline_markers": TIMELINE_MARKERS_SQL,
    "unbooked_vehicles": UNBOOKED_VEHICLES_SQL,
    "measured_occupancy": MEASURED_OCCUPANCY_SQL,
    "time_columns": TIME_COLUMNS_SQL,
    "month_events": MONTH_EVENTS_SQL,
    "vehicles": VEHICLES_SQL,
    "driver_leaderboard": DRIVER_LEADERBOARD_SQL,
    "booking_rows": BOOKING_ROWS_SQL,
    "driver_stats": DRIVER_STATS_SQL,
    "search_bookings": SEARCH_BOOKINGS_SQL,
    "search_drivers": SEARCH_DRIVERS_SQL,
    "timeline_segments": TIMELINE_SEGMENTS_SQL,
    "calendar_segments": CALENDAR_SEGMENTS_SQL,
    "observations_on_day": OBSERVATIONS_ON_DAY_SQL,
    "events_after": EVENTS_AFTER_SQL,
    "read_snapshot": READ_SNAPSHOT_SQL,
    "booking_vehicles": BOOKING_VEHICLES_SQL,
    "refresh_dashboards_stream": REFRESH_DASHBOARDS_STREAM_SQL,
    "observation_bins_stream": OBSERVATION_BINS_STREAM_SQL,
    "merge_snapshot_into_bookings": MERGE_SNAPSHOT_INTO_BOOKINGS_SQL,
    "fetch_to_snapshot": FETCH_TO_SNAPSHOT_SQL,
    "booking_change_log": BOOKING_CHANGE_LOG_SQL,
    "validate_bookings": VALIDATE_BOOKINGS_SQL,
    "driver_highlights": DRIVER_HIGHLIGHTS_SQL,
    "late_exports": LATE_EXPORTS_SQL,
    "observation_timeline": OBSERVATION_TIMELINE_SQL,
    "format_report": FORMAT_REPORT_SQL,
    "occupancy_by_owner": OCCUPANCY_BY_OWNER_SQL,
    "parking_stays": PARKING_STAYS_SQL,
    "publish_observation_months": PUBLISH_OBSERVATION_MONTHS_SQL,
    "space_status_stream": SPACE_STATUS_STREAM_SQL,
    "double_bookings": DOUBLE_BOOKINGS_SQL,
}
