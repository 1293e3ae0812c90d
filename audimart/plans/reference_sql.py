"""Reference SQL (DuckDB dialect) for the reports, used to test them.

Each constant is the final SELECT of one report, named after it. They share
the common table expressions in ``COMMON``, which restate the data rules (what
a valid play is, which feed row wins, which shows are current) in plain SQL
over the stored tables registered as views under their own names.
"""

from __future__ import annotations

# Shared rules. Hours text: trimmed, digits with an optional point and digits,
# rounded half up to two decimals (only the third decimal matters for that).
COMMON = r"""
valid_plays AS (
  SELECT episode_id, view_date, country,
         CAST(round(CAST(regexp_extract(trim(view_hours), '^([0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2)
              AS DECIMAL(8,2)) AS view_hours,
         viewer_id, dt, hour, received_ts
  FROM play_events
  WHERE episode_id IS NOT NULL AND country IS NOT NULL
    AND regexp_full_match(coalesce(trim(view_hours), ''), '[0-9]+(\.[0-9]+)?')
),
feed_first AS (
  SELECT * FROM schedule_feed
  QUALIFY row_number() OVER (PARTITION BY dt, id ORDER BY feed_pos) = 1
),
day_broadcasts AS (
  SELECT * FROM feed_first WHERE airdate = strftime(dt, '%Y-%m-%d')
),
episode_map AS (
  SELECT f.id, coalesce(f.show_id, d.show_id) AS show_id, f.airdate, f.airtime FROM (
    SELECT id, _embedded."show".id AS show_id,
           CASE WHEN regexp_full_match(airdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(airdate AS DATE) END AS airdate,
           airtime,
           row_number() OVER (PARTITION BY id ORDER BY dt, feed_pos) AS rn
    FROM schedule_feed) f
  LEFT JOIN dim_episode d ON d.id = f.id
  WHERE f.rn = 1
  UNION ALL
  SELECT id, show_id, airdate, airtime FROM dim_episode
  WHERE id NOT IN (SELECT id FROM schedule_feed)
),
plays_with_show AS (
  SELECT p.episode_id, p.view_date, p.country, p.view_hours, p.viewer_id, p.dt, p.hour, m.show_id
  FROM valid_plays p LEFT JOIN episode_map m ON p.episode_id = m.id
),
known_plays AS (
  SELECT * FROM plays_with_show WHERE show_id IS NOT NULL
),
daily_shows AS (
  SELECT dt, s.id AS id, s.name AS name, s.type AS type, s.language AS language,
         TRY_CAST(s.runtime AS DECIMAL(5,1)) AS runtime,
         CASE WHEN regexp_full_match(s.premiered, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s.premiered AS DATE) END AS premiered,
         CASE WHEN regexp_full_match(s.ended, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s.ended AS DATE) END AS ended,
         coalesce(array_to_string(s.genres, '_'), '') AS genres,
         s._links.self.href AS src_url
  FROM (SELECT dt, feed_pos, _embedded."show" AS s FROM day_broadcasts
        WHERE _embedded."show".id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY dt, _embedded."show".id ORDER BY feed_pos) = 1) x
),
show_types AS (
  SELECT id, code FROM dim_show_type
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM dim_show_type) + row_number() OVER (ORDER BY code) AS id, code
  FROM (SELECT lower(trim(c)) AS k, min(trim(c)) AS code
        FROM (SELECT _embedded."show".type AS c FROM schedule_feed) t
        WHERE c IS NOT NULL AND NOT regexp_full_match(c, '\s*')
        GROUP BY 1) n
  WHERE k NOT IN (SELECT lower(trim(code)) FROM dim_show_type)
),
resolved_shows AS (
  SELECT d.*, t.show_type
  FROM daily_shows d
  LEFT JOIN (SELECT lower(trim(code)) AS k, min(id) AS show_type FROM show_types GROUP BY 1) t
    ON t.k = CASE WHEN NOT regexp_full_match(coalesce(d.type, ''), '\s*') THEN lower(trim(d.type)) END
),
accepted_shows AS (
  SELECT * FROM resolved_shows
  WHERE name IS NOT NULL AND NOT regexp_full_match(name, '\s*') AND length(name) <= 128
    AND src_url IS NOT NULL AND length(src_url) <= 255
    AND coalesce(length(language), 0) <= 32 AND coalesce(length(genres), 0) <= 128
),
current_shows AS (
  SELECT id, name, show_type, language, runtime, premiered, ended, genres, src_url FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC) AS rn FROM accepted_shows) a
  WHERE rn = 1
  UNION ALL
  SELECT id, name, show_type, language, runtime, premiered, ended, genres, src_url FROM dim_show
  WHERE id NOT IN (SELECT id FROM accepted_shows)
),
weekly_detail AS (
  SELECT CAST(date_trunc('week', view_date) AS DATE) AS week_start, viewer_id, show_id,
         count(*) AS views, CAST(sum(view_hours) AS DECIMAL(18,2)) AS view_time, max(country) AS country
  FROM known_plays GROUP BY ALL
),
profiles AS (
  SELECT w.week_start, w.viewer_id, max(w.country) AS country, CAST(sum(w.views) AS BIGINT) AS views,
         CAST(sum(w.view_time) AS DECIMAL(18,2)) AS hours, count(*) AS n_shows,
         count(DISTINCT c.language) AS n_languages
  FROM weekly_detail w LEFT JOIN current_shows c ON c.id = w.show_id
  GROUP BY ALL
),
show_viewers AS (
  SELECT w.week_start, w.show_id, p.country, CAST(count(*) AS BIGINT) AS viewer_count,
         CAST(CAST((20 * sum(CAST(w.view_time * 100 AS BIGINT)) + 100 * count(*)) // (200 * count(*)) AS DECIMAL(18,1)) * 0.1
              AS DECIMAL(4,1)) AS mhpv,
         CAST(count_if(w.view_time >= 5) AS BIGINT) AS vch,
         CAST(count_if(w.view_time < 1) AS BIGINT) AS vcl,
         CAST(count_if(p.n_languages >= 2) AS BIGINT) AS vcml,
         CAST(CAST((20 * sum(p.n_shows - 1) + count(*)) // (2 * count(*)) AS DECIMAL(18,1)) * 0.1 AS DECIMAL(4,1)) AS mnsw,
         CAST(count_if(p.n_shows = 1) AS BIGINT) AS vss,
         CAST(count_if(p.n_shows - 1 >= 3) AS BIGINT) AS vms
  FROM weekly_detail w JOIN profiles p USING (week_start, viewer_id)
  GROUP BY ALL
),
daily_episodes AS (
  SELECT dt, id,
         CASE WHEN regexp_full_match(airdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(airdate AS DATE) END AS airdate,
         TRY_CAST(airstamp AS TIMESTAMPTZ) AS airstamp,
         NULLIF(airtime, '') AS airtime, name,
         TRY_CAST(number AS DECIMAL(6,1)) AS ep_num, TRY_CAST(runtime AS DECIMAL(5,1)) AS runtime,
         TRY_CAST(season AS INTEGER) AS season, type AS ep_type, _embedded."show".id AS show_id,
         _links.self.href AS src_url
  FROM day_broadcasts
),
episode_reasons AS (
  SELECT *, list_sort(list_filter([
           CASE WHEN airdate IS NULL THEN 'airdate' END,
           CASE WHEN airstamp IS NULL THEN 'airstamp' END,
           CASE WHEN name IS NULL OR regexp_full_match(name, '\s*') OR length(name) > 128 THEN 'name' END,
           CASE WHEN ep_type IS NULL OR length(ep_type) > 32 THEN 'ep_type' END,
           CASE WHEN season IS NULL OR season < 0 OR season > 65535 THEN 'season' END,
           CASE WHEN show_id IS NULL THEN 'show_id' END,
           CASE WHEN src_url IS NULL OR length(src_url) > 255 THEN 'src_url' END], lambda x: x IS NOT NULL)) AS reasons
  FROM daily_episodes
),
show_reasons AS (
  SELECT *, list_sort(list_filter([
           CASE WHEN name IS NULL OR regexp_full_match(name, '\s*') OR length(name) > 128 THEN 'name' END,
           CASE WHEN src_url IS NULL OR length(src_url) > 255 THEN 'src_url' END,
           CASE WHEN length(language) > 32 THEN 'language' END,
           CASE WHEN length(genres) > 128 THEN 'genres' END], lambda x: x IS NOT NULL)) AS reasons
  FROM daily_shows
),
accepted_episodes AS (
  SELECT * EXCLUDE (reasons) FROM episode_reasons WHERE len(reasons) = 0
),
daily_views_fact AS (
  SELECT view_date AS viewdate, episode_id AS episode, show_id, country, CAST(count(*) AS BIGINT) AS views,
         CAST(round(sum(view_hours), 0) AS BIGINT) AS hours_watched, CAST(sum(view_hours) AS DECIMAL(18,2)) AS view_time
  FROM known_plays GROUP BY ALL
),
show_genres AS (
  SELECT id AS show_id, unnest(list_filter(string_split(genres, '_'), lambda g: g <> '')) AS genre FROM current_shows
)
"""

SCAN_PLAY_EVENTS = "SELECT * FROM valid_plays"

PLAY_EVENT_REJECTS = r"""
SELECT episode_id, view_date, country, view_hours, viewer_id, dt, hour, received_ts,
       CASE WHEN episode_id IS NULL THEN 'no_episode' WHEN country IS NULL THEN 'no_country' ELSE 'bad_hours' END AS reason
FROM play_events
WHERE episode_id IS NULL OR country IS NULL
   OR NOT regexp_full_match(coalesce(trim(view_hours), ''), '[0-9]+(\.[0-9]+)?')
"""

PLAY_EVENT_QUALITY_REPORT = r"""
SELECT dt, hour, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(reason IS NULL) AS BIGINT) AS valid,
       CAST(count_if(coalesce(reason, '') = 'no_episode') AS BIGINT) AS no_episode,
       CAST(count_if(coalesce(reason, '') = 'no_country') AS BIGINT) AS no_country,
       CAST(count_if(coalesce(reason, '') = 'bad_hours') AS BIGINT) AS bad_hours,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM play_events) d WHERE d.dt = t.dt AND d.hour = t.hour) AS BIGINT) AS repeated
FROM (SELECT *, CASE WHEN episode_id IS NULL THEN 'no_episode' WHEN country IS NULL THEN 'no_country'
                     WHEN NOT regexp_full_match(coalesce(trim(view_hours), ''), '[0-9]+(\.[0-9]+)?') THEN 'bad_hours' END AS reason
      FROM play_events) t
GROUP BY dt, hour
"""

LATE_EVENT_REPORT = """
SELECT dt, CAST(dt - view_date AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS rows
FROM play_events GROUP BY ALL
"""

VIEWER_COUNTRY_CONFLICTS = """
SELECT CAST(date_trunc('week', view_date) AS DATE) AS week_start, viewer_id,
       list_sort(list_distinct(list(country))) AS countries,
       CAST(count(DISTINCT country) AS INTEGER) AS n_countries
FROM valid_plays GROUP BY ALL HAVING count(DISTINCT country) >= 2
"""

DAILY_ACTIVE_VIEWERS = """
SELECT view_date, country, CAST(count(DISTINCT viewer_id) AS BIGINT) AS viewers, CAST(count(*) AS BIGINT) AS plays
FROM valid_plays GROUP BY ALL
"""

VIEW_STATS_HOURLY = """
SELECT dt, hour, view_date AS date, episode_id AS episode, country,
       CAST(count(*) AS BIGINT) AS views, CAST(sum(view_hours) AS DECIMAL(18,2)) AS view_time
FROM valid_plays GROUP BY ALL
"""

USER_SHOW_HOURLY = """
SELECT p.dt, p.hour, p.view_date AS date, p.viewer_id AS "user", l.show_id AS show,
       CAST(count(*) AS BIGINT) AS views, CAST(sum(p.view_hours) AS DECIMAL(18,2)) AS view_time, max(p.country) AS country
FROM valid_plays p
LEFT JOIN (SELECT dt, id, _embedded."show".id AS show_id FROM day_broadcasts) l ON l.dt = p.dt AND l.id = p.episode_id
GROUP BY ALL
"""

PLAYS_WITH_SHOW = "SELECT * FROM plays_with_show"

DAILY_VIEWS = """
SELECT view_date AS viewdate, episode_id AS episode, show_id, country, CAST(count(*) AS BIGINT) AS views,
       CAST(round(sum(view_hours), 0) AS BIGINT) AS hours_watched, CAST(sum(view_hours) AS DECIMAL(18,2)) AS view_time
FROM known_plays GROUP BY ALL
"""

EPISODES_PER_DAY = "SELECT dt, airdate, CAST(count(*) AS BIGINT) AS n_rows FROM schedule_feed GROUP BY ALL"

FILTER_AIRDATE = """
SELECT dt, feed_pos, id, name, airdate FROM schedule_feed WHERE airdate = strftime(dt, '%Y-%m-%d')
"""

DEDUP_EPISODES = "SELECT dt, id, feed_pos, name FROM feed_first"

DEDUP_SHOWS = """
SELECT dt, _embedded."show".id AS show_id, feed_pos, _embedded."show".name AS name, _embedded."show".type AS type
FROM feed_first WHERE _embedded."show".id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dt, _embedded."show".id ORDER BY feed_pos) = 1
"""

SHOW_LOOKUP = """
SELECT dt, id, _embedded."show".id AS show, _embedded."show".language AS lang FROM day_broadcasts
"""

NORMALIZE_SHOWS = "SELECT * FROM daily_shows"

EXTRACT_SHOW_TYPES = "SELECT * FROM show_types"

RESOLVE_SHOW_TYPE = "SELECT dt, id, show_type FROM resolved_shows"

UPSERT_DIMENSION = "SELECT * FROM current_shows"

MERGE_SHOWS = """
SELECT * FROM dim_show
UNION ALL
SELECT id, name, show_type, language, runtime, premiered, ended, genres, src_url FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt) AS rn FROM accepted_shows) a
WHERE rn = 1 AND id NOT IN (SELECT id FROM dim_show)
"""

USER_SHOW_WEEKLY = "SELECT week_start, viewer_id, show_id, views, view_time FROM weekly_detail"

VIEWER_PROFILES = "SELECT * FROM profiles"

SHOW_VIEWERS = "SELECT * FROM show_viewers"

ENGAGEMENT_SUMMARY = """
SELECT week_start, country, CAST(count(*) AS BIGINT) AS active_viewers,
       sum(views) / count(*) AS views_per_viewer, CAST(sum(hours) AS DOUBLE) / count(*) AS hours_per_viewer,
       sum(n_shows) / count(*) AS shows_per_viewer
FROM profiles GROUP BY ALL
"""

MULTILINGUAL_FAVOURITES = """
SELECT week_start, show_id, multilingual_viewers, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY multilingual_viewers DESC, show_id) AS rank FROM (
    SELECT week_start, show_id, CAST(sum(vcml) AS BIGINT) AS multilingual_viewers
    FROM show_viewers GROUP BY ALL) a) r
WHERE rank <= 10
"""

SMALL_LOYAL_SHOWS = """
WITH per AS (
  SELECT week_start, show_id, CAST(sum(viewer_count) AS BIGINT) AS reach,
         CAST(sum(vch) AS DOUBLE) / sum(viewer_count) AS heavy_share
  FROM show_viewers GROUP BY ALL),
med AS (SELECT week_start, median(reach) AS m_reach, median(heavy_share) AS m_share FROM per GROUP BY ALL)
SELECT p.week_start, p.show_id, p.reach, p.heavy_share FROM per p JOIN med m USING (week_start)
WHERE p.reach < m.m_reach AND p.heavy_share > m.m_share
"""

GENRE_HOURS_BY_COUNTRY = """
SELECT country, genre, hours, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY hours DESC, genre) AS rank FROM (
    SELECT country, genre, CAST(sum(view_hours) AS DECIMAL(18,2)) AS hours
    FROM (SELECT p.country, p.view_hours, unnest(list_filter(string_split(c.genres, '_'), lambda g: g <> '')) AS genre
          FROM known_plays p JOIN current_shows c ON c.id = p.show_id) e
    GROUP BY ALL) a) r
WHERE rank <= 5
"""

BINGE_RATE = """
SELECT show_id, CAST(count(*) AS BIGINT) AS viewer_days, CAST(count_if(n >= 3) AS BIGINT) AS binge_days,
       count_if(n >= 3) / count(*) AS binge_rate
FROM (SELECT show_id, viewer_id, view_date, count(DISTINCT episode_id) AS n FROM known_plays GROUP BY ALL) d
GROUP BY ALL
"""

SHOW_PERIOD_REACH = """
SELECT show_id, CAST(count(DISTINCT viewer_id) AS BIGINT) AS viewers, CAST(count(*) AS BIGINT) AS views,
       CAST(sum(view_hours) AS DECIMAL(18,2)) AS hours
FROM known_plays GROUP BY ALL
"""

UNKNOWN_EPISODE_PLAYS = """
SELECT view_date, CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT episode_id) AS BIGINT) AS episodes,
       CAST(sum(view_hours) AS DECIMAL(18,2)) AS hours
FROM plays_with_show WHERE show_id IS NULL GROUP BY ALL
"""

CATCH_UP_SHARE = """
SELECT p.show_id,
       CAST(count_if(p.view_date - m.airdate = 0) AS BIGINT) AS live,
       CAST(count_if(p.view_date - m.airdate BETWEEN 1 AND 7) AS BIGINT) AS week,
       CAST(count_if(p.view_date - m.airdate > 7) AS BIGINT) AS later,
       CAST(count_if(p.view_date - m.airdate < 0) AS BIGINT) AS early,
       CAST(count_if(m.airdate IS NULL) AS BIGINT) AS undated
FROM known_plays p LEFT JOIN episode_map m ON m.id = p.episode_id
GROUP BY ALL
"""

TOP_SHOWS_BY_COUNTRY = """
SELECT week_start, country, show_id, hours, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start, country ORDER BY hours DESC, show_id) AS rank FROM (
    SELECT CAST(date_trunc('week', view_date) AS DATE) AS week_start, country, show_id,
           CAST(sum(view_hours) AS DECIMAL(18,2)) AS hours
    FROM known_plays GROUP BY ALL) a) r
WHERE rank <= 10
"""

LANGUAGE_HOURS_BY_COUNTRY = """
SELECT country, language, views, hours, CAST(hours AS DOUBLE) / sum(hours) OVER (PARTITION BY country) AS share FROM (
  SELECT p.country, coalesce(c.language, 'unknown') AS language, CAST(count(*) AS BIGINT) AS views,
         CAST(sum(p.view_hours) AS DECIMAL(18,2)) AS hours
  FROM known_plays p LEFT JOIN current_shows c ON c.id = p.show_id
  GROUP BY ALL) l
"""

SHOW_RETENTION = """
WITH w AS (SELECT DISTINCT show_id, week_start, viewer_id FROM weekly_detail)
SELECT a.show_id, a.week_start, CAST(count(*) AS BIGINT) AS viewers, CAST(count(b.viewer_id) AS BIGINT) AS returning,
       count(b.viewer_id) / count(*) AS rate
FROM w a LEFT JOIN w b ON b.show_id = a.show_id AND b.viewer_id = a.viewer_id AND b.week_start = a.week_start + 7
WHERE a.week_start < (SELECT max(week_start) FROM weekly_detail)
GROUP BY ALL
"""

VIEWER_RETENTION_COHORTS = """
WITH a AS (SELECT DISTINCT CAST(date_trunc('week', view_date) AS DATE) AS week_start, viewer_id FROM valid_plays),
c AS (SELECT viewer_id, min(week_start) AS cohort_week FROM a GROUP BY ALL),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT c.cohort_week, a.week_start, CAST(count(*) AS BIGINT) AS active, CAST(s.cohort_size AS BIGINT) AS cohort_size
FROM a JOIN c USING (viewer_id) JOIN s USING (cohort_week)
GROUP BY ALL
"""


SCAN_SCHEDULE_JSON = r"""
SELECT dt, feed_pos, id, name, season, number, type AS ep_type,
       CASE WHEN regexp_full_match(airdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(airdate AS DATE) END AS airdate,
       NULLIF(airtime, '') AS airtime, TRY_CAST(airstamp AS TIMESTAMPTZ) AS airstamp, runtime,
       _links.self.href AS src_url, _embedded."show".id AS show_id, _embedded."show".name AS show_name,
       _embedded."show".type AS show_type, _embedded."show".language AS show_language,
       _embedded."show".genres AS show_genres,
       CASE WHEN regexp_full_match(_embedded."show".premiered, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(_embedded."show".premiered AS DATE) END AS show_premiered,
       CASE WHEN regexp_full_match(_embedded."show".ended, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(_embedded."show".ended AS DATE) END AS show_ended,
       _embedded."show"._links.self.href AS show_src_url
FROM schedule_feed
"""

NORMALIZE_EPISODES = "SELECT * FROM daily_episodes"

CONFORM_DIMENSION = """
SELECT 'show' AS entity, dt, id, reasons FROM show_reasons WHERE len(reasons) > 0
UNION ALL
SELECT 'episode' AS entity, dt, id, reasons FROM episode_reasons WHERE len(reasons) > 0
"""

MERGE_EPISODES = """
SELECT * FROM dim_episode
UNION ALL
SELECT id, airdate, airstamp, airtime, name, ep_num, runtime, season, ep_type, show_id, src_url FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt) AS rn FROM accepted_episodes) a
WHERE rn = 1 AND id NOT IN (SELECT id FROM dim_episode)
"""

GENRE_BY_DAYPART = r"""
SELECT p.country, g.genre,
       CASE WHEN h IS NULL THEN 'unknown' WHEN h BETWEEN 5 AND 11 THEN 'morning' WHEN h BETWEEN 12 AND 16 THEN 'afternoon'
            WHEN h BETWEEN 17 AND 22 THEN 'evening' ELSE 'night' END AS daypart,
       CAST(count(*) AS BIGINT) AS views, CAST(sum(p.view_hours) AS DECIMAL(18,2)) AS hours
FROM (SELECT k.*, CASE WHEN regexp_matches(m.airtime, '^[0-9]{1,2}:') THEN TRY_CAST(split_part(m.airtime, ':', 1) AS INTEGER) END AS h
      FROM known_plays k LEFT JOIN episode_map m ON m.id = k.episode_id) p
JOIN show_genres g ON g.show_id = p.show_id
GROUP BY ALL
"""

POPULARITY_AFTER_END = """
SELECT show_id, ended, hours_before, hours_after,
       CASE WHEN hours_before <> 0 THEN CAST(hours_after AS DOUBLE) / CAST(hours_before AS DOUBLE) END AS ratio
FROM (
  SELECT c.id AS show_id, c.ended,
         CAST(coalesce(sum(p.view_hours) FILTER (WHERE p.view_date BETWEEN c.ended - 13 AND c.ended), 0) AS DECIMAL(18,2)) AS hours_before,
         CAST(coalesce(sum(p.view_hours) FILTER (WHERE p.view_date BETWEEN c.ended + 1 AND c.ended + 14), 0) AS DECIMAL(18,2)) AS hours_after
  FROM current_shows c LEFT JOIN known_plays p ON p.show_id = c.id
  WHERE c.ended IS NOT NULL
  GROUP BY ALL) x
"""

REGIONAL_HITS = """
WITH pc AS (SELECT show_id, country, CAST(sum(view_time) AS DECIMAL(18,2)) AS country_hours FROM daily_views_fact GROUP BY ALL),
ps AS (SELECT show_id, sum(country_hours) AS hours FROM pc GROUP BY ALL),
g AS (SELECT show_id, row_number() OVER (ORDER BY hours DESC, show_id) AS global_rank FROM ps),
l AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY country_hours DESC, show_id) AS country_rank FROM pc)
SELECT l.show_id, l.country, CAST(l.country_rank AS INTEGER) AS country_rank, CAST(g.global_rank AS INTEGER) AS global_rank,
       l.country_hours
FROM l JOIN g USING (show_id) WHERE l.country_rank <= 10 AND g.global_rank > 10
"""

CANCELLATION_IMPACT = """
WITH weeks AS (SELECT DISTINCT week_start FROM show_viewers),
grid AS (SELECT w.week_start, c.id AS show_id FROM weeks w CROSS JOIN (SELECT DISTINCT id FROM current_shows) c),
h AS (SELECT week_start, show_id, sum(view_time) AS hours FROM weekly_detail GROUP BY ALL),
r AS (SELECT week_start, show_id, sum(viewer_count) AS viewers, sum(vss) AS sole FROM show_viewers GROUP BY ALL)
SELECT g.week_start, g.show_id, CAST(coalesce(h.hours, 0) AS DECIMAL(18,2)) AS hours,
       CAST(coalesce(r.viewers, 0) AS BIGINT) AS viewers, CAST(coalesce(r.sole, 0) AS BIGINT) AS sole_viewers
FROM grid g LEFT JOIN h USING (week_start, show_id) LEFT JOIN r USING (week_start, show_id)
"""

SHOW_WEEKLY_TREND = """
WITH weeks AS (SELECT DISTINCT week_start FROM weekly_detail),
shows AS (SELECT DISTINCT show_id FROM weekly_detail),
h AS (SELECT show_id, week_start, sum(view_time) AS hours FROM weekly_detail GROUP BY ALL),
f AS (SELECT s.show_id, w.week_start, CAST(coalesce(h.hours, 0) AS DECIMAL(18,2)) AS hours
      FROM shows s CROSS JOIN weeks w LEFT JOIN h USING (show_id, week_start))
SELECT a.show_id, a.week_start, a.hours, b.hours AS prev_hours,
       CASE WHEN b.hours <> 0 THEN CAST(a.hours - b.hours AS DOUBLE) / CAST(b.hours AS DOUBLE) END AS change
FROM f a LEFT JOIN f b ON b.show_id = a.show_id AND b.week_start = a.week_start - 7
"""

NETWORK_HOURS_BY_COUNTRY = """
WITH net AS (
  SELECT show_id, network_id, network_name FROM (
    SELECT _embedded."show".id AS show_id, _embedded."show".network.id AS network_id,
           _embedded."show".network.name AS network_name,
           row_number() OVER (PARTITION BY _embedded."show".id ORDER BY dt DESC, feed_pos) AS rn
    FROM schedule_feed WHERE _embedded."show".id IS NOT NULL) x
  WHERE rn = 1)
SELECT n.network_id, CASE WHEN n.network_id IS NOT NULL THEN n.network_name END AS network_name, p.country,
       CAST(count(*) AS BIGINT) AS views, CAST(sum(p.view_hours) AS DECIMAL(18,2)) AS hours,
       CAST(count(DISTINCT p.viewer_id) AS BIGINT) AS viewers
FROM known_plays p LEFT JOIN net n ON n.show_id = p.show_id
GROUP BY ALL
"""

SHOW_HISTORY = """
WITH per AS (
  SELECT s.id AS show_id, dt, s.name AS name, s.type AS type, s.language AS language, s.genres AS genres,
         s.status AS status, s.runtime AS runtime, s.premiered AS premiered, s.ended AS ended
  FROM (SELECT dt, feed_pos, _embedded."show" AS s FROM schedule_feed WHERE _embedded."show".id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY _embedded."show".id, dt ORDER BY feed_pos) = 1) x),
marked AS (
  SELECT *, {'a': name, 'b': type, 'c': language, 'd': genres, 'e': status, 'f': runtime, 'g': premiered, 'h': ended}
            IS DISTINCT FROM lag({'a': name, 'b': type, 'c': language, 'd': genres, 'e': status, 'f': runtime,
                                  'g': premiered, 'h': ended}) OVER (PARTITION BY show_id ORDER BY dt) AS changed,
         row_number() OVER (PARTITION BY show_id ORDER BY dt) AS n
  FROM per)
SELECT show_id, dt AS valid_from, lead(dt) OVER (PARTITION BY show_id ORDER BY dt) AS valid_to,
       name, type, language, genres, status, runtime, premiered, ended
FROM marked WHERE changed OR n = 1
"""

FEED_SNAPSHOT_DIFF = """
WITH b AS (SELECT dt, id, name, airdate, airtime, airstamp, _embedded."show".id AS show_id FROM feed_first),
d AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt FROM (SELECT DISTINCT dt FROM b) x),
cur AS (SELECT b.* FROM b JOIN d USING (dt) WHERE d.prev_dt IS NOT NULL),
old AS (SELECT d.dt AS dt, b.id, b.name, b.airdate, b.airtime, b.airstamp, b.show_id FROM b JOIN d ON b.dt = d.prev_dt),
pairs AS (SELECT coalesce(c.dt, o.dt) AS dt, c.id AS cid, o.id AS oid,
                 (c.name IS DISTINCT FROM o.name OR c.airdate IS DISTINCT FROM o.airdate OR c.airtime IS DISTINCT FROM o.airtime
                  OR c.airstamp IS DISTINCT FROM o.airstamp OR c.show_id IS DISTINCT FROM o.show_id) AS differs
          FROM cur c FULL JOIN old o ON c.dt = o.dt AND c.id = o.id)
SELECT p.dt, d.prev_dt,
       CAST(count(*) FILTER (WHERE oid IS NULL) AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE cid IS NULL) AS BIGINT) AS dropped,
       CAST(count(*) FILTER (WHERE cid IS NOT NULL AND oid IS NOT NULL AND differs) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE cid IS NOT NULL AND oid IS NOT NULL) AS BIGINT) AS kept
FROM pairs p JOIN d USING (dt)
GROUP BY ALL
"""

SHOW_AUDIENCE_OVERLAP = """
WITH a AS (SELECT DISTINCT week_start, show_id, viewer_id FROM weekly_detail),
n AS (SELECT week_start, show_id, count(*) AS n FROM a GROUP BY ALL),
s AS (SELECT x.week_start, x.show_id AS show_a, y.show_id AS show_b, count(*) AS shared
      FROM a x JOIN a y ON x.week_start = y.week_start AND x.viewer_id = y.viewer_id AND x.show_id < y.show_id
      GROUP BY ALL)
SELECT s.week_start, s.show_a, s.show_b, CAST(s.shared AS BIGINT) AS shared, CAST(na.n AS BIGINT) AS viewers_a,
       CAST(nb.n AS BIGINT) AS viewers_b, s.shared / (na.n + nb.n - s.shared) AS jaccard
FROM s JOIN n na ON na.week_start = s.week_start AND na.show_id = s.show_a
       JOIN n nb ON nb.week_start = s.week_start AND nb.show_id = s.show_b
"""

ALL_DAYS_DIMENSION_JOB = r"""
SELECT id,
       CASE WHEN regexp_full_match(airdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(airdate AS DATE) END AS airdate,
       TRY_CAST(airstamp AS TIMESTAMPTZ) AS airstamp, NULLIF(airtime, '') AS airtime, name,
       TRY_CAST(number AS DECIMAL(6,1)) AS ep_num, TRY_CAST(runtime AS DECIMAL(5,1)) AS runtime,
       TRY_CAST(season AS INTEGER) AS season, type AS ep_type, _embedded."show".id AS show_id, _links.self.href AS src_url
FROM schedule_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt, feed_pos) = 1
"""

DAILY_DIMENSION_JOB = """
SELECT 'show_lookup' AS output, dt, CAST(count(*) AS BIGINT) AS rows FROM day_broadcasts GROUP BY ALL
UNION ALL
SELECT 'episodes' AS output, dt, CAST(count(*) AS BIGINT) AS rows FROM daily_episodes GROUP BY ALL
UNION ALL
SELECT 'shows' AS output, dt, CAST(count(*) AS BIGINT) AS rows FROM daily_shows GROUP BY ALL
"""

LOAD_DIMENSIONS_JOB = r"""
WITH ok_shows AS (SELECT * FROM show_reasons WHERE len(reasons) = 0),
new_types AS (
  SELECT DISTINCT lower(trim(type)) AS k FROM ok_shows
  WHERE type IS NOT NULL AND NOT regexp_full_match(type, '\s*')
    AND lower(trim(type)) NOT IN (SELECT lower(trim(code)) FROM dim_show_type)),
new_shows AS (SELECT DISTINCT id FROM ok_shows WHERE id NOT IN (SELECT id FROM dim_show)),
new_eps AS (SELECT DISTINCT id FROM accepted_episodes WHERE id NOT IN (SELECT id FROM dim_episode))
SELECT 'show_types' AS mart_table, CAST((SELECT count(*) FROM dim_show_type) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM new_types) AS BIGINT) AS rows_added,
       CAST((SELECT count(*) FROM dim_show_type) + (SELECT count(*) FROM new_types) AS BIGINT) AS rows_after,
       CAST(0 AS BIGINT) AS rejected
UNION ALL
SELECT 'shows', CAST((SELECT count(*) FROM dim_show) AS BIGINT), CAST((SELECT count(*) FROM new_shows) AS BIGINT),
       CAST((SELECT count(*) FROM dim_show) + (SELECT count(*) FROM new_shows) AS BIGINT),
       CAST((SELECT count(*) FROM show_reasons WHERE len(reasons) > 0) AS BIGINT)
UNION ALL
SELECT 'episodes', CAST((SELECT count(*) FROM dim_episode) AS BIGINT), CAST((SELECT count(*) FROM new_eps) AS BIGINT),
       CAST((SELECT count(*) FROM dim_episode) + (SELECT count(*) FROM new_eps) AS BIGINT),
       CAST((SELECT count(*) FROM episode_reasons WHERE len(reasons) > 0) AS BIGINT)
"""

SHOW_OVERLAP_COMPONENTS = """
WITH RECURSIVE aud AS (SELECT DISTINCT show_id, viewer_id FROM known_plays),
n AS (SELECT show_id, count(*) AS n FROM aud GROUP BY ALL),
pairs AS (SELECT a.show_id AS x, b.show_id AS y, count(*) AS shared
          FROM aud a JOIN aud b ON a.viewer_id = b.viewer_id AND a.show_id < b.show_id GROUP BY ALL),
links AS (SELECT x, y FROM pairs JOIN n nx ON nx.show_id = x JOIN n ny ON ny.show_id = y
          WHERE shared * 5 >= nx.n + ny.n - shared),
edges AS (SELECT x AS a, y AS b FROM links UNION ALL SELECT y, x FROM links UNION ALL SELECT show_id, show_id FROM n),
reach(src, dst) AS (SELECT a, b FROM edges UNION SELECT r.src, e.b FROM reach r JOIN edges e ON e.a = r.dst),
comp AS (SELECT src AS show_id, min(dst) AS component FROM reach GROUP BY ALL)
SELECT show_id, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size FROM comp
"""

VIEWERSHIP_CUBE = """
WITH rows AS (
  SELECT CAST(date_trunc('week', f.viewdate) AS DATE) AS week_start, f.country, coalesce(t.code, 'unknown') AS show_type,
         coalesce(s.language, 'unknown') AS language, f.views, f.view_time
  FROM daily_views_fact f LEFT JOIN current_shows s ON s.id = f.show_id LEFT JOIN show_types t ON t.id = s.show_type)
SELECT concat_ws('+', CASE WHEN grouping(week_start) = 0 THEN 'week_start' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(show_type) = 0 THEN 'show_type' END, CASE WHEN grouping(language) = 0 THEN 'language' END) AS grain,
       week_start, country, show_type, language, CAST(sum(views) AS BIGINT) AS views, CAST(sum(view_time) AS DECIMAL(18,2)) AS hours
FROM rows GROUP BY CUBE (week_start, country, show_type, language)
"""

VIEWING_BY_SHOW_VERSION = f"""
WITH history AS ({SHOW_HISTORY}),
dated AS (
  SELECT p.show_id, h.valid_from, count(*) AS views, sum(p.view_hours) AS hours
  FROM known_plays p LEFT JOIN history h
    ON h.show_id = p.show_id AND p.view_date >= h.valid_from AND (h.valid_to IS NULL OR p.view_date < h.valid_to)
  GROUP BY ALL)
SELECT h.show_id, h.valid_from, h.valid_to, h.name, h.status, CAST(coalesce(d.views, 0) AS BIGINT) AS views,
       CAST(coalesce(d.hours, 0) AS DECIMAL(18,2)) AS hours
FROM history h LEFT JOIN dated d ON d.show_id = h.show_id AND d.valid_from = h.valid_from
UNION ALL
SELECT show_id, NULL, NULL, NULL, NULL, CAST(views AS BIGINT), CAST(hours AS DECIMAL(18,2)) FROM dated WHERE valid_from IS NULL
"""

EPISODE_DROP_OFF = """
WITH listed AS (
  SELECT id, season, number FROM schedule_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt, feed_pos) = 1),
numbered AS (
  SELECT id, CAST(season AS BIGINT) AS season, CAST(number AS DECIMAL(20,1)) AS number FROM listed
  UNION ALL
  SELECT id, CAST(season AS BIGINT), CAST(ep_num AS DECIMAL(20,1)) FROM dim_episode WHERE id NOT IN (SELECT id FROM listed)),
watched AS (
  SELECT DISTINCT p.viewer_id, p.show_id, n.season, n.number FROM known_plays p JOIN numbered n ON n.id = p.episode_id
  WHERE n.season IS NOT NULL AND n.number IS NOT NULL),
sizes AS (
  SELECT show_id, season, number, count(*) AS viewers,
         lead(number) OVER (PARTITION BY show_id, season ORDER BY number) AS next_number
  FROM watched GROUP BY show_id, season, number)
SELECT s.show_id, s.season, s.number, CAST(s.viewers AS BIGINT) AS viewers, s.next_number,
       CASE WHEN s.next_number IS NOT NULL THEN CAST(count(b.viewer_id) AS BIGINT) END AS continued,
       CASE WHEN s.next_number IS NOT NULL THEN count(b.viewer_id) / CAST(s.viewers AS DOUBLE) END AS rate
FROM sizes s
JOIN watched a ON a.show_id = s.show_id AND a.season = s.season AND a.number = s.number
LEFT JOIN watched b ON b.viewer_id = a.viewer_id AND b.show_id = s.show_id AND b.season = s.season AND b.number = s.next_number
GROUP BY s.show_id, s.season, s.number, s.viewers, s.next_number
"""

ENDED_SHOW_SUCCESSORS = """
WITH followers AS (
  SELECT DISTINCT s.id AS ended_show, s.ended, p.viewer_id FROM current_shows s JOIN known_plays p ON p.show_id = s.id
  WHERE p.view_date BETWEEN s.ended - 13 AND s.ended),
moved AS (
  SELECT f.ended_show, p.show_id, coalesce(sum(p.view_hours) FILTER (WHERE p.view_date BETWEEN f.ended - 13 AND f.ended), 0) AS before,
         coalesce(sum(p.view_hours) FILTER (WHERE p.view_date BETWEEN f.ended + 1 AND f.ended + 14), 0) AS after
  FROM followers f JOIN known_plays p ON p.viewer_id = f.viewer_id AND p.show_id <> f.ended_show GROUP BY ALL)
SELECT ended_show AS show_id, show_id AS successor_id,
       CAST(row_number() OVER (PARTITION BY ended_show ORDER BY after - before DESC, show_id) AS INTEGER) AS rank,
       CAST(before AS DECIMAL(18,2)) AS hours_before, CAST(after AS DECIMAL(18,2)) AS hours_after,
       CAST(after - before AS DECIMAL(18,2)) AS gain
FROM moved WHERE after > before QUALIFY rank <= 5
"""

CATALOGUE_CUT_CURVE = """
WITH ids AS (SELECT id AS show_id FROM current_shows WHERE id IS NOT NULL UNION SELECT show_id FROM known_plays),
watched AS (SELECT show_id, sum(view_hours) AS hours, count(DISTINCT viewer_id) AS viewers FROM known_plays GROUP BY ALL),
places AS (
  SELECT i.show_id, coalesce(w.hours, 0) AS hours, coalesce(w.viewers, 0) AS viewers,
         row_number() OVER (ORDER BY coalesce(w.hours, 0), i.show_id) AS step
  FROM ids i LEFT JOIN watched w ON w.show_id = i.show_id),
last_cut AS (
  SELECT p.viewer_id, max(c.step) AS step FROM known_plays p JOIN places c ON c.show_id = p.show_id GROUP BY ALL),
curve AS (SELECT *, (SELECT count(*) FROM last_cut l WHERE l.step = p.step) AS lost FROM places p)
SELECT step, show_id, CAST(hours AS DECIMAL(18,2)) AS hours, CAST(viewers AS BIGINT) AS viewers, CAST(lost AS BIGINT) AS lost,
       CAST(sum(hours) OVER (ORDER BY step) AS DECIMAL(18,2)) AS hours_cut, CAST(sum(lost) OVER (ORDER BY step) AS BIGINT) AS lost_total
FROM curve
"""

RECOMMEND_SHOWS = """
WITH seen AS (SELECT DISTINCT viewer_id, show_id FROM known_plays),
sizes AS (SELECT show_id, count(*) AS n FROM seen GROUP BY ALL),
alike AS (
  SELECT a.show_id AS seen, b.show_id AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS similarity
  FROM seen a JOIN seen b ON a.viewer_id = b.viewer_id AND a.show_id <> b.show_id
  JOIN sizes x ON x.show_id = a.show_id JOIN sizes y ON y.show_id = b.show_id GROUP BY ALL),
scores AS (
  SELECT s.viewer_id, m.other AS show_id, sum(m.similarity) AS score FROM seen s JOIN alike m ON m.seen = s.show_id GROUP BY ALL)
SELECT viewer_id, show_id, score,
       CAST(row_number() OVER (PARTITION BY viewer_id ORDER BY round(score, 9) DESC, show_id) AS INTEGER) AS rank
FROM scores WHERE (viewer_id, show_id) NOT IN (SELECT (viewer_id, show_id) FROM seen) QUALIFY rank <= 10
"""

REPORTS = {
    "scan_play_events": SCAN_PLAY_EVENTS,
    "play_event_rejects": PLAY_EVENT_REJECTS,
    "play_event_quality_report": PLAY_EVENT_QUALITY_REPORT,
    "late_event_report": LATE_EVENT_REPORT,
    "viewer_country_conflicts": VIEWER_COUNTRY_CONFLICTS,
    "daily_active_viewers": DAILY_ACTIVE_VIEWERS,
    "view_stats_hourly": VIEW_STATS_HOURLY,
    "user_show_hourly": USER_SHOW_HOURLY,
    "plays_with_show": PLAYS_WITH_SHOW,
    "daily_views": DAILY_VIEWS,
    "episodes_per_day": EPISODES_PER_DAY,
    "filter_airdate": FILTER_AIRDATE,
    "dedup_episodes": DEDUP_EPISODES,
    "dedup_shows": DEDUP_SHOWS,
    "show_lookup": SHOW_LOOKUP,
    "normalize_shows": NORMALIZE_SHOWS,
    "extract_show_types": EXTRACT_SHOW_TYPES,
    "resolve_show_type": RESOLVE_SHOW_TYPE,
    "upsert_dimension": UPSERT_DIMENSION,
    "merge_shows": MERGE_SHOWS,
    "user_show_weekly": USER_SHOW_WEEKLY,
    "viewer_profiles": VIEWER_PROFILES,
    "show_viewers": SHOW_VIEWERS,
    "engagement_summary": ENGAGEMENT_SUMMARY,
    "multilingual_favourites": MULTILINGUAL_FAVOURITES,
    "small_loyal_shows": SMALL_LOYAL_SHOWS,
    "genre_hours_by_country": GENRE_HOURS_BY_COUNTRY,
    "binge_rate": BINGE_RATE,
    "show_period_reach": SHOW_PERIOD_REACH,
    "unknown_episode_plays": UNKNOWN_EPISODE_PLAYS,
    "catch_up_share": CATCH_UP_SHARE,
    "top_shows_by_country": TOP_SHOWS_BY_COUNTRY,
    "language_hours_by_country": LANGUAGE_HOURS_BY_COUNTRY,
    "show_retention": SHOW_RETENTION,
    "viewer_retention_cohorts": VIEWER_RETENTION_COHORTS,
    "scan_schedule_json": SCAN_SCHEDULE_JSON,
    "normalize_episodes": NORMALIZE_EPISODES,
    "conform_dimension": CONFORM_DIMENSION,
    "merge_episodes": MERGE_EPISODES,
    "genre_by_daypart": GENRE_BY_DAYPART,
    "popularity_after_end": POPULARITY_AFTER_END,
    "regional_hits": REGIONAL_HITS,
    "cancellation_impact": CANCELLATION_IMPACT,
    "show_weekly_trend": SHOW_WEEKLY_TREND,
    "network_hours_by_country": NETWORK_HOURS_BY_COUNTRY,
    "show_history": SHOW_HISTORY,
    "feed_snapshot_diff": FEED_SNAPSHOT_DIFF,
    "show_audience_overlap": SHOW_AUDIENCE_OVERLAP,
    "show_overlap_components": SHOW_OVERLAP_COMPONENTS,
    "viewership_cube": VIEWERSHIP_CUBE,
    "viewing_by_show_version": VIEWING_BY_SHOW_VERSION,
    "episode_drop_off": EPISODE_DROP_OFF,
    "ended_show_successors": ENDED_SHOW_SUCCESSORS,
    "catalogue_cut_curve": CATALOGUE_CUT_CURVE,
    "recommend_shows": RECOMMEND_SHOWS,
}

# Entry-point jobs whose returned rows equal another query's.
JOBS = {
    "hourly_view_stats_job": VIEW_STATS_HOURLY,
    "hourly_user_show_job": USER_SHOW_HOURLY,
    "weekly_audience_job": SHOW_VIEWERS,
    "period_mart": DAILY_VIEWS,
    "mart_jdbc_roundtrip": MERGE_SHOWS,
    "all_days_dimension_job": ALL_DAYS_DIMENSION_JOB,
    "daily_dimension_job": DAILY_DIMENSION_JOB,
    "load_dimensions_job": LOAD_DIMENSIONS_JOB,
}


# The play stream: each distinct (kpartition, koffset) record parsed from its
# CSV payload, with the first failing rule; receipt date and hour in UTC.
STREAM_RECORDS = r"""
WITH recs AS (
  SELECT kpartition, koffset, received_ts, payload, string_split(coalesce(payload, ''), ',') AS f,
         received_ts AT TIME ZONE 'UTC' AS utc_ts
  FROM (SELECT * FROM play_stream QUALIFY row_number() OVER (PARTITION BY kpartition, koffset ORDER BY received_ts) = 1) d),
parsed AS (
  SELECT *,
         CASE WHEN coalesce(payload, '') = '' THEN 'empty'
              WHEN len(f) <> 5 THEN 'fields'
              WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'episode'
              WHEN NOT regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(f[2] AS DATE) IS NULL THEN 'date'
              WHEN f[3] = '' THEN 'country'
              WHEN NOT regexp_full_match(trim(f[4]), '[0-9]+(\.[0-9]+)?') THEN 'hours'
              WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+') OR TRY_CAST(f[5] AS BIGINT) IS NULL THEN 'viewer'
         END AS reason
  FROM recs),
stream_valid AS (
  SELECT kpartition, koffset, CAST(f[1] AS BIGINT) AS episode_id, CAST(f[2] AS DATE) AS view_date, f[3] AS country,
         CAST(round(CAST(regexp_extract(trim(f[4]), '^([0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) AS DECIMAL(8,2)) AS view_hours,
         CAST(f[5] AS BIGINT) AS viewer_id, CAST(utc_ts AS DATE) AS dt, CAST(hour(utc_ts) AS INTEGER) AS hour, received_ts,
         date_trunc('hour', utc_ts) AS window_start
  FROM parsed WHERE reason IS NULL)
"""

STREAMS = {
}


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for report, job or stream ``name``."""
    if name in STREAMS:
        return STREAM_RECORDS.strip() + "\n" + STREAMS[name].strip()
    body = (REPORTS.get(name) or JOBS[name]).strip()
    if body.upper().startswith("WITH RECURSIVE "):
        return "WITH RECURSIVE " + COMMON.strip() + ",\n" + body[len("WITH RECURSIVE ") :]
    if body.upper().startswith("WITH "):
        return "WITH " + COMMON.strip() + ",\n" + body[5:]
    return "WITH " + COMMON.strip() + "\n" + body


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in [*REPORTS, *JOBS, *STREAMS]}
