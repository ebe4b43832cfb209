spot_rows AS (
  SELECT ts, price_area, spot_price_dkk_mwh, fetched_at, load_id, record_no FROM (
    SELECT try_strptime(substr(HourUTC, 1, 19), '%Y-%m-%dT%H:%M:%S') AS ts, PriceArea AS price_area,
           SpotPriceDKK AS spot_price_dkk_mwh, timezone('UTC', fetched_at) AS fetched_at, load_id, record_no,
           0 AS side
    FROM spot_price_feed
    UNION ALL
    SELECT try_strptime(substr(TimeUTC, 1, 19), '%Y-%m-%dT%H:%M:%S'), PriceArea, DayAheadPriceDKK,
           timezone('UTC', fetched_at), load_id, record_no, 1
    FROM day_ahead_price_feed)
  WHERE ts IS NOT NULL AND price_area IS NOT NULL
    AND ((side = 0 AND ts < TIMESTAMP '2025-10-01 00:00:00') OR (side = 1 AND ts >= TIMESTAMP '2025-10-01 00:00:00'))
),
spot_prices AS (
  SELECT ts, price_area, spot_price_dkk_mwh, spot_price_dkk_mwh / 1000.0 * 1.25 AS price_dkk_kwh, created_at
  FROM (SELECT *, min(fetched_at) OVER (PARTITION BY ts, price_area) AS created_at,
               row_number() OVER (PARTITION BY ts, price_area ORDER BY fetched_at DESC, load_id DESC, record_no DESC) AS rn
        FROM spot_rows)
  WHERE rn = 1
),
prices_hourly AS (
  SELECT date_trunc('hour', ts) AS hour, price_area, avg(price_dkk_kwh) AS avg_price,
         avg(spot_price_dkk_mwh) AS avg_spot_mwh
  FROM spot_prices GROUP BY 1, 2
),
prices_daily AS (
  SELECT CAST(ts AS DATE) AS day, price_area, avg(price_dkk_kwh) AS avg_price,
         min(price_dkk_kwh) AS min_price, max(price_dkk_kwh) AS max_price
  FROM spot_prices GROUP BY 1, 2
),
production_rows AS (
  SELECT try_strptime(substr(HourUTC, 1, 19), '%Y-%m-%dT%H:%M:%S') AS ts, PriceArea AS price_area,
         ForecastType AS forecast_type, ForecastDayAhead AS value_mw,
         timezone('UTC', fetched_at) AS fetched_at, load_id, record_no
  FROM production_forecast_feed
),
production_valid AS (
  SELECT * FROM production_rows
  WHERE ts IS NOT NULL AND price_area IS NOT NULL
    AND forecast_type IN ('Onshore Wind', 'Offshore Wind', 'Solar')
),
production_win AS (
  SELECT ts, price_area, fetched_at, load_id,
         min(fetched_at) OVER (PARTITION BY ts, price_area) AS created_at,
         row_number() OVER (PARTITION BY ts, price_area ORDER BY fetched_at DESC, load_id DESC) AS rn
  FROM production_valid
),
production_type_last AS (
  SELECT p.ts, p.price_area, p.forecast_type, p.value_mw,
         row_number() OVER (PARTITION BY p.ts, p.price_area, p.forecast_type ORDER BY p.record_no DESC) AS rn
  FROM production_valid p JOIN (SELECT * FROM production_win WHERE rn = 1) w
    ON p.ts = w.ts AND p.price_area = w.price_area AND p.fetched_at = w.fetched_at AND p.load_id = w.load_id
),
production_forecasts AS (
  SELECT w.ts, w.price_area,
         max(CASE WHEN t.forecast_type = 'Onshore Wind' THEN t.value_mw END) AS wind_onshore_mw,
         max(CASE WHEN t.forecast_type = 'Offshore Wind' THEN t.value_mw END) AS wind_offshore_mw,
         max(CASE WHEN t.forecast_type = 'Solar' THEN t.value_mw END) AS solar_mw,
         min(w.created_at) AS created_at
  FROM (SELECT * FROM production_win WHERE rn = 1) w
  LEFT JOIN (SELECT * FROM production_type_last WHERE rn = 1) t ON t.ts = w.ts AND t.price_area = w.price_area
  GROUP BY w.ts, w.price_area
),
co2_emissions AS (
  SELECT ts, price_area, co2_g_per_kwh, created_at FROM (
    SELECT try_strptime(substr(Minutes5UTC, 1, 19), '%Y-%m-%dT%H:%M:%S') AS ts, PriceArea AS price_area,
           CO2Emission AS co2_g_per_kwh,
           min(timezone('UTC', fetched_at)) OVER (PARTITION BY try_strptime(substr(Minutes5UTC, 1, 19), '%Y-%m-%dT%H:%M:%S'), PriceArea) AS created_at,
           row_number() OVER (PARTITION BY try_strptime(substr(Minutes5UTC, 1, 19), '%Y-%m-%dT%H:%M:%S'), PriceArea
                              ORDER BY fetched_at DESC, load_id DESC, record_no DESC) AS rn
    FROM co2_feed
    WHERE try_strptime(substr(Minutes5UTC, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL AND PriceArea IS NOT NULL)
  WHERE rn = 1
),
co2_daily AS (
  SELECT CAST(ts AS DATE) AS day, price_area, avg(co2_g_per_kwh) AS avg_co2,
         min(co2_g_per_kwh) AS min_co2, max(co2_g_per_kwh) AS max_co2
  FROM co2_emissions GROUP BY 1, 2
),
consumption_rows AS (
  SELECT try_strptime(substr(TimeUTC, 1, 19), '%Y-%m-%dT%H:%M:%S') AS ts, MunicipalityCode AS municipality_code,
         HousingCategory AS housing_category, HeatingCategory AS heating_category,
         ConsumptionkWh AS consumption_kwh, timezone('UTC', fetched_at) AS fetched_at, load_id, record_no
  FROM consumption_feed
),
private_consumption AS (
  SELECT ts, municipality_code, housing_category, heating_category, consumption_kwh, created_at FROM (
    SELECT *, min(fetched_at) OVER (PARTITION BY ts, municipality_code, housing_category, heating_category) AS created_at,
           row_number() OVER (PARTITION BY ts, municipality_code, housing_category, heating_category
                              ORDER BY fetched_at DESC, load_id DESC, record_no DESC) AS rn
    FROM consumption_rows
    WHERE ts IS NOT NULL AND municipality_code IS NOT NULL AND housing_category IS NOT NULL
      AND heating_category IS NOT NULL)
  WHERE rn = 1
),
consumption_daily_municipality AS (
  SELECT CAST(ts AS DATE) AS day, municipality_code, sum(consumption_kwh) AS consumption_kwh
  FROM private_consumption GROUP BY 1, 2
),
consumption_daily_heating AS (
  SELECT CAST(ts AS DATE) AS day, heating_category, sum(consumption_kwh) AS consumption_kwh
  FROM private_consumption GROUP BY 1, 2
),
weather_elements AS (
  SELECT w.payload_id, w.location, w.feed, timezone('UTC', w.fetched_at) AS fetched_at,
         w.requested_start, w.requested_end, u.pos,
         try_strptime(w.hourly.time[u.pos], '%Y-%m-%dT%H:%M') AS ts,
         w.hourly.wind_speed_100m[u.pos] AS wind,
         w.hourly.shortwave_radiation[u.pos] AS radiation,
         w.hourly.temperature_2m[u.pos] AS temperature,
         w.hourly.wind_speed_100m_previous_day1[u.pos] AS wind_prev_day1
  FROM weather_payloads w,
       LATERAL (SELECT unnest(range(1, len(w.hourly.time) + 1)) AS pos) u
  WHERE w.hourly IS NOT NULL
),
weather_forecasts AS (
  SELECT ts, location, wind AS wind_speed_100m_ms, radiation AS shortwave_radiation_wm2,
         temperature AS temperature_2m_c, created_at FROM (
    SELECT *, min(fetched_at) OVER (PARTITION BY ts, location) AS created_at,
           row_number() OVER (PARTITION BY ts, location ORDER BY fetched_at DESC, payload_id DESC, pos DESC) AS rn
    FROM weather_elements
    WHERE wind IS NOT NULL AND ts IS NOT NULL
      AND ((feed = 'archive' AND ts < CAST(CAST(fetched_at AS DATE) - INTERVAL 2 DAY AS TIMESTAMP))
        OR (feed = 'forecast' AND ts >= CAST(requested_start AS TIMESTAMP) AND ts < CAST(requested_end AS TIMESTAMP))))
  WHERE rn = 1
),
weather_previous_run AS (
  SELECT ts, location, wind_prev_day1 AS wind_prev_day1_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY ts, location ORDER BY fetched_at DESC, payload_id DESC, pos DESC) AS rn
    FROM weather_elements
    WHERE feed = 'previous_runs' AND wind_prev_day1 IS NOT NULL AND ts IS NOT NULL
      AND ts >= CAST(requested_start AS TIMESTAMP) AND ts < CAST(requested_end AS TIMESTAMP))
  WHERE rn = 1
),
gas_rows AS (
  SELECT g.fetch_id, timezone('UTC', g.fetched_at) AS fetched_at, u.pos,
         CAST(make_timestamp(g.chart.result[1].timestamp[u.pos] * 1000000) AS DATE) AS date,
         g.chart.result[1].indicators.quote[1].close[u.pos] AS close_eur_mwh
  FROM gas_fetches g,
       LATERAL (SELECT unnest(range(1, len(g.chart.result[1].timestamp) + 1)) AS pos) u
),
gas_prices AS (
  SELECT date, close_eur_mwh, created_at FROM (
    SELECT *, min(fetched_at) OVER (PARTITION BY date) AS created_at,
           row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn
    FROM gas_rows
    WHERE date IS NOT NULL AND close_eur_mwh IS NOT NULL AND date >= DATE '2020-12-01')
  WHERE rn = 1
),
receipts AS (
  SELECT DISTINCT timezone('UTC', ts) AS ts, price_area, model_version, predicted_price,
         timezone('UTC', predicted_at) AS predicted_at
  FROM prediction_receipts
),
latest_predictions AS (
  SELECT price_area, ts, model_version, predicted_price, predicted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY price_area, ts
                                 ORDER BY predicted_at DESC, model_version DESC, predicted_price DESC NULLS LAST) AS rn
    FROM receipts)
  WHERE rn = 1
),
scored_hours AS (
  SELECT l.price_area, l.ts, l.predicted_price, h.avg_price AS actual,
         abs(l.predicted_price - h.avg_price) AS abs_err
  FROM latest_predictions l JOIN prices_hourly h ON h.hour = l.ts AND h.price_area = l.price_area
  WHERE l.predicted_price IS NOT NULL AND h.avg_price IS NOT NULL
)
