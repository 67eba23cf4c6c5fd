"""DuckDB SQL that states what the weather cleaning, the coordinates, the market and state panels and the
weather windows return, used to check the Spark plans.

``PANEL_CTE`` extends the market cleaning with ``weather`` (one row per date, state and district),
``coords`` (one row per market location) and ``panel`` (one row per market row).
"""

from grainlens.plans.sql_feeds import quality_report_sql
from grainlens.plans.sql_market import CLEAN_MARKET_CTE, WS

_DEFAULTS = {"rain": 0.0, "tmean": 25.0, "tmax": 30.0, "tmin": 20.0, "soil": 0.2, "et0": 3.0}

WEATHER_CTES = f""",
weather_days as (
    select w.payload_id, f.fetched_at, w.state, trim(w.district, {WS}) as district, w.latitude, w.longitude,
        case when regexp_full_match(w.daily.time[i], '\\d{{4}}-\\d{{2}}-\\d{{2}}')
             then try_strptime(w.daily.time[i], '%Y-%m-%d')::date end as date,
        coalesce(case when w.daily.precipitation_sum is not null then w.daily.precipitation_sum[i] else w.daily.rain_sum[i] end,
                 {_DEFAULTS['rain']}) as rain,
        coalesce(w.daily.temperature_2m_mean[i], {_DEFAULTS['tmean']}) as tmean,
        coalesce(w.daily.temperature_2m_max[i], {_DEFAULTS['tmax']}) as tmax,
        coalesce(w.daily.temperature_2m_min[i], {_DEFAULTS['tmin']}) as tmin,
        coalesce(w.daily.soil_moisture_0_to_7cm_mean[i], {_DEFAULTS['soil']}) as soil,
        coalesce(w.daily.et0_fao_evapotranspiration[i], {_DEFAULTS['et0']}) as et0
    from weather_payloads w
    left join fetch_log f using (fetch_id),
    unnest(generate_series(1, len(w.daily.time))) as g(i)
    where w.daily is not null and w.daily.time is not null
),
weather_latest as (
    select date, state, lower(district) as dk,
        arg_max(struct_pack(district, latitude, longitude, rain, tmean, tmax, tmin, soil, et0),
                struct_pack(fetched_at, payload_id)) as r
    from weather_days where date is not null
    group by 1, 2, 3
),
weather as (
    select date, state, r.district as district, r.latitude as latitude, r.longitude as longitude,
        r.rain as rainfall_mm, case when month(date) between 6 and 9 then 12.0 else 1.5 end::double as normal_daily_rainfall_mm,
        (r.rain - case when month(date) between 6 and 9 then 12.0 else 1.5 end)
            / case when month(date) between 6 and 9 then 12.0 else 1.5 end * 100 as rainfall_deviation_percent,
        r.tmean as temperature_mean_c, r.tmax as temperature_max_c, r.tmin as temperature_min_c,
        r.soil as soil_moisture, r.et0 as evapotranspiration,
        'Weather archive feed' as primary_source, 'Derived' as data_status,
        r.rain < 0 or r.tmean < -10 or r.tmean > 55 as is_suspicious
    from weather_latest
),
cache_fix as (
    select lower(trim(state, {WS})) as sk, lower(trim(district, {WS})) as dk,
        arg_max(struct_pack(latitude, longitude), cached_at) as c
    from location_cache where latitude is not null and longitude is not null
    group by 1, 2
),
coords as (
    select l.state, l.district,
        case when c.c is not null then c.c.latitude when sp.centre_latitude is not null and sp.centre_longitude is not null
             then sp.centre_latitude else 22.5937 end as latitude,
        case when c.c is not null then c.c.longitude when sp.centre_latitude is not null and sp.centre_longitude is not null
             then sp.centre_longitude else 78.9629 end as longitude,
        case when c.c is not null then 'district' when sp.centre_latitude is not null and sp.centre_longitude is not null
             then 'state' else 'national' end as level
    from (select distinct state, district from market) l
    left join cache_fix c on c.sk = lower(trim(l.state, {WS})) and c.dk = lower(trim(l.district, {WS}))
    left join state_profile sp on sp.state = l.state
),
panel as (
    select m.date, m.state, m.district, m.market, m.price_rs_per_qtl, m.arrival_mt,
        case when w.latitude is not null and w.longitude is not null then w.latitude else c.latitude end as latitude,
        case when w.latitude is not null and w.longitude is not null then w.longitude else c.longitude end as longitude,
        w.rainfall_mm, w.rainfall_deviation_percent, w.temperature_mean_c, w.soil_moisture, w.evapotranspiration
    from market m
    left join weather w on w.date = m.date and w.state = m.state and lower(trim(w.district, {WS})) = lower(trim(m.district, {WS}))
    left join coords c on c.state = m.state and c.district = m.district
),
district_days as (
    select state, district, date, max(rainfall_mm) as rain, max(rainfall_deviation_percent) as dev,
        max(temperature_mean_c) as tmean, max(soil_moisture) as soil, max(evapotranspiration) as et0
    from panel group by 1, 2, 3
),
district_windows as (
    select state, district, date,
        sum(rain) over (partition by state, district order by date rows between 7 preceding and 1 preceding) as rainfall_7d,
        sum(rain) over (partition by state, district order by date rows between 30 preceding and 1 preceding) as rainfall_30d,
        sum(rain) over (partition by state, district order by date rows between 90 preceding and 1 preceding) as rainfall_90d,
        avg(tmean) over (partition by state, district order by date rows between 7 preceding and 1 preceding) as temperature_mean_7d,
        avg(tmean) over (partition by state, district order by date rows between 30 preceding and 1 preceding) as temperature_mean_30d,
        avg(soil) over (partition by state, district order by date rows between 7 preceding and 1 preceding) as soil_moisture_7d,
        avg(soil) over (partition by state, district order by date rows between 30 preceding and 1 preceding) as soil_moisture_30d,
        avg(et0) over (partition by state, district order by date rows between 7 preceding and 1 preceding) as evapotranspiration_7d,
        avg(et0) over (partition by state, district order by date rows between 30 preceding and 1 preceding) as evapotranspiration_30d,
        coalesce(avg(dev) over (partition by state, district order by date rows between 30 preceding and 1 preceding), 0)
            as rainfall_deviation_30d
    from district_days
),
panel_windows as (
    select p.date, p.state, p.district, p.market, d.* exclude (date, state, district)
    from panel p join district_windows d using (state, district, date)
)"""

PANEL_CTE = CLEAN_MARKET_CTE.rstrip() + WEATHER_CTES

CLEAN_WEATHER_SQL = PANEL_CTE + "\nselect * from weather"

RESOLVE_COORDINATES_SQL = PANEL_CTE + "\nselect * from coords"

MARKET_PANEL_SQL = PANEL_CTE + "\nselect * from panel"

STATE_WEATHER_SQL = PANEL_CTE + """
select date, state, avg(rainfall_mm) as rainfall_mm, avg(rainfall_deviation_percent) as rainfall_deviation_percent,
    avg(temperature_mean_c) as temperature_mean_c, avg(soil_moisture) as soil_moisture, avg(evapotranspiration) as evapotranspiration
from weather group by date, state"""

STATE_PANEL_SQL = PANEL_CTE + """,
sd as (select date, state, avg(price_rs_per_qtl) as price_rs_per_qtl, coalesce(sum(arrival_mt), 0) as arrival_mt
       from market group by 1, 2),
sw as (select date, state, avg(rainfall_mm) as rainfall_mm, avg(rainfall_deviation_percent) as rainfall_deviation_percent,
       avg(temperature_mean_c) as temperature_mean_c, avg(soil_moisture) as soil_moisture, avg(evapotranspiration) as evapotranspiration
       from weather group by 1, 2)
select sd.date, sd.state, 'State-Average' as district, 'State-Aggregate' as market, sd.price_rs_per_qtl, sd.arrival_mt,
    sw.rainfall_mm, sw.rainfall_deviation_percent, sw.temperature_mean_c, sw.soil_moisture, sw.evapotranspiration
from sd left join sw using (date, state)"""

RAINFALL_TOTALS_SQL = PANEL_CTE + """
select date, state, district, market, rainfall_7d, rainfall_30d, rainfall_90d from panel_windows"""

WEATHER_MEANS_SQL = PANEL_CTE + """
select date, state, district, market, temperature_mean_7d, temperature_mean_30d, soil_moisture_7d, soil_moisture_30d,
    evapotranspiration_7d, evapotranspiration_30d
from panel_windows"""

RAINFALL_DEVIATION_SQL = PANEL_CTE + """
select date, state, district, market, rainfall_deviation_30d from panel_windows"""

GEOCODE_LOCATIONS_SQL = CLEAN_MARKET_CTE.rstrip() + f""",
geo_locs as (select distinct state, district from market),
cache_hit as (
    select lower(trim(state, {WS})) as sk, lower(trim(district, {WS})) as dk,
        arg_min(struct_pack(latitude, longitude, geocoding_name, geocoding_status), cached_at) as c
    from location_cache where geocoding_status in ('Success', 'Not_Found') group by 1, 2
),
replies as (
    select lower(trim(state, {WS})) as sk, lower(trim(district, {WS})) as dk,
        arg_max_null(list_filter(results, lambda x: x.country_code = 'IN' or x.country = 'India')[1],
                     struct_pack(requested_at, response_id)) as g
    from geocoder_responses group by 1, 2
)
select l.state, l.district,
    case when c.c is not null then c.c.latitude when r.g is not null then r.g.latitude end as latitude,
    case when c.c is not null then c.c.longitude when r.g is not null then r.g.longitude end as longitude,
    case when c.c is not null then c.c.geocoding_name when r.g is not null then r.g.name end as geocoding_name,
    case when c.c is not null then c.c.geocoding_status when r.g is not null then 'Success' else 'Not_Found' end as geocoding_status,
    case when c.c is not null then 'cache' else 'geocoder' end as source
from geo_locs l
left join cache_hit c on c.sk = lower(trim(l.state, {WS})) and c.dk = lower(trim(l.district, {WS}))
left join replies r on r.sk = lower(trim(l.state, {WS})) and r.dk = lower(trim(l.district, {WS}))"""

QUALITY_REPORT_SQL = quality_report_sql(PANEL_CTE)
