"""DuckDB SQL that states what the government-feed cleaners, their joins, the geocoding audit and the
forecast and warning metrics return, used to check the Spark plans.

Tables are expected as views under their own names; the market statements build on
``CLEAN_MARKET_CTE`` and the warning statements on ``PRESSURE_CTE``.
"""

from grainlens.plans.sql_market import (
    CLEAN_MARKET_CTE, MARKET_FIELDS_CTE, PRESSURE_CTE, SPLIT_CASE, STATE_LOOKUP_CTE, VALIDATE_PAYLOADS_SQL, WS, date_sql, title_sql,
)


def _canonical(col: str) -> str:
    return (f"case when nullif(trim({col}, {WS}), '') is null then 'Unknown' "
            f"else coalesce(l.canonical_state, trim({col}, {WS})) end")


def _lookup_join(col: str) -> str:
    return f"left join state_lookup l on l.name_key = lower(trim({col}, {WS}))"


def _flag(*rules: str) -> str:
    return " or ".join(f"coalesce({r}, false)" for r in rules)


_ISO = f"case when regexp_full_match(trim(date, {WS}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') then try_strptime(trim(date, {WS}), '%Y-%m-%d')::date end"

CLEAN_STOCK_SQL = f"""
select d as date, stock_type, rice_stock_mt, buffer_norm_mt,
    rice_stock_mt / nullif(buffer_norm_mt, 0) * 100 as stock_vs_buffer_percent,
    source as primary_source, data_status, {_flag('rice_stock_mt <= 0', 'buffer_norm_mt <= 0')} as is_suspicious
from (select *, {_ISO} as d from stock_records) s
where d is not null"""

_CLEAN_ALLOCATION = f"""
select d as date, {_canonical('a.state')} as state, scheme, rice_allocated_mt, rice_offtake_mt,
    rice_offtake_mt / nullif(rice_allocated_mt, 0) as offtake_to_allocation_ratio,
    source as primary_source, data_status, {_flag('rice_allocated_mt <= 0', 'rice_offtake_mt < 0')} as is_suspicious
from (select *, {_ISO} as d from allocation_records) a
{_lookup_join('a.state')}
where d is not null"""

CLEAN_ALLOCATION_SQL = f"with {STATE_LOOKUP_CTE.strip()}\n" + _CLEAN_ALLOCATION

_CLEAN_PROCUREMENT = f"""
select marketing_year, {_canonical('p.state')} as state, paddy_procured_mt, rice_equivalent_mt, msp_rs_per_qtl,
    paddy_procured_mt * msp_rs_per_qtl * 10 as procurement_value_rs,
    source as primary_source, data_status, {_flag('paddy_procured_mt <= 0', 'msp_rs_per_qtl <= 0')} as is_suspicious
from procurement_records p
{_lookup_join('p.state')}"""

CLEAN_PROCUREMENT_SQL = f"with {STATE_LOOKUP_CTE.strip()}\n" + _CLEAN_PROCUREMENT

CLEAN_MSP_SQL = f"""
select marketing_year, {title_sql(f"trim(paddy_type, {WS})")} as paddy_type, msp_rs_per_qtl, source as primary_source, data_status,
    false as is_suspicious
from msp_records"""

_MARKETING_YEAR = """,
my as (
    select date, state, district, market,
        printf('%d-%02d', year(date - interval 9 month), (year(date - interval 9 month) + 1) % 100) as marketing_year
    from market
)"""

JOIN_SUPPORT_PRICE_SQL = CLEAN_MARKET_CTE.rstrip() + _MARKETING_YEAR + f"""
select my.date, my.state, my.district, my.market, my.marketing_year, m.msp
from my left join (
    select marketing_year, max(msp_rs_per_qtl) as msp from msp_records
    where lower(trim(paddy_type, {WS})) = 'common' group by 1
) m using (marketing_year)"""

JOIN_PROCUREMENT_SQL = CLEAN_MARKET_CTE.rstrip() + _MARKETING_YEAR + f""",
proc as ({_CLEAN_PROCUREMENT})
select my.date, my.state, my.district, my.market, p.q as procurement_quantity
from my left join (
    select marketing_year, state, max(paddy_procured_mt) as q from proc group by 1, 2
) p using (marketing_year, state)"""

JOIN_MONTHLY_STOCK_SQL = CLEAN_MARKET_CTE.rstrip() + f""",
stock as ({CLEAN_STOCK_SQL}),
firsts as (
    select date, arg_max(struct_pack(s := rice_stock_mt, p := stock_vs_buffer_percent), rice_stock_mt) as r
    from stock where stock_type = 'Central Pool Rice' and day(date) = 1 group by date
)
select m.date, m.state, m.district, m.market, f.r.s as government_stock, f.r.p as stock_vs_buffer_percent
from market m left join firsts f on f.date = date_trunc('month', m.date)::date"""

GEOCODE_AUDIT_SQL = f"""
select count(*) as cached, count_if(s) as success, count_if(n and not s) as not_found
from (
    select lower(trim(state, {WS})) as st, lower(trim(district, {WS})) as di,
        bool_or(geocoding_status = 'Success') as s, bool_or(geocoding_status = 'Not_Found') as n
    from location_cache group by 1, 2
)"""

WARNING_METRICS_SQL = PRESSURE_CTE + """,
scored as (
    select case when price_rs_per_qtl = 0 then forecast_7d > 0
            else (forecast_7d - price_rs_per_qtl) / price_rs_per_qtl * 100 >= 3 end as spike,
        (hi or warn) as alarm
    from lvl where split = 'test' and price_rs_per_qtl is not null and forecast_7d is not null
        and not (price_rs_per_qtl = 0 and forecast_7d = 0)
),
counts as (
    select count(*) as rows, count_if(spike and alarm) as tp, count_if(alarm and not spike) as fp,
        count_if(spike and not alarm) as fn, count_if(alarm) as alarms, count_if(spike) as spikes,
        count_if(not spike) as non_spikes
    from scored
),
rates as (
    select *, case when alarms > 0 then tp / alarms else 0 end as p, case when spikes > 0 then tp / spikes else 0 end as r
    from counts
)
select rows, tp as true_positives, fp as false_positives, fn as false_negatives,
    round_even(p, 4) as precision, round_even(r, 4) as recall,
    round_even(case when p + r > 0 then 2 * p * r / (p + r) else 0 end, 4) as f1,
    round_even(case when non_spikes > 0 then fp / non_spikes else 0 end, 4) as false_alarm_rate,
    round_even(case when spikes > 0 then fn / spikes else 0 end, 4) as missed_spike_rate
from rates"""

FORECAST_METRICS_SQL = CLEAN_MARKET_CTE.rstrip() + f""",
targets as (
    select *, {SPLIT_CASE} as split,
        lead(price_rs_per_qtl, 7) over (partition by state, district, market order by date) as t7,
        lead(price_rs_per_qtl, 15) over (partition by state, district, market order by date) as t15,
        lead(price_rs_per_qtl, 30) over (partition by state, district, market order by date) as t30
    from market
),
pairs as (
    select 7 as h, t7 as a, price_rs_per_qtl as p from targets where split = 'test' and t7 is not null and price_rs_per_qtl is not null
    union all
    select 15, t15, price_rs_per_qtl from targets where split = 'test' and t15 is not null and price_rs_per_qtl is not null
    union all
    select 30, t30, price_rs_per_qtl from targets where split = 'test' and t30 is not null and price_rs_per_qtl is not null
),
horizons(h) as (values (7), (15), (30)),
agg as (
    select h, count(a) as n, avg(abs(a - p)) as mae, sqrt(avg((a - p) * (a - p))) as rmse,
        avg(case when abs(a) >= 1e-5 then abs(a - p) / abs(a) * 100 end) as mape,
        avg(case when (abs(a) + abs(p)) / 2 >= 1e-5 then abs(a - p) / ((abs(a) + abs(p)) / 2) * 100 end) as smape,
        avg((a - p) * (a - p)) as mse, var_pop(a) as va
    from horizons left join pairs using (h) group by h
)
select h || 'd' as forecast_horizon, n, round_even(mae, 2) as mae, round_even(rmse, 2) as rmse, round_even(mape, 2) as mape,
    round_even(smape, 2) as smape,
    case when n = 0 then null when va = 0 then 0.0 else round_even(1 - mse / va, 4) end as r2
from agg"""

_EXPORT_DAY = f"regexp_extract(trim(arrival_date, {WS}), '^(\\S+)', 1)"
_EXPORT_DATE = (
    f"coalesce(case when regexp_full_match({_EXPORT_DAY}, '\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}') "
    f"then try_strptime({_EXPORT_DAY}, '%d-%m-%Y')::date end, "
    f"case when regexp_full_match({_EXPORT_DAY}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') then try_strptime({_EXPORT_DAY}, '%d/%m/%Y')::date end, "
    f"case when regexp_full_match({_EXPORT_DAY}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') then try_strptime({_EXPORT_DAY}, '%Y-%m-%d')::date end)"
)


def _first_number(col: str) -> str:
    return f"try_cast(nullif(regexp_extract(replace({col}, ',', ''), '(-?\\d+(?:\\.\\d+)?)', 1), '') as double)"


CLEAN_PRICE_EXPORT_SQL = f"""
select date, state, district, market, avg(price_per_kg) as price_per_kg, coalesce(sum(arrivals_tonnes), 0) as arrivals_tonnes
from (
    select {_EXPORT_DATE} as date,
        {title_sql(f"trim(state, {WS})")} as state, {title_sql(f"trim(district, {WS})")} as district,
        {title_sql(f"trim(market, {WS})")} as market,
        {_first_number('modal_price')} / 100 as price_per_kg, {_first_number('arrivals_tonnes')} as arrivals_tonnes
    from price_export
)
where date is not null and price_per_kg between 10 and 150
group by 1, 2, 3, 4"""

# Non-printable characters deleted from workbook labels: controls, format and private-use characters,
# line and paragraph separators, and every space separator other than the plain space.
_NONPRINT = "[\\p{Cc}\\p{Cf}\\p{Co}\\p{Zl}\\p{Zp}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{202F}\\x{205F}\\x{3000}]"


def _label(i: int) -> str:
    return f"nullif(trim(regexp_replace(regexp_replace(cells[{i + 1}], '{_NONPRINT}', '', 'g'), ' {{2,}}', ' ', 'g'), ' '), '')"


def _sheet_num(i: int) -> str:
    v = f"try_cast(replace(cells[{i + 1}], ',', '') as double)"
    return f"coalesce(case when isnan({v}) or isinf({v}) then null else {v} end, 0.0)"


_YEARS = ["2021-22", "2022-23", "2023-24", "2024-25", "2025-26"]

PRODUCTION_CTE = f"""
with labelled as (
    select file, row_no, cells, {_label(0)} as crop0, {_label(1)} as state0, {_label(2)} as season
    from production_sheet where row_no >= 7
),
filled as (
    select *, last_value(crop0 ignore nulls) over (partition by file order by row_no rows between unbounded preceding and current row) as crop,
        last_value(state0 ignore nulls) over (partition by file order by row_no rows between unbounded preceding and current row) as st
    from labelled
),
kept as (
    select * from filled
    where season is not null and lower(season) <> 'total' and coalesce(lower(st) <> 'all india', true)
),
long as (
    {' union all '.join(
        f"select {title_sql('st')} as state, coalesce({title_sql('crop')}, 'Rice') as crop, {title_sql('season')} as season, "
        f"'{fy}' as financial_year, {_sheet_num(3 + i)} * 100000 as area_ha, {_sheet_num(8 + i)} * 100000 as production_mt, "
        f"{_sheet_num(13 + i)} as yield_kg_ha from kept"
        for i, fy in enumerate(_YEARS))}
),
production as (
    select *, case when financial_year = '2025-26' then 'Advance_Estimate' else 'Final' end as data_status,
        (area_ha <= 0 and production_mt > 0) or area_ha < 0 or production_mt < 0 as is_suspicious
    from long
)"""

CLEAN_PRODUCTION_SQL = PRODUCTION_CTE + "\nselect * from production"

PRODUCTION_BY_YEAR_SQL = PRODUCTION_CTE + """
select financial_year, sum(production_mt) as production_mt from production group by 1"""

PRODUCTION_YOY_SQL = PRODUCTION_CTE + """,
rice as (
    select *, row_number() over (partition by state, season order by financial_year, production_mt, area_ha, yield_kg_ha) as o
    from production where lower(crop) = 'rice'
),
lags as (
    select *, lag(production_mt) over w as pl, lag(area_ha) over w as al, lag(yield_kg_ha) over w as yl
    from rice window w as (partition by state, season order by o)
)
select state, season, financial_year,
    pl as production_lag_1yr, coalesce((production_mt - pl) / nullif(pl, 0), 0) as production_yoy_change,
    al as area_lag_1yr, coalesce((area_ha - al) / nullif(al, 0), 0) as area_yoy_change,
    yl as yield_lag_1yr, coalesce((yield_kg_ha - yl) / nullif(yl, 0), 0) as yield_yoy_change
from lags"""

# Output columns of each cleaned table, for the quality report.
_TABLE_COLUMNS = {
    "market": ["date", "state", "district", "market", "commodity", "arrival_mt", "arrival_unit", "min_price", "max_price",
               "price_rs_per_qtl", "primary_source", "secondary_source", "verification_status", "data_status", "notes",
               "is_suspicious"],
    "weather": ["date", "state", "district", "latitude", "longitude", "rainfall_mm", "normal_daily_rainfall_mm",
                "rainfall_deviation_percent", "temperature_mean_c", "temperature_max_c", "temperature_min_c", "soil_moisture",
                "evapotranspiration", "primary_source", "data_status", "is_suspicious"],
    "production": ["state", "crop", "season", "financial_year", "area_ha", "production_mt", "yield_kg_ha", "data_status",
                   "is_suspicious"],
    "procurement": ["marketing_year", "state", "paddy_procured_mt", "rice_equivalent_mt", "msp_rs_per_qtl",
                    "procurement_value_rs", "primary_source", "data_status", "is_suspicious"],
    "msp": ["marketing_year", "paddy_type", "msp_rs_per_qtl", "primary_source", "data_status", "is_suspicious"],
    "stock": ["date", "stock_type", "rice_stock_mt", "buffer_norm_mt", "stock_vs_buffer_percent", "primary_source",
              "data_status", "is_suspicious"],
    "allocation": ["date", "state", "scheme", "rice_allocated_mt", "rice_offtake_mt", "offtake_to_allocation_ratio",
                   "primary_source", "data_status", "is_suspicious"],
}


def _quality(name: str, cols: list[str]) -> str:
    if "date" in cols:
        lo, hi = "strftime(min(date), '%Y-%m-%d')", "strftime(max(date), '%Y-%m-%d')"
    elif "financial_year" in cols:
        lo, hi = "min(financial_year)", "max(financial_year)"
    elif "marketing_year" in cols:
        lo, hi = "min(marketing_year)", "max(marketing_year)"
    else:
        lo = hi = "null"
    distinct = [f"count(distinct {c})" if c in cols else "0" for c in ("state", "district", "market")]
    nulls = " + ".join(f"count_if({c} is null)" for c in cols)
    return f"""
select '{name}' as table_name, count(*) as rows, {len(cols)}::integer as columns,
    coalesce({lo}, 'N/A') as period_start, coalesce({hi}, 'N/A') as period_end,
    {distinct[0]}::bigint as distinct_states, {distinct[1]}::bigint as distinct_districts, {distinct[2]}::bigint as distinct_markets,
    coalesce(round_even(({nulls}) / nullif(count(*) * {len(cols)}, 0) * 100, 2), 0.0) as null_percent,
    count(*) - (select count(*) from (select distinct * from q_{name})) as duplicate_rows,
    count_if(is_suspicious)::bigint as suspicious_rows
from q_{name}"""


def quality_report_sql(panel_cte: str) -> str:
    """The quality report over the seven cleaned tables; ``panel_cte`` supplies ``market`` and ``weather``."""
    production = PRODUCTION_CTE.strip().removeprefix("with ")
    ctes = panel_cte.rstrip() + ",\n" + production + f""",
q_market as (select {', '.join(_TABLE_COLUMNS['market'])} from market),
q_weather as (select {', '.join(_TABLE_COLUMNS['weather'])} from weather),
q_production as (select {', '.join(_TABLE_COLUMNS['production'])} from production),
q_procurement as ({_CLEAN_PROCUREMENT}),
q_msp as ({CLEAN_MSP_SQL}),
q_stock as ({CLEAN_STOCK_SQL}),
q_allocation as ({_CLEAN_ALLOCATION})"""
    return ctes + "\n" + "\nunion all".join(_quality(n, c) for n, c in _TABLE_COLUMNS.items())

FEED_STATUS_SQL = f"""
with {MARKET_FIELDS_CTE.strip()},
verdicts as ({VALIDATE_PAYLOADS_SQL}),
log as (select f.*, v.valid or (v.reason = 'no_records' and v.delivered > 0) as valid, v.delivered from fetch_log f left join verdicts v using (fetch_id)),
market_dates as (select fetch_id, max({date_sql('arrival_date')}) as max_date from market_fields group by 1),
weather_dates as (
    select fetch_id, max(case when regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}}') then try_strptime(t, '%Y-%m-%d')::date end)
        as max_date
    from (select fetch_id, unnest(daily.time) as t from weather_payloads) group by 1
),
per_feed as (
    select feed,
        arg_max_null(struct_pack(fetch_id, valid, error_reason), struct_pack(fetched_at, fetch_id)) as latest,
        arg_max_null(struct_pack(fetch_id, fetched_at, delivered), struct_pack(fetched_at, fetch_id)) filter (where valid) as ok
    from log group by feed
),
status as (
    select p.feed,
        case when coalesce(p.latest.valid, false) then 'LIVE' when p.ok is not null then 'FALLBACK' else 'NOT_FETCHED' end as status,
        coalesce(p.ok.delivered, 0)::bigint as record_count, p.ok.fetched_at as last_fetch, p.latest.error_reason as error,
        case lower(p.feed) when 'market' then m.max_date when 'weather' then w.max_date end as latest_data_date
    from per_feed p
    left join market_dates m on m.fetch_id = p.ok.fetch_id
    left join weather_dates w on w.fetch_id = p.ok.fetch_id
)
select *, bool_or(status <> 'LIVE') over () as fallback_used from status"""
