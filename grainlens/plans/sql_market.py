"""DuckDB SQL that states what the market cleaning returns, used to check the Spark plans.

The tables are expected as views under their own names (mandi_records,
fetch_log, state_profile, ...). ``CLEAN_MARKET_CTE`` is a ``WITH`` prefix that
ends in a relation named ``market``; query checks append their final SELECT.
"""

# Whitespace trimmed from names and values (ASCII whitespace and Unicode spaces).
WS = "' \t\n\r\u000b\u000c                 　\u0085'"


def _pick(*aliases: str) -> str:
    parts = [f"nullif(trim(fv[list_position(fk, '{a}')], {WS}), '')" for a in aliases]
    return f"coalesce({', '.join(parts)})"


def number_sql(expr: str) -> str:
    cleaned = f"try_cast(replace(replace(replace(replace({expr}, ',', ''), ' ', ''), chr(9), ''), chr(160), '') as double)"
    return f"(case when isnan({cleaned}) or isinf({cleaned}) then null else {cleaned} end)"


def title_sql(expr: str) -> str:
    return (
        f"(case when {expr} is null then null else array_to_string(list_transform(regexp_extract_all({expr}, '(\\p{{L}}+|\\P{{L}}+)'), "
        f"lambda r: case when regexp_matches(r, '^\\p{{L}}') then upper(r[1]) || lower(r[2:]) else r end), '') end)"
    )


def date_sql(expr: str) -> str:
    return (
        f"coalesce(case when regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') then try_strptime({expr}, '%Y-%m-%d')::date end, "
        f"case when regexp_full_match({expr}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') then try_strptime({expr}, '%d/%m/%Y')::date end)"
    )


STATE_LOOKUP_CTE = f"""
state_names as (
    select state, unnest(list_concat([state], coalesce(aliases, []::varchar[]))) as n from state_profile
),
state_lookup as (
    select lower(trim(n, {WS})) as name_key,
           arg_min(state, struct_pack(a := lower(trim(n, {WS})) <> lower(trim(state, {WS})), s := state)) as canonical_state
    from state_names
    where n is not null and trim(n, {WS}) <> ''
    group by 1
)"""

MARKET_FIELDS_CTE = f"""
market_fields as (
    select m.fetch_id, m.position,
        {_pick('state', 'state_name', 'state_title')} as state,
        {_pick('district', 'district_name', 'district_title')} as district,
        {_pick('market', 'market_name', 'mandi')} as market,
        {_pick('commodity', 'commodity_name')} as commodity,
        {_pick('variety', 'variety_name')} as variety,
        {_pick('arrival_date', 'date')} as arrival_date,
        {_pick('min_price', 'minprice')} as min_price,
        {_pick('max_price', 'maxprice')} as max_price,
        {_pick('modal_price', 'modalprice')} as modal_price,
        {_pick('arrivals', 'arrival')} as arrivals,
        {_pick('arrival_unit')} as arrival_unit
    from (
        select fetch_id, position,
               list_reverse(list_transform(map_keys(record), lambda k: lower(trim(k, {WS})))) as fk,
               list_reverse(map_values(record)) as fv
        from mandi_records
    ) m
)"""

CLEAN_MARKET_CTE = f"""
with {STATE_LOOKUP_CTE.strip()},
{MARKET_FIELDS_CTE.strip()},
valid_fetch as (
    select f.fetch_id, f.fetched_at
    from fetch_log f join (select fetch_id, count(*) as n from mandi_records group by 1) r using (fetch_id)
    where lower(trim(f.feed, {WS})) = 'market' and lower(trim(f.outcome, {WS})) = 'success' and r.n > 0
),
typed as (
    select v.fetched_at, x.fetch_id, x.position,
        {date_sql('x.arrival_date')} as date,
        case when x.state is null then 'Unknown' else coalesce(l.canonical_state, x.state) end as state,
        coalesce({title_sql('x.district')}, 'Unknown') as district,
        coalesce({title_sql('x.market')}, 'Unknown') as market,
        {number_sql('x.arrivals')} as arrival_mt,
        x.arrival_unit,
        {number_sql('x.min_price')} as min_price,
        {number_sql('x.max_price')} as max_price,
        {number_sql('x.modal_price')} as price_rs_per_qtl
    from market_fields x
    join valid_fetch v using (fetch_id)
    left join state_lookup l on l.name_key = lower(x.state)
    where coalesce(lower(x.commodity) = 'rice', true)
),
first_rows as (
    select date, state, district, market,
           arg_min(struct_pack(arrival_mt, arrival_unit, min_price, max_price, price_rs_per_qtl),
                   struct_pack(fetched_at, fetch_id, position)) as w
    from typed where date is not null
    group by 1, 2, 3, 4
),
market as (
    select date, state, district, market, 'Rice' as commodity,
        w.arrival_mt as arrival_mt, coalesce(w.arrival_unit, 'Tonnes') as arrival_unit,
        w.min_price as min_price, w.max_price as max_price, w.price_rs_per_qtl as price_rs_per_qtl,
        'Market price feed' as primary_source, 'Open data portal' as secondary_source, 'Verified' as verification_status,
        'Derived' as data_status, 'One rice record per market and day, from the earliest fetch.' as notes,
        coalesce(w.price_rs_per_qtl <= 500, false) or coalesce(w.price_rs_per_qtl >= 15000, false)
            or coalesce(w.min_price > w.max_price, false) or coalesce(w.arrival_mt < 0, false) as is_suspicious
    from first_rows
)
"""

CLEAN_MARKET_SQL = CLEAN_MARKET_CTE + "select * from market"

CANONICAL_STATE_SQL = f"""
with {STATE_LOOKUP_CTE.strip()},
raw_states as (
    select distinct coalesce(case when trim(a, {WS}) <> '' then a end, case when trim(b, {WS}) <> '' then b end, case when trim(c, {WS}) <> '' then c end) as raw_state
    from (
        select fv[list_position(fk, 'state')] as a, fv[list_position(fk, 'state_name')] as b, fv[list_position(fk, 'state_title')] as c
        from (
            select list_reverse(list_transform(map_keys(record), lambda k: lower(trim(k, {WS})))) as fk, list_reverse(map_values(record)) as fv
            from mandi_records
        )
    )
)
select raw_state, case when raw_state is null then 'Unknown' else coalesce(l.canonical_state, trim(raw_state, {WS})) end as state
from raw_states r
left join state_lookup l on l.name_key = lower(trim(r.raw_state, {WS}))
"""


def _over_market(select: str) -> str:
    return CLEAN_MARKET_CTE + select


_W = "over (partition by state, district, market order by date rows between {a} preceding and {b})"


def _past(n: int) -> str:
    return _W.format(a=n, b="1 preceding")


_LAG = "over (partition by state, district, market order by date)"

PRICE_LAGS_SQL = _over_market(f"""
select date, state, district, market,
    lag(price_rs_per_qtl, 1) {_LAG} as price_lag_1, lag(price_rs_per_qtl, 7) {_LAG} as price_lag_7,
    lag(price_rs_per_qtl, 14) {_LAG} as price_lag_14, lag(price_rs_per_qtl, 30) {_LAG} as price_lag_30
from market""")

PRICE_ROLLING_MEAN_SQL = _over_market(f"""
select date, state, district, market,
    avg(price_rs_per_qtl) {_past(7)} as price_rolling_mean_7, avg(price_rs_per_qtl) {_past(14)} as price_rolling_mean_14,
    avg(price_rs_per_qtl) {_past(30)} as price_rolling_mean_30
from market""")

PRICE_ROLLING_STD_SQL = _over_market(f"""
select date, state, district, market,
    stddev_samp(price_rs_per_qtl) {_past(7)} as price_rolling_std_7, stddev_samp(price_rs_per_qtl) {_past(30)} as price_rolling_std_30
from market""")

PRICE_ROLLING_CV_SQL = _over_market(f"""
select date, state, district, market,
    coalesce(stddev_samp(price_rs_per_qtl) {_past(7)} / nullif(avg(price_rs_per_qtl) {_past(7)}, 0), 0) as price_rolling_cv_7,
    coalesce(stddev_samp(price_rs_per_qtl) {_past(30)} / nullif(avg(price_rs_per_qtl) {_past(30)}, 0), 0) as price_rolling_cv_30
from market""")

ARRIVAL_HISTORY_SQL = _over_market(f"""
select date, state, district, market,
    lag(arrival_mt, 1) {_LAG} as arrival_lag_1, lag(arrival_mt, 7) {_LAG} as arrival_lag_7,
    avg(arrival_mt) {_past(7)} as arrival_rolling_mean_7
from market""")

ARRIVAL_CHANGE_SQL = _over_market(f"""
select date, state, district, market,
    coalesce((lag(arrival_mt, 1) {_LAG} - lag(arrival_mt, 8) {_LAG}) / nullif(lag(arrival_mt, 8) {_LAG}, 0), 0) as arrival_change_7d,
    coalesce((lag(arrival_mt, 1) {_LAG} - lag(arrival_mt, 31) {_LAG}) / nullif(lag(arrival_mt, 31) {_LAG}, 0), 0) as arrival_change_30d
from market""")

FORECAST_TARGETS_SQL = _over_market(f"""
select date, state, district, market,
    lead(price_rs_per_qtl, 7) {_LAG} as price_target_7d, lead(price_rs_per_qtl, 15) {_LAG} as price_target_15d,
    lead(price_rs_per_qtl, 30) {_LAG} as price_target_30d
from market""")

_RETURNS = """
returns as (
    select *, price_rs_per_qtl / nullif(lag(price_rs_per_qtl, 1) over (partition by state, district, market order by date), 0) - 1 as daily_return
    from market
)"""
_R30 = "over (partition by state, district, market order by date rows between 29 preceding and current row)"

RETURN_VOLATILITY_SQL = CLEAN_MARKET_CTE.rstrip() + "," + _RETURNS + f"""
select date, state, district, market, daily_return,
    stddev_samp(daily_return) {_R30} as rolling_volatility,
    count(daily_return) {_R30}::integer as return_count,
    coalesce(stddev_samp(daily_return) {_R30}, 0) as volatility_score
from returns"""

SPIKE_SCORE_SQL = _over_market(f"""
select date, state, district, market, z_raw, coalesce(z_raw, 0) as spike_score from (
    select *, (price_rs_per_qtl - avg(price_rs_per_qtl) {_past(30)}) / nullif(stddev_samp(price_rs_per_qtl) {_past(30)}, 0) as z_raw
    from market)""")

MARKETING_YEAR_SQL = _over_market("""
select date, state, district, market,
    printf('%d-%02d', year(date - interval 9 month), (year(date - interval 9 month) + 1) % 100) as marketing_year,
    year(date)::integer as year, month(date)::integer as month
from market""")

SEASON_FEATURES_SQL = _over_market("""
select date, state, district, market, quarter(date)::integer as quarter,
    case when month(date) between 6 and 11 then 'Kharif' when month(date) = 5 then 'Summer' else 'Rabi' end as season,
    case when month(date) in (10, 11, 12, 1, 4, 5) then 1 else 0 end as harvest_period
from market""")

SPLIT_CASE = """case when date between date '2024-01-01' and date '2024-12-31' then 'train'
         when date between date '2025-01-01' and date '2025-12-31' then 'validation'
         when date between date '2026-01-01' and date '2026-12-31' then 'test' end"""

CHRONOLOGICAL_SPLIT_SQL = _over_market(f"select date, state, district, market, {SPLIT_CASE} as split from market")

SPLIT_SUMMARY_SQL = CLEAN_MARKET_CTE.rstrip() + f""",
s as (select {SPLIT_CASE} as split, date from market),
b(split, o, start_date, end_date) as (values ('train', 0, date '2024-01-01', date '2024-12-31'),
    ('validation', 1, date '2025-01-01', date '2025-12-31'), ('test', 2, date '2026-01-01', date '2026-12-31'))
select split, rows, start_date, end_date from (
    select b.split, b.o, (select count(*) from s where s.split = b.split) as rows, b.start_date, b.end_date from b
    union all
    select 'total', 3, count(*), min(date), max(date) from s
) order by o"""

NAIVE_FORECAST_SQL = _over_market("""
select date, state, district, market, h || 'd' as forecast_horizon, price_rs_per_qtl as predicted_price
from market cross join (values (7), (15), (30)) t(h)""")

STATE_DAILY_SQL = _over_market("""
select date, state, avg(price_rs_per_qtl) as price_rs_per_qtl, coalesce(sum(arrival_mt), 0) as arrival_mt, count(*) as market_count
from market group by date, state""")

DESCRIBE_MEASURES_SQL = _over_market("""
select measure, count(v) as count, avg(v) as mean, stddev_samp(v) as std, min(v) as min,
    quantile_cont(v, 0.25) as p25, quantile_cont(v, 0.5) as p50, quantile_cont(v, 0.75) as p75, max(v) as max
from (
    select 'price_rs_per_qtl' as measure, 0 as o, price_rs_per_qtl as v from market
    union all select 'min_price', 1, min_price from market
    union all select 'max_price', 2, max_price from market
    union all select 'arrival_mt', 3, arrival_mt from market
) group by measure, o order by o""")

_WARN_INPUTS = f"""
wi as (
    select *, {SPLIT_CASE} as split,
        lead(price_rs_per_qtl, 7) {_LAG} as forecast_7d, lead(price_rs_per_qtl, 15) {_LAG} as forecast_15d,
        lead(price_rs_per_qtl, 30) {_LAG} as forecast_30d,
        (price_rs_per_qtl - avg(price_rs_per_qtl) {_past(30)}) / nullif(stddev_samp(price_rs_per_qtl) {_past(30)}, 0) as z_raw
    from returns
),
wv as (
    select *, stddev_samp(daily_return) {_R30} as rolling_volatility, count(daily_return) {_R30} as return_count from wi
),
thr as (
    select
        round_even(greatest(coalesce((select quantile_cont(z_raw, 0.8) from wv where split = 'train' and z_raw is not null), 1.2), 1.0), 2) as z_warning,
        round_even(greatest(coalesce((select quantile_cont(z_raw, 0.95) from wv where split = 'train' and z_raw is not null), 2.0), 1.8), 2) as z_high,
        round_even(greatest(coalesce((select quantile_cont(rolling_volatility, 0.85) from wv
            where split = 'train' and return_count >= 5 and rolling_volatility is not null), 0.015), 0.01), 4) as volatility_limit,
        3.0 as change_warning, 6.0 as change_high
)"""

WARNING_THRESHOLDS_SQL = CLEAN_MARKET_CTE.rstrip() + "," + _RETURNS + "," + _WARN_INPUTS + "\nselect * from thr"

_CLASSIFIED = """
cls as (
    select wv.*, (forecast_7d - price_rs_per_qtl) / nullif(price_rs_per_qtl, 0) * 100 as chg,
        coalesce(z_raw, 0) as z, coalesce(rolling_volatility, 0) as vol, thr.*
    from wv cross join thr
),
lvl as (
    select *, coalesce(chg >= change_high, false) or z >= z_high as hi,
        coalesce(chg >= change_warning, false) or z >= z_warning or vol >= volatility_limit as warn
    from cls
)"""

CLASSIFY_WARNINGS_LEVELS_SQL = CLEAN_MARKET_CTE.rstrip() + "," + _RETURNS + "," + _WARN_INPUTS + "," + _CLASSIFIED + """
select date, state, district, market, price_rs_per_qtl as current_price, forecast_7d, forecast_15d, forecast_30d,
    chg as expected_change_percent, rolling_volatility, coalesce(z_raw, 0) as spike_score,
    case when hi then 'HIGH RISK' when warn then 'WARNING' else 'NORMAL' end as warning_level
from lvl"""

_PRESSURE = """
per_state as (
    select state, avg(forecast_7d) as forecast_7d, avg(forecast_15d) as forecast_15d, avg(forecast_30d) as forecast_30d,
        coalesce(avg(chg), 0) as c, coalesce(avg(z), 0) as zz,
        coalesce(avg(case when hi then 5.0 when warn then 2.0 else 0.0 end), 0) as w
    from lvl group by state
),
pressure as (
    select state, round_even(0.5 * greatest(c, 0) + 1.5 * greatest(zz, 0) + 2 * w, 2) as price_pressure_score,
        forecast_7d, forecast_15d, forecast_30d,
        case when w >= 3.5 then 'HIGH RISK' when w >= 1 then 'WARNING' else 'NORMAL' end as warning_level,
        15000.0 as stock_available_mt,
        round_even(round_even(0.5 * greatest(c, 0) + 1.5 * greatest(zz, 0) + 2 * w, 2) * 2500, 0) as estimated_need_mt
    from per_state
)"""

# WITH prefix ending in ``lvl`` (every market row with its warning level) and ``pressure`` (one row per state).
PRESSURE_CTE = CLEAN_MARKET_CTE.rstrip() + "," + _RETURNS + "," + _WARN_INPUTS + "," + _CLASSIFIED + "," + _PRESSURE

PRICE_PRESSURE_SQL = PRESSURE_CTE + "\nselect * from pressure"

VALIDATE_PAYLOADS_SQL = """
select f.fetch_id, f.feed,
    reason is null as valid, reason,
    delivered, delivered <> coalesce(records_reported, -1) as count_mismatch
from (
    select f.*,
        case lower(trim(feed)) when 'market' then coalesce(r.n, 0) when 'weather' then coalesce(w.n, 0) else 0 end::bigint as delivered,
        case when lower(trim(outcome)) = 'success' then
                case when lower(trim(feed)) = 'market' and coalesce(r.n, 0) = 0 then 'no_records'
                     when lower(trim(feed)) = 'weather' and coalesce(w.nd, 0) = 0 then 'no_records' end
             when lower(trim(outcome)) = 'empty' then 'empty' else 'error' end as reason
    from fetch_log f
    left join (select fetch_id, count(*) as n from mandi_records group by 1) r using (fetch_id)
    left join (select fetch_id, count(*) as n, count(daily) as nd from weather_payloads group by 1) w using (fetch_id)
) f"""
