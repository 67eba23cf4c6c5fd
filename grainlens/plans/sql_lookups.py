"""DuckDB SQL that states what the live snapshot and the lookup and report queries return, used to check
the Spark plans (with default parameters: no state, level or district filter).
"""

from grainlens.plans.sql_market import (
    CLEAN_MARKET_CTE, MARKET_FIELDS_CTE, PRESSURE_CTE, STATE_LOOKUP_CTE, WS, number_sql,
)
from grainlens.plans.sql_panel import WEATHER_CTES
from grainlens.plans.sql_reserve import ALLOCATION_CTES


def _live_rows(fetches: str) -> str:
    """Normalised records of the fetches in relation ``fetches`` (fetch_id, fetched_at), defaults applied."""
    return f"""
    select x.fetch_id, x.position,
        coalesce(x.state, 'Unknown') as state, coalesce(x.district, 'Unknown') as district,
        coalesce(x.market, 'Unknown') as market, coalesce(x.commodity, 'Rice') as commodity,
        coalesce(x.variety, 'Other') as variety,
        coalesce(x.arrival_date, strftime(f.fetched_at, '%d/%m/%Y')) as arrival_date,
        coalesce(x.arrival_unit, 'Tonnes') as arrival_unit, 'LIVE' as data_source_status,
        coalesce({number_sql('x.min_price')}, 3000.0) as min_price, coalesce({number_sql('x.max_price')}, 3500.0) as max_price,
        coalesce({number_sql('x.modal_price')}, 3300.0) as modal_price, coalesce({number_sql('x.arrivals')}, 150.0) as arrivals
    from market_fields x join {fetches} f using (fetch_id)"""


_USABLE = f""",
usable as (
    select f.fetch_id, f.fetched_at
    from fetch_log f join (select fetch_id, count(*) as n from mandi_records group by 1) r using (fetch_id)
    where lower(trim(f.feed, {WS})) = 'market' and lower(trim(f.outcome, {WS})) = 'success' and r.n > 0
),
newest as (select fetch_id, fetched_at from usable order by fetched_at desc, fetch_id desc limit 1),
live as ({_live_rows('newest')}
),
live_canonical as (
    select live.* exclude (state), case when nullif(trim(live.state, {WS}), '') is null then 'Unknown'
        else coalesce(l.canonical_state, trim(live.state, {WS})) end as state
    from live left join state_lookup l on l.name_key = lower(trim(live.state, {WS}))
)"""

LIVE_SNAPSHOT_SQL = f"with {STATE_LOOKUP_CTE.strip()},\n{MARKET_FIELDS_CTE.strip()}" + _USABLE + "\nselect * from live"

NORMALIZE_RECORDS_SQL = f"with {STATE_LOOKUP_CTE.strip()},\n{MARKET_FIELDS_CTE.strip()}" + _USABLE + (
    "\nselect * from (" + _live_rows("usable") + ")"
)

# Market cleaning, warning levels, pressure, then the live snapshot on top.
_LOOKUP_CTE = PRESSURE_CTE + _USABLE

PREFER_LIVE_SQL = _LOOKUP_CTE + f"""
select state, district, market, arrival_date as date_text, modal_price as price, 'live' as origin from live_canonical
union all
select state, district, market, strftime(date, '%Y-%m-%d'), price_rs_per_qtl, 'history' from market
where lower(trim(state, {WS})) not in (select lower(trim(state, {WS})) from live_canonical)"""

_PLACES = f""",
places as (
    select state, trim(district, {WS}) as district, trim(market, {WS}) as market from live_canonical
    union all
    select state, trim(district, {WS}), trim(market, {WS}) from lvl
)"""

LIST_STATES_SQL = _LOOKUP_CTE + _PLACES + """
select distinct state from (select state from places union all select state from state_profile)
where state <> 'Unknown'"""

LIST_DISTRICTS_SQL = _LOOKUP_CTE + _PLACES + "\nselect distinct state, district from places"

LIST_MARKETS_SQL = _LOOKUP_CTE + _PLACES + "\nselect distinct state, district, market from places"

RISK_ALERTS_SQL = PRESSURE_CTE + """
select * from (
    select date, state, district, market, price_rs_per_qtl as current_price,
        case when hi then 'HIGH RISK' when warn then 'WARNING' else 'NORMAL' end as warning_level,
        coalesce(z_raw, 0) as spike_score, chg as expected_change_percent
    from lvl order by state desc, district desc, market desc, date desc limit 100
)"""

RISK_POINTS_SQL = PRESSURE_CTE + WEATHER_CTES + """,
latest_warning as (
    select state, district, market, arg_max(struct_pack(p := price_rs_per_qtl, f := forecast_7d,
        l := case when hi then 'HIGH RISK' when warn then 'WARNING' else 'NORMAL' end), date) as r
    from lvl group by 1, 2, 3
)
select * from (
    select w.state, w.district, w.market, c.latitude, c.longitude, w.r.p as current_price,
        coalesce(w.r.f, w.r.p * 1.01) as forecast_7d, coalesce(w.r.l, 'NORMAL') as warning_level,
        abs(coalesce(w.r.f, w.r.p * 1.01) - w.r.p) / greatest(w.r.p, 1) * 100 as pressure
    from latest_warning w left join (select distinct state, district, latitude, longitude from coords) c using (state, district)
    order by state, district, market limit 150
)"""

RECOMMENDATIONS_SQL = PRESSURE_CTE + ALLOCATION_CTES + """
select state as destination_state, warning_level, round_even(recommended_release_mt, 2) as recommended_release_mt,
    round_even(135000.0 - coalesce(sum(recommended_release_mt) over (order by price_pressure_score desc, state
        rows between unbounded preceding and 1 preceding), 0), 2) as available_stock_mt,
    round_even(remaining_stock_mt, 2) as remaining_stock_mt, round_even(transportation_cost_rs, 2) as transportation_cost_rs,
    round_even(price_pressure_score, 2) as price_pressure_score
from ledger"""


def _fold(col: str) -> str:
    return f"lower(trim({col}, {WS}))"


def _scope(name: str, mode: str, market_needs_district: bool = False) -> str:
    """CTE ``{name}`` of (request, selected location) pairs with the kept filters ks, kd, km."""
    if mode == "strict":
        flags = f"""
{name}_f as (select *, state is not null as ks, district is not null as kd, market is not null as km from reqs),"""
    else:
        need = " and f2.kd" if market_needs_district else ""
        flags = f"""
{name}_f1 as (
    select r.*, r.state is not null and exists (select 1 from locs l where {_fold('l.state')} = {_fold('r.state')}) as ks
    from reqs r
),
{name}_f2 as (
    select f1.*, f1.district is not null and exists (
        select 1 from locs l where (not f1.ks or {_fold('l.state')} = {_fold('f1.state')})
            and {_fold('l.district')} = {_fold('f1.district')}) as kd
    from {name}_f1 f1
),
{name}_f as (
    select f2.*, f2.market is not null{need} and exists (
        select 1 from locs l where (not f2.ks or {_fold('l.state')} = {_fold('f2.state')})
            and (not f2.kd or {_fold('l.district')} = {_fold('f2.district')})
            and {_fold('l.market')} = {_fold('f2.market')}) as km
    from {name}_f2 f2
),"""
    return flags + f"""
{name} as (
    select f.request_id, f.ks, f.kd, f.km, l.state, l.district, l.market
    from {name}_f f join locs l
      on (not f.ks or {_fold('l.state')} = {_fold('f.state')})
     and (not f.kd or {_fold('l.district')} = {_fold('f.district')})
     and (not f.km or {_fold('l.market')} = {_fold('f.market')})
)"""


_REQUESTS = f""",
locs as (select distinct state, district, market from market),
reqs as (
    select row_number() over (order by state nulls first, district nulls first, market nulls first) as request_id, *
    from (
        select state, district, market from locs
        union select state, district, 'Nowhere' from locs
        union select 'Nowhere', null, null
    )
),""" + _scope("lenient_scope", "lenient") + "," + _scope("strict_scope", "strict")

_LEVEL = "case when km then 'market' when kd then 'district' when ks then 'state' else '{all}' end"

NARROW_SCOPE_SQL = CLEAN_MARKET_CTE.rstrip() + _REQUESTS + f"""
select request_id, 'lenient' as mode, state, district, market, {_LEVEL.format(all='all')} as matched_level from lenient_scope
union all
select request_id, 'strict', state, district, market, {_LEVEL.format(all='all')} from strict_scope"""

_W = "over (partition by state, district, market order by date rows between {n} preceding and 1 preceding)"

LOCATION_VECTORS_SQL = CLEAN_MARKET_CTE.rstrip() + _REQUESTS + "," + _scope("vector_scope", "lenient", True).lstrip() + f""",
feats as (
    select date, state, district, market, price_rs_per_qtl, arrival_mt,
        lag(price_rs_per_qtl, 1) over (partition by state, district, market order by date) as price_lag_1,
        lag(price_rs_per_qtl, 7) over (partition by state, district, market order by date) as price_lag_7,
        avg(price_rs_per_qtl) {_W.format(n=7)} as price_rolling_mean_7,
        avg(price_rs_per_qtl) {_W.format(n=30)} as price_rolling_mean_30,
        stddev_samp(price_rs_per_qtl) {_W.format(n=30)} as price_rolling_std_30
    from market
),
scoped as (
    select s.request_id, {_LEVEL.format(all='national')} as matched_level, f.*
    from vector_scope s join feats f using (state, district, market)
),
latest as (select request_id, max(date) as as_of from scoped group by 1)
select s.request_id, s.matched_level, l.as_of, avg(price_rs_per_qtl) as price_rs_per_qtl, avg(arrival_mt) as arrival_mt,
    avg(price_lag_1) as price_lag_1, avg(price_lag_7) as price_lag_7, avg(price_rolling_mean_7) as price_rolling_mean_7,
    avg(price_rolling_mean_30) as price_rolling_mean_30, avg(price_rolling_std_30) as price_rolling_std_30
from scoped s join latest l on l.request_id = s.request_id and s.date = l.as_of
group by 1, 2, 3"""

PRICE_OUTLOOK_SQL = PRESSURE_CTE + _REQUESTS + """,
daily as (
    select s.request_id, v.date, avg(v.price_rs_per_qtl) as price, avg(v.forecast_7d) as f7, avg(v.forecast_15d) as f15,
        avg(v.forecast_30d) as f30
    from lenient_scope s join lvl v using (state, district, market)
    group by 1, 2 having avg(v.price_rs_per_qtl) is not null
),
recent as (
    select * from (select *, row_number() over (partition by request_id order by date desc) as rn from daily) where rn <= 60
),
hz(horizon) as (values (7), (15), (30))
select request_id, horizon, date, price, 'history' as kind from recent, hz
union all
select request_id, horizon, date + horizon::integer as date,
    case horizon when 7 then f7 when 15 then f15 else f30 end as price, 'forecast' as kind
from recent, hz where rn = 1"""
