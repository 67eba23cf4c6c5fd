"""DuckDB SQL that states what the reserve and scenario queries return, used to check the Spark plans.

Each statement builds on ``PRESSURE_CTE`` (the warning levels of every market
row and the per-state pressure table) and adds the allocation or scenario step
as plain SQL with the default parameters of the Spark operators.
"""

from grainlens.plans.sql_market import PRESSURE_CTE

PRIORITY_RANKING_SQL = PRESSURE_CTE + """
select (row_number() over (order by price_pressure_score desc, state))::integer as priority_rank, state, price_pressure_score
from pressure"""

# Greedy fill of the fractional knapsack: stock 135000, norm 135000, reserve floor 25% of the norm.
ALLOCATION_CTES = """,
alloc_in as (
    select p.*, coalesce(sp.distance_km, 500) * coalesce(sp.cost_per_mt_km, 2) as unit_cost
    from pressure p left join state_profile sp on sp.state = p.state
),
alloc_gain as (
    select *, 100 * price_pressure_score + 500 - 0.05 * unit_cost as gain from alloc_in
),
alloc as (
    select *, case when gain <= 0 then 0.0 else least(estimated_need_mt, greatest(0.0, 101250.0 - coalesce(sum(
        case when gain > 0 then estimated_need_mt else 0.0 end) over (order by gain desc, state
        rows between unbounded preceding and 1 preceding), 0.0))) end as recommended_release_mt
    from alloc_gain
),
ledger as (
    select state, warning_level, price_pressure_score, unit_cost, recommended_release_mt,
        recommended_release_mt * unit_cost as transportation_cost_rs,
        135000.0 - sum(recommended_release_mt) over (order by price_pressure_score desc, state
            rows between unbounded preceding and current row) as remaining_stock_mt
    from alloc
)"""

ALLOCATE_RESERVE_SQL = PRESSURE_CTE + ALLOCATION_CTES + """
select state, unit_cost, gain, recommended_release_mt from alloc"""

COMPARE_SCENARIOS_SQL = PRESSURE_CTE + ALLOCATION_CTES + """
select scenario, total_released_mt, total_transport_cost_rs, 135000.0::double - total_released_mt as remaining_stock_mt, risk_level
from (
    select 'No intervention' as scenario, 0.0::double as total_released_mt, 0.0::double as total_transport_cost_rs, 'HIGH' as risk_level
    union all
    select 'Moderate', coalesce(sum(round_even(recommended_release_mt * 0.5, 2)), 0.0),
        coalesce(sum(round_even(transportation_cost_rs * 0.5, 2)), 0.0), 'MEDIUM' from ledger
    union all
    select 'Optimized', coalesce(sum(recommended_release_mt), 0.0), coalesce(sum(transportation_cost_rs), 0.0), 'LOW'
    from ledger
)"""

SENSITIVITY_SQL = PRESSURE_CTE + """,
variations(variation, o, stock_multiplier, transport_cost_multiplier, price_pressure_multiplier) as (values
    ('base', 0, 1.0, 1.0, 1.0), ('stock x 0.9', 1, 0.9, 1.0, 1.0), ('stock x 1.1', 2, 1.1, 1.0, 1.0),
    ('freight x 1.2', 3, 1.0, 1.2, 1.0), ('score x 1.1', 4, 1.0, 1.0, 1.1)
),
v_in as (
    select v.*, p.state, p.estimated_need_mt, 135000.0 * v.stock_multiplier as stock,
        coalesce(sp.distance_km, 500) * coalesce(sp.cost_per_mt_km, 2) * v.transport_cost_multiplier as unit_cost,
        p.price_pressure_score * v.price_pressure_multiplier as score
    from variations v cross join pressure p left join state_profile sp on sp.state = p.state
),
v_gain as (select *, 100 * score + 500 - 0.05 * unit_cost as gain from v_in),
v_alloc as (
    select *, case when gain <= 0 then 0.0 else least(estimated_need_mt, greatest(0.0,
        greatest(0.0, stock - 0.25 * 135000.0) - coalesce(sum(case when gain > 0 then estimated_need_mt else 0.0 end)
        over (partition by variation order by gain desc, state rows between unbounded preceding and 1 preceding), 0.0))) end as x
    from v_gain
)
select variation, stock_multiplier::double as stock_multiplier, transport_cost_multiplier::double as transport_cost_multiplier,
    price_pressure_multiplier::double as price_pressure_multiplier, sum(x) as total_released_mt,
    max(stock) - sum(x) as remaining_stock_mt, sum(x * unit_cost) as total_transport_cost_rs, 'Optimal' as status
from v_alloc group by variation, o, stock_multiplier, transport_cost_multiplier, price_pressure_multiplier"""

# Latest warning row of every series; the scenario steps below use shock 0.18 (trajectories) and 0.20 (stress test).
_LATEST = """,
latest as (
    select state, district, market, arg_max(struct_pack(price_rs_per_qtl, forecast_7d, forecast_15d, forecast_30d), date) as r
    from lvl group by state, district, market
),
base as (
    select state, district, market, r.price_rs_per_qtl as p,
        coalesce(r.forecast_7d, r.price_rs_per_qtl * {d7}) as b7, coalesce(r.forecast_15d, r.price_rs_per_qtl * {d15}) as b15,
        coalesce(r.forecast_30d, r.price_rs_per_qtl * {d30}) as b30, {shock}::double as shock
    from latest where r.price_rs_per_qtl is not null
),
traj as (
    select state, district, market, shock, t.trajectory, t.step, round_even(t.price, 2) as price
    from base, unnest([
        {{'trajectory': 'baseline', 'step': 0, 'price': p}}, {{'trajectory': 'baseline', 'step': 7, 'price': b7}},
        {{'trajectory': 'baseline', 'step': 15, 'price': b15}}, {{'trajectory': 'baseline', 'step': 30, 'price': b30}},
        {{'trajectory': 'worst case', 'step': 0, 'price': 1.02 * p}},
        {{'trajectory': 'worst case', 'step': 7, 'price': b7 * (1 + shock * 0.7)}},
        {{'trajectory': 'worst case', 'step': 15, 'price': b15 * (1 + shock * 0.9)}},
        {{'trajectory': 'worst case', 'step': 30, 'price': b30 * (1 + shock * 1.1)}}
    ]) as u(t)
),
ranges as (
    select state, district, market, shock, price as unmitigated_price, greatest(0.0, price - 3300.0) as excess_price,
        round_even(least(101250.0, greatest(0.0, greatest(0.0, price - 3300.0) / 35.0 * 1000)), 0) as minimum_release_mt,
        round_even(least(101250.0, greatest(0.0, (price - 0.95 * 3300.0) / 35.0 * 1000)), 0) as optimal_release_mt,
        101250.0::double as maximum_release_mt,
        135000.0 - round_even(least(101250.0, greatest(0.0, (price - 0.95 * 3300.0) / 35.0 * 1000)), 0) as remaining_reserve_mt,
        price > 3300.0 as alert
    from traj where trajectory = 'worst case' and step = 30
)"""

_TRAJ = _LATEST.format(d7=1.04, d15=1.08, d30=1.12, shock=0.18)
_STRESS = _LATEST.format(d7=1.05, d15=1.10, d30=1.15, shock=0.20)

SHOCK_TRAJECTORIES_SQL = PRESSURE_CTE + _TRAJ + """
select state, district, market, shock, trajectory, step, price from traj"""

RELEASE_RANGE_SQL = PRESSURE_CTE + _TRAJ + """
select * from ranges"""

_MITIGATE = "round_even(greatest(1800.0, {p} - {x} / 1000 * 35.0 * case {s} when 0 then 0.2 when 7 then 0.7 when 15 then 0.9 else 1.0 end), 2)"

MITIGATED_PRICES_SQL = PRESSURE_CTE + _TRAJ + f"""
select t.state, t.district, t.market, t.shock, t.step, {_MITIGATE.format(p='t.price', x='r.optimal_release_mt', s='t.step')} as mitigated_price
from traj t join ranges r using (state, district, market, shock)
where t.trajectory = 'worst case'"""

SPLIT_RELEASE_SQL = PRESSURE_CTE + _TRAJ + """,
parts as (
    select state, district, market, shock, optimal_release_mt as t,
        round_even(optimal_release_mt * 0.35, 0) as s1, round_even(optimal_release_mt * 0.28, 0) as s2,
        round_even(optimal_release_mt * 0.22, 0) as s3
    from ranges
)
select state, district, market, shock, u.section, u.tonnes, u.tonnes / greatest(1.0, t) * 100 as share_percent,
    u.tonnes * 1000 / 100000 as freight_lakh
from parts, unnest([{'section': 1, 'tonnes': s1}, {'section': 2, 'tonnes': s2}, {'section': 3, 'tonnes': s3},
    {'section': 4, 'tonnes': t - s1 - s2 - s3}]) as x(u)"""

STRESS_TEST_SQL = PRESSURE_CTE + _STRESS + f""",
stress as (
    select r.state, r.district, r.market, r.shock, r.unmitigated_price as worst_30d, r.optimal_release_mt,
        {_MITIGATE.format(p='r.unmitigated_price', x='r.optimal_release_mt', s='30')} as mitigated_30d, r.alert
    from ranges r
)
select state, district, market, shock, worst_30d, optimal_release_mt, mitigated_30d, worst_30d - mitigated_30d as cooling, alert
from stress"""
