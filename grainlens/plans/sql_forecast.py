"""DuckDB SQL that states what the ARIMA(1,1,0) baselines and the forecast tables built on them return,
used to check the Spark plans.

The ARIMA fit is written directly from its definition: differences d_t, phi by least squares on
consecutive differences, sigma2 as the mean squared residual, and forecasts and psi-weight bounds
accumulated over the steps 1..30.
"""

from grainlens.plans.sql_market import CLEAN_MARKET_CTE, SPLIT_CASE


def _arima(name: str, points: str, series: str) -> str:
    """CTEs ``{name}_steps`` (series x step 1..30: forecast, bounds, method) from ``points`` (keys, date, y)."""
    return f""",
{name}_d as (
    select *, y - lag(y) over (partition by state, district, market order by date) as d from {points}
),
{name}_dd as (
    select *, lag(d) over (partition by state, district, market order by date) as d1 from {name}_d
),
{name}_phi as (
    select state, district, market, count(*) as m,
        coalesce(sum(d * d1) filter (where d1 is not null) / nullif(sum(d1 * d1) filter (where d1 is not null), 0), 0) as phi,
        arg_max(y, date) as y_last, arg_max(d, date) as d_last
    from {name}_dd group by 1, 2, 3
),
{name}_fit as (
    select p.*, (select avg((x.d - p.phi * x.d1) * (x.d - p.phi * x.d1)) from {name}_dd x
                 where x.state = p.state and x.district = p.district and x.market = p.market and x.d1 is not null) as sigma2
    from {name}_phi p
),
{name}_grid as (
    select s.state, s.district, s.market, f.m, f.phi, f.sigma2, f.y_last, f.d_last, k.step
    from {series} s left join {name}_fit f using (state, district, market)
    cross join (select unnest(generate_series(1, 30))::integer as step) k
),
{name}_cum as (
    select *, sum(power(phi, step)) over (partition by state, district, market order by step) as cum_phi,
        coalesce(sum(power(phi, step)) over (partition by state, district, market order by step
            rows between unbounded preceding and 1 preceding), 0) as cum_prev
    from {name}_grid
),
{name}_psi as (
    select *, sum((1 + cum_prev) * (1 + cum_prev)) over (partition by state, district, market order by step) as psi_sq
    from {name}_cum
),
{name}_steps as (
    select state, district, market, step,
        case when coalesce(m, 0) >= 10 then y_last + cum_phi * d_last else coalesce(y_last, 3000.0) end as forecast,
        case when coalesce(m, 0) >= 10 then y_last + cum_phi * d_last - 1.96 * sqrt(sigma2 * psi_sq)
             else coalesce(y_last, 3000.0) - 50 end as lower_95,
        case when coalesce(m, 0) >= 10 then y_last + cum_phi * d_last + 1.96 * sqrt(sigma2 * psi_sq)
             else coalesce(y_last, 3000.0) + 50 end as upper_95,
        case when coalesce(m, 0) >= 10 then 'arima' else 'fallback' end as method
    from {name}_psi
)"""


ARIMA_FORECAST_SQL = CLEAN_MARKET_CTE.rstrip() + f""",
series as (select distinct state, district, market from market),
train_points as (
    select state, district, market, date, price_rs_per_qtl as y from market
    where ({SPLIT_CASE}) = 'train' and price_rs_per_qtl is not null
)""" + _arima("tr", "train_points", "series") + """
select * from tr_steps"""

_HOLDOUT = f""",
series as (select distinct state, district, market from market),
ranked as (
    select *, row_number() over (partition by state, district, market order by date) as rn,
        count(*) over (partition by state, district, market) as n
    from market
),
fit_points as (
    select state, district, market, date, price_rs_per_qtl as y from ranked
    where rn <= floor(n * 0.7) and price_rs_per_qtl is not null
)""" + _arima("ho", "fit_points", "series") + f""",
holdout as (
    select r.date, r.state, r.district, r.market, h.step || 'd' as forecast_horizon,
        case when r.rn <= floor(r.n * 0.7) then r.price_rs_per_qtl else s.forecast end as forecast,
        case when r.rn <= floor(r.n * 0.7) then r.price_rs_per_qtl - 50 else s.lower_95 end as lower_95,
        case when r.rn <= floor(r.n * 0.7) then r.price_rs_per_qtl + 50 else s.upper_95 end as upper_95
    from ranked r cross join (values (7), (15), (30)) h(step)
    left join ho_steps s on s.state = r.state and s.district = r.district and s.market = r.market and s.step = h.step
),
test_targets as (
    select * from (
        select date, state, district, market, price_rs_per_qtl, {SPLIT_CASE} as split,
            lead(price_rs_per_qtl, 7) over (partition by state, district, market order by date) as t7,
            lead(price_rs_per_qtl, 15) over (partition by state, district, market order by date) as t15,
            lead(price_rs_per_qtl, 30) over (partition by state, district, market order by date) as t30
        from market
    ) where split = 'test'
),
test_long as (
    select date, state, district, market, price_rs_per_qtl, '7d' as forecast_horizon, t7 as actual from test_targets
    union all select date, state, district, market, price_rs_per_qtl, '15d', t15 from test_targets
    union all select date, state, district, market, price_rs_per_qtl, '30d', t30 from test_targets
),
ftable as (
    select t.date as forecast_date, t.state || '|' || t.district || '|' || t.market as location, t.forecast_horizon,
        'naive' as model, t.actual as actual_price, t.price_rs_per_qtl as predicted_price,
        t.price_rs_per_qtl - t.actual as error
    from test_long t
    union all
    select t.date, t.state || '|' || t.district || '|' || t.market, t.forecast_horizon, 'arima', t.actual, h.forecast,
        h.forecast - t.actual
    from test_long t left join holdout h using (date, state, district, market, forecast_horizon)
)"""

ARIMA_HOLDOUT_SQL = CLEAN_MARKET_CTE.rstrip() + _HOLDOUT + """
select * from holdout"""

FORECAST_TABLE_SQL = CLEAN_MARKET_CTE.rstrip() + _HOLDOUT + """
select * from ftable"""

REPORT_SERIES_SQL = CLEAN_MARKET_CTE.rstrip() + _HOLDOUT + """
select forecast_date, location, actual_price, predicted_price, error from ftable
where model = 'arima' and forecast_horizon = '7d' and actual_price is not null and predicted_price is not null"""

METRIC_PIVOT_SQL = CLEAN_MARKET_CTE.rstrip() + _HOLDOUT + """,
mae as (
    select forecast_horizon, model, round_even(avg(abs(actual_price - predicted_price)), 2) as v
    from ftable where actual_price is not null and predicted_price is not null group by 1, 2
)
select h.forecast_horizon, n.v as naive_mae, a.v as arima_mae
from (values ('7d'), ('15d'), ('30d')) h(forecast_horizon)
left join mae n on n.forecast_horizon = h.forecast_horizon and n.model = 'naive'
left join mae a on a.forecast_horizon = h.forecast_horizon and a.model = 'arima'"""
