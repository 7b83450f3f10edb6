with series as (
    select *, row_number() over (partition by code_rome order by day) as i,
           list(demand) over (partition by code_rome order by day
                              rows between unbounded preceding and unbounded following) as s
    from {{daily_demand}}
)
select code_rome, day, demand,
       if(len(s) > 1, s[greatest(i - 1, 1)], null) as lag_1,
       if(len(s) > 7, s[greatest(i - 7, 1)], null) as lag_7,
       if(len(s) > 30, s[greatest(i - 30, 1)], null) as lag_30,
       list_avg(s[greatest(i - 6, 1):i]) as ma_7,
       list_avg(s[greatest(i - 13, 1):i]) as ma_14,
       list_avg(s[greatest(i - 29, 1):i]) as ma_30,
       round(list_stddev_samp(s[greatest(i - 29, 1):greatest(i, 2)]), 6) as volatility,
       round(sin(2 * pi() * month(day) / 12), 6) as month_sin, round(cos(2 * pi() * month(day) / 12), 6) as month_cos,
       round(sin(2 * pi() * dayofyear(day) / 365.25), 6) as year_sin,
       round(cos(2 * pi() * dayofyear(day) / 365.25), 6) as year_cos,
       if(isodow(day) >= 6, ma_7, 0) as weekend_trend
from series
