with forecasts as (
    select code_rome, demand, (lag(demand) over days)::double as previous,
           avg(demand) over (days rows between 7 preceding and 1 preceding) as mean_7
    from {{daily_demand}}
    window days as (partition by code_rome order by day)
), errors as (
    select *, demand - predicted as error, demand - avg(demand) over (partition by code_rome, model) as deviation
    from forecasts unpivot (predicted for model in (previous, mean_7))
)
select code_rome, model, count(*) as n, sqrt(avg(error * error)) as rmse, avg(abs(error)) as mae,
       100 * avg(abs(error) / demand) as mape,
       round(1 - sum(error * error) / nullif(sum(deviation * deviation), 0), 8) as r2
from errors group by all
