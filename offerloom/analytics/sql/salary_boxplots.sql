with offers as (
    select type_contrat_libelle as type_contrat, annual_salary as pay
    from (from feed_b where id is not null qualify row_number() over (partition by id order by arrival_id desc) = 1)
    join {{parse_salary_labels}} using (arrival_id)
    where annual_salary is not null
), boxes as (
    select type_contrat, quantile_cont(pay, 0.25) as q1, median(pay) as median, quantile_cont(pay, 0.75) as q3
    from offers group by all
)
select type_contrat, q1, median, q3,
       min(pay) filter (is_inside) as lower_whisker, max(pay) filter (is_inside) as upper_whisker,
       count(*) as offers, count(*) filter (not is_inside) as outliers
from (select *, pay between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1) as is_inside
      from offers join boxes using (type_contrat))
group by all
