with limits(column_name, allowed) as (
    values ('id_local', 14), ('title', 1000), ('latitude', 200), ('longitude', 200), ('contract_type', 20),
           ('contract_duration', 50), ('working_hours', 14), ('salary_currency', 10), ('salary_period', 8),
           ('experience_required', 30), ('category', 100), ('sector', 150), ('remote_work', 10), ('code_rome', 5),
           ('langues', 100)
), cells as (
    from (select columns(*)::varchar from raw_offre)
    unpivot include nulls (text for column_name in (columns(* exclude source)))
)
select source, column_name, allowed, max(length(text))::int as longest,
       count(*) filter (length(text) > allowed) as too_long
from cells join limits using (column_name)
group by source, column_name, allowed
