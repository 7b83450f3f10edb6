-- The aggregator's distinct arrivals that are JSON objects, one typed column per payload value.
with objects as (
    select distinct arrival_id, fetched_at, code_rome, try_cast(payload as json) as j from feed_a
), texts as (
    select arrival_id, fetched_at, code_rome, j->>'id' as id, j->>'title' as title, j->>'description' as description,
           j->>'created' as created, j->>'redirect_url' as redirect_url,
           j->>'salary_min' as salary_min, j->>'salary_max' as salary_max,
           try_cast(j->>'salary_is_predicted' as boolean) as salary_is_predicted,
           j->>'contract_time' as contract_time, j->>'contract_type' as contract_type,
           j->>'latitude' as latitude, j->>'longitude' as longitude,
           j->>'$.category.tag' as category_tag, j->>'$.category.label' as category_label,
           j->>'$.location.display_name' as location_display_name,
           j->>'$.location.area[0]' as location_area_0, j->>'$.location.area[1]' as location_area_1,
           j->>'$.location.area[2]' as location_area_2, j->>'$.location.area[3]' as location_area_3,
           j->>'$.location.area[4]' as location_area_4, j->>'$.location.area[5]' as location_area_5,
           j->>'$.location.area[6]' as location_area_6, j->>'$.location.area[7]' as location_area_7,
           j->>'$.company.display_name' as company_display_name,
           j->>'$.company.canonical_name' as company_canonical_name
    from objects where json_type(j) = 'OBJECT'
)
select * replace (
    try_cast(if(regexp_matches(created, ':\d\d(\.\d+)?(Z|[+-][\d:]+)$'), created, created || 'Z') as timestamptz)
        as created,
    try_cast(salary_min as double) as salary_min, try_cast(salary_max as double) as salary_max,
    try_cast(latitude as double) as latitude, try_cast(longitude as double) as longitude)
from texts
