select arrival_id, id, 'feed_a' as source, title, description,
       nullif(company_display_name, '') as company_name, nullif(location_display_name, '') as location_name,
       latitude, longitude, created as date_created, created as date_updated,
       case contract_type when 'permanent' then 'CDI' when 'contract' then 'CDD'
            else nullif(contract_type, '') end as contract_type,
       case contract_time when 'full_time' then 'Temps plein' when 'part_time' then 'Temps partiel'
            else nullif(contract_time, '') end as working_hours,
       salary_min, salary_max, 'EUR' as salary_currency, 'annuel' as salary_period,
       nullif(category_label, '') as category, redirect_url as application_url, redirect_url as source_url,
       code_rome, fetched_at as date_extraction
from {{feed_a_records}}
where id is not null and title is not null
