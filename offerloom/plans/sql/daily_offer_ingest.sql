with listed as (
    select * replace (
        array_to_string([tidy for tidy in [trim(regexp_replace(s, '[\pZ\x85[:cntrl:]]+', ' ', 'g'), ' ') for s
            in skills]
                         if tidy != ''], '; ') as skills,
        array_to_string([tidy for tidy in [trim(regexp_replace(s, '[\pZ\x85[:cntrl:]]+', ' ', 'g'), ' ') for s
            in langues]
                         if tidy != ''], '; ') as langues)
    from {{kept_offers}}
)
select run_date, source, id,
       nullif(trim(regexp_replace(columns('^(title|description|.*_name)$'), '[\pZ\x85[:cntrl:]]+', ' ', 'g'), ' '), ''),
       latitude, longitude, date_created, date_updated,
       nullif(trim(regexp_replace(columns('^contract_'), '[\pZ\x85[:cntrl:]]+', ' ', 'g'), ' '), ''),
       nullif(trim(regexp_replace(working_hours, '[\pZ\x85[:cntrl:]]+', ' ', 'g'), ' '), '') as working_hours,
       salary_min, salary_max, salary_currency, salary_period,
       nullif(coalesce(experience_required, 'Non spécifié'), '') as experience_required,
       nullif(trim(regexp_replace(columns('^(category|sector)$'), '[\pZ\x85[:cntrl:]]+', ' ', 'g'), ' '), ''),
       nullif(columns('_url$|^skills$'), ''), null::boolean as remote_work, is_handicap_accessible,
       nullif(columns('^(code_rome|langues)$'), ''), date_extraction
from listed
