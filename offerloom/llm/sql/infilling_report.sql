with split as (
    select doc_id, coalesce(text, '') as text, sha256('7:' || doc_id) as digest,
        regexp_extract_all(coalesce(text, ''), '[^\n]*\n|[^\n]+') as lines
    from documents
), drawn as (
    select *, len(lines) as n, [('0x' || substr(digest, 1 + 8 * part, 8))::bigint for part in range(4)] as draws
    from split
), cut as (
    select doc_id, text, n,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) as low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) as high,
        coalesce(array_to_string(lines[1 : low], ''), '') as prefix,
        coalesce(array_to_string(lines[low + 1 : high], ''), '') as middle,
        coalesce(array_to_string(lines[high + 1 : n], ''), '') as suffix,
        case when n = 0 or regexp_matches(text, '<[PSM]>') then 'plain'
            when draws[4] % 100 < 50 then 'spm' else 'psm' end as form
    from drawn
)
select doc_id, n, form,
    if(form = 'plain', null, length(prefix)) as prefix_chars,
    if(form = 'plain', null, length(middle)) as middle_chars,
    sha256(case form
        when 'psm' then '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        when 'spm' then '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        else text end) as output_sha256,
    sha256(text) as restored_sha256
from cut
