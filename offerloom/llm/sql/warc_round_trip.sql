with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest from pages
), linked as (
    select *,
        if(payload_bytes >= 100, nullif(min(page_id) over (partition by payload_digest), page_id), null) as original
    from payloads
)
select page_id, payload_bytes, payload_digest, if(original is null, 'response', 'revisit') as record_type,
    original as refers_to
from linked
