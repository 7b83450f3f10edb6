with cells as (
    select vector_id, kind, unnest(vector) as value, generate_subscripts(vector, 1) as place from {{usable_vectors}}
), scales as (
    select place, avg(value) as mean, coalesce(nullif(stddev_pop(value), 0), 1) as scale
    from cells where kind = 'offer' group by all
), vectors as (
    select vector_id, kind, list((value - mean) / scale order by place) as vector
    from cells join scales using (place) group by all
)
select c.vector_id as candidate_vector,
       (row_number() over (partition by c.vector_id
                           order by round(list_distance(c.vector, o.vector), 6), o.vector_id))::int as rank,
       o.vector_id as offer_vector, 1 - list_distance(c.vector, o.vector) as similarity
from vectors c, vectors o
where c.kind = 'candidate' and o.kind = 'offer'
qualify rank <= 5
